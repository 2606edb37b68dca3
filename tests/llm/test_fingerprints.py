import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.fingerprints import (
    SCALE,
    sketch_to_hex,
    containment,
    merge_sketches,
    estimate_jaccard,
    sketch,
    with_sketch,
)
from tillhouse.sources.inputs import literal_rows


def shingles(text: str) -> set:
    words = text.split()
    return set(zip(*(words[n:] for n in range(5))))


def sketch_pair(spark, left: str, right: str, scale: int = SCALE):
    pair_df = literal_rows(spark, [(left, right)], "one string, other string")
    return pair_df.select(
        sketch("one", scale).alias("a"), sketch("other", scale).alias("b")
    )


def test_unsampled_sketch_gives_exact_similarities(spark):
    left = f"{generate_text(1, 50)} {generate_text(2, 30)}"
    right = f"{generate_text(2, 30)}\t{generate_text(3, 200)}"
    n_common = len(shingles(left) & shingles(right))
    actual = (
        sketch_pair(spark, left, right, scale=1)
        .select(containment("a", "b"), estimate_jaccard("a", "b"))
        .first()
    )
    assert tuple(actual) == pytest.approx(
        (
            n_common / len(shingles(left)),
            n_common / len(shingles(left) | shingles(right)),
        )
    )


def test_sketch_keeps_exactly_the_hashes_below_threshold(spark):
    all_hashes, sampled_hashes = (
        make_documents(spark, [generate_text(1, 4000)])
        .select(sketch("text", 1), sketch("text"))
        .first()
    )
    assert sampled_hashes == [value for value in all_hashes if value < 2**63 / SCALE]
    assert len(sampled_hashes) == pytest.approx(len(all_hashes) / SCALE, rel=0.2)


def test_containment_detects_short_suffix_of_long_text(spark):
    pair_df = sketch_pair(
        spark, generate_text(5, 100), f"{LONG_TEXT} {generate_text(5, 100)}"
    )
    short_in_long, long_in_short = pair_df.select(
        containment("a", "b"), containment("b", "a")
    ).first()
    assert short_in_long == 1 and long_in_short < 0.01


@pytest.mark.parametrize("words", [6, 7, 400])
def test_merged_sketches_of_overlapping_halves_match_full_sketch(spark, words):
    tokens = generate_text(words, words).split()
    overlap_start = words // 2 - 2
    halves_df = sketch_pair(
        spark, " ".join(tokens[: overlap_start + 4]), " ".join(tokens[overlap_start:])
    )
    merged, expected = halves_df.select(
        merge_sketches("a", "b"), sketch(F.lit(" ".join(tokens)))
    ).first()
    assert merged == expected


def test_edge_case_fingerprints_match_only_for_identical_words(odd, nothing):
    rows = (
        with_sketch(with_conflicting_columns(odd, "sketch"))
        .select(sketch_to_hex("sketch"), containment("sketch", "sketch"))
        .collect()
    )
    fingerprints = [fingerprint for fingerprint, _ in rows]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        3,
        4,
        5,
        5,
        7,
        8,
    ]
    assert [self_containment for _, self_containment in rows] == [1] * len(
        EDGE_CASE_ROWS
    )
    assert with_sketch(nothing).count() == 0
