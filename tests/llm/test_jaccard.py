from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillhouse.llm import jaccard
from tillhouse.llm.jaccard import SimilarityConfig, drop_near_duplicates, jaccard_join
from tillhouse.llm.minhash import Banding, shingle_hashes


def apply_random_edits(text: str, rng: Random, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def compare_all_pairs(texts: list[str]) -> list[tuple]:
    tokenized_texts = [text.lower().split() for text in texts]
    shingle_sets = [
        set(zip(*(words[n:] for n in range(5)))) or {tuple(words)}
        for words in tokenized_texts
    ]
    adjacency = np.array(
        [[len(a & b) / len(a | b) >= 0.8 for b in shingle_sets] for a in shingle_sets]
    )
    class_ids = np.arange(len(texts))
    for _ in texts:
        class_ids = np.where(adjacency, class_ids, len(texts)).min(axis=1)
    return list(zip(range(len(texts)), class_ids, adjacency.sum(axis=1) - 1))


def test_banding_maximizes_rows_per_band_for_target_recall():
    assert Banding.for_recall(0.8, 0.9999) == Banding(bands=24, rows=5)
    assert Banding.for_recall(0.8, 0.9).rows > 5
    with pytest.raises(ValueError):
        Banding.for_recall(0.01, 0.9999)


def test_band_collision_rate_matches_theory():
    texts = [
        " ".join(f"w{pair}-{n}" for n in range(start, start + 94))
        for pair in range(500)
        for start in (0, 10)
    ]
    bands = Banding(24, 5).band_hashes(*shingle_hashes(pa.array(texts), 5))
    collisions = (bands[::2] == bands[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(24 * 0.8**5, rel=0.05)
    assert collisions.var() == pytest.approx(24 * 0.8**5 * (1 - 0.8**5), rel=0.25)


@pytest.mark.parametrize(
    "rule",
    [SimilarityConfig(), SimilarityConfig(block_texts=7)],
    ids=["one tile", "many tiles"],
)
def test_clusters_and_link_counts_match_brute_force(spark, rule):
    rng = Random(0)
    texts = [
        apply_random_edits(generate_text(0, 150), rng, rng.randint(0, 4))
        for _ in range(120)
    ]
    texts += [
        apply_random_edits(generate_text(n // 3, 100), rng, n % 4) for n in range(3, 60)
    ]
    texts += [
        f"{generate_text(500, 60)} {generate_text(n, n % 25 + 1)}"
        for n in range(600, 640)
    ]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], rng, 1))
    exactly_at_threshold = [" ".join(f"w{n}" for n in range(size)) for size in (8, 9)]
    texts += [
        *exactly_at_threshold,
        texts[130].upper(),
        "two words",
        "two\twords",
        "two others",
    ]
    rng.shuffle(texts)
    docs = make_documents(spark, texts)
    expected = compare_all_pairs(texts)
    assert sorted(map(tuple, jaccard_join(docs, rule).collect())) == expected
    deduplicated_rows = drop_near_duplicates(docs, rule).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == sorted(
        {class_id for _, class_id, _ in expected}
    )


@pytest.fixture
def shipped(monkeypatch) -> list[int]:
    """Record the number of texts each comparison step sends to its tiles."""
    counts, original_tiles = [], jaccard._tiles

    def spy_tiles(*args):
        counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(jaccard, "_tiles", spy_tiles)
    return counts


def test_deduplicating_large_cluster_scales_linearly(spark, shipped):
    texts = [
        apply_random_edits(generate_text(0, 200), Random(n), 1) for n in range(1_000)
    ]
    assert (
        drop_near_duplicates(
            make_documents(spark, texts), SimilarityConfig(block_texts=10)
        ).count()
        == 1
    )
    assert sum(shipped) < 10 * len(texts)


def test_counting_links_in_large_dense_cluster_scales_linearly(spark, shipped):
    texts = [
        apply_random_edits(generate_text(0, 300), Random(n % 900), 1)
        for n in range(1_000)
    ]
    rows = jaccard_join(
        make_documents(spark, texts), SimilarityConfig(block_texts=10)
    ).collect()
    assert sorted(map(tuple, rows)) == [(n, 0, 999) for n in range(1_000)]
    assert sum(shipped) < 10 * len(texts)


def test_skips_intra_cluster_comparisons_when_anchor_is_outside_cluster(
    spark, shipped, monkeypatch
):
    original_nodes = jaccard._nodes
    monkeypatch.setattr(
        jaccard,
        "_nodes",
        lambda signatures_df: original_nodes(signatures_df).withColumn(
            "node", F.col("first_id")
        ),
    )
    anchor_text = f"{generate_text(0, 300)} {generate_text(1, 100)}"
    texts = [
        anchor_text,
        *(
            apply_random_edits(generate_text(0, 300), Random(n), 1)
            for n in range(1_000)
        ),
    ]
    deduplicated_rows = drop_near_duplicates(
        make_documents(spark, texts), SimilarityConfig(block_texts=10)
    ).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == [0, 1]
    assert shipped[-1] > len(texts) / 2 and sum(shipped) < 10 * len(texts)


def test_assigns_clusters_to_edge_case_rows(spark):
    docs = table(
        spark,
        [
            *EDGE_CASE_ROWS,
            (8, f"{LONG_TEXT} more", "en", "a", 0),
            (9, EDGE_CASE_ROWS[3][1], "en", "a", 0),
        ],
    )
    rows = jaccard_join(
        with_conflicting_columns(docs, "class_id", "bands", "node")
    ).collect()
    assert Counter(map(tuple, rows)) == Counter(
        [
            (1, 1, 2),
            (2, 1, 2),
            (3, 1, 2),
            (None, 9, 1),
            (9, 9, 1),
            (5, 5, 1),
            (8, 5, 1),
            *[(6, 6, 1), (7, 7, 0)] * 2,
        ]
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        table(
            spark, [*EDGE_CASE_ROWS, (9, f"{EDGE_CASE_ROWS[3][1]} more", "en", "a", 0)]
        ),
        "leads",
        "precedence",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 5, 6, 7, 7, 9]


def test_empty_input_returns_no_rows(nothing):
    assert jaccard_join(nothing).count() == drop_near_duplicates(nothing).count() == 0
