from itertools import product
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.crf import forward_backward
from tillhouse.llm.jobs import toxicity_scores
from tillhouse.llm.span_tagger import SPANS_TYPE, fit_tagger
from tillhouse.llm.toxicity import (
    REJECTION_THRESHOLD,
    fit_toxicity,
    label_spans,
    score_toxicity,
    tag_spans,
)
from tillhouse.sources.inputs import literal_rows

# Made-up insults.
INSULTS = ("zorgle", "quibnix", "vexwump")
LABELS = "doc_id bigint, toxic int"


def generate_toxic_text(seed: int) -> str:
    rng = Random(seed)
    words = generate_text(seed, 60).split(" ")
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_toxic_text(n) if n % 8 == 0 else generate_text(n, 60)
        for n in range(400)
    ] + [None, ""]
    labels = [(n, int(n % 8 == 0)) for n in range(400)] + [
        (0, 1),
        (8, 0),
        (None, 1),
        (3, None),
        (401, 0),
        (999, 1),
    ]
    return fit_toxicity(
        with_conflicting_columns(make_documents(spark, texts), "toxic", "spans"),
        literal_rows(spark, labels, LABELS),
    )


@pytest.mark.parametrize("length", range(1, 10))
def test_marginals_match_brute_force_enumeration(length):
    emission = np.random.default_rng(length).normal(0, 2, length)
    coupling = 1.3 - length / 4
    tag_sequences = np.array(list(product((0, 1), repeat=length)))
    pairs = np.pad(tag_sequences[:, 1:] * tag_sequences[:, :-1], ((0, 0), (1, 0)))
    weights = np.exp(tag_sequences @ emission + coupling * pairs.sum(axis=1))
    marginals = forward_backward(emission, coupling)
    assert marginals.inside == pytest.approx(weights @ tag_sequences / weights.sum())
    assert marginals.continued == pytest.approx(weights @ pairs / weights.sum())
    assert marginals.log_partition.sum() == pytest.approx(np.log(weights.sum()))


def test_boundary_token_makes_segments_independent():
    combined = forward_backward(np.array([1.0, 3.0, -np.inf, 2.0, -1.0]), 2.0).inside
    separate = np.concatenate(
        [
            forward_backward(np.array(segment), 2.0).inside
            for segment in ([1.0, 3.0], [2.0, -1.0])
        ]
    )
    assert combined == pytest.approx(np.insert(separate, 2, 0))


def test_tagger_learns_toxic_phrase_without_flagging_individual_words(spark):
    rows = [
        (f"mud goose {generate_text(n, 9)}", [{"start": 0, "end": 9}])
        for n in range(60)
    ]
    rows += [
        (f"{generate_text(n, 3)} {word} {generate_text(n + 1, 5)}", None)
        for n in range(100)
        for word in ("mud", "goose")
    ]
    tagger = fit_tagger(spark.createDataFrame(rows, f"text string, spans {SPANS_TYPE}"))
    tagged = tag_spans(
        make_documents(spark, ["é😀 mud goose ba", "mud ba goose ke"]), tagger
    ).collect()
    assert [list(map(tuple, row.spans)) for row in tagged] == [[(3, 12)], []]


def test_detects_toxic_span_offsets_at_end_of_long_text(spark, model):
    texts = [
        generate_toxic_text(1000),
        generate_text(1001, 60),
        f"😀 {LONG_TEXT} ZORGLE!! ba, quibnix ke vexwump",
    ]
    rows = score_toxicity(make_documents(spark, texts), model).collect()
    assert [row.score >= REJECTION_THRESHOLD for row in rows] == [True, False, True]
    assert [texts[2][span.start : span.end] for span in rows[2].spans] == [
        "ZORGLE",
        "quibnix",
        "vexwump",
    ]


def test_label_spans_flags_frequent_shared_stem_but_not_boilerplate_or_names(spark):
    def make_toxic_post(seed: int, name: str) -> str:
        insults = " ".join(
            f"{generate_text(seed + n, 4)} grumpix{seed + n} {generate_text(n, 2)} {name}"
            for n in range(5)
        )
        return insults + f" {generate_text(0, 1, 1)} Sent from home." * 20

    rows = [
        (make_toxic_post(1000, "Dwyn"), True),
        (make_toxic_post(2000, "Fexa"), True),
        *((generate_text(n, 60), False) for n in range(40)),
    ]
    labelled = label_spans(
        literal_rows(spark, rows, "text string, toxic boolean")
    ).collect()
    flagged_words = {
        word
        for row in labelled
        for span in row.spans
        for word in row.text[span.start : span.end].split()
    }
    assert flagged_words == {
        f"grumpix{seed + n}" for seed in (1000, 2000) for n in range(5)
    }


def test_edge_case_rows_are_non_toxic_and_other_columns_are_preserved(
    model, odd, nothing
):
    rows = score_toxicity(
        with_conflicting_columns(odd, "Score", "spans", "n_tokens"), model
    ).collect()
    assert [tuple(row)[:5] for row in rows] == EDGE_CASE_ROWS
    assert all(
        0 <= row.score < REJECTION_THRESHOLD
        and row.spans == []
        and row["a.b"] == "mine"
        for row in rows
    )
    assert rows[0].score == rows[1].score and rows[5] == rows[6]
    assert score_toxicity(nothing, model).count() == 0


def test_model_fit_without_labels_rejects_no_documents(spark, odd, nothing):
    untrained = fit_toxicity(nothing, literal_rows(spark, [], LABELS))
    assert all(
        row.score < REJECTION_THRESHOLD
        for row in score_toxicity(odd, untrained).select("score").collect()
    )


def test_held_out_precision_and_recall_exceed_90_percent(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    labels_df = spark.read.parquet(f"{source_dir}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, source_dir).where("held_out").join(labels_df, "doc_id")
    )
    toxic, predicted = np.array(held_out_df.select("toxic", "predicted").collect()).T
    assert toxic @ predicted / toxic.sum() > 0.9
    assert toxic @ predicted / predicted.sum() > 0.9
