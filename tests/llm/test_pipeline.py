from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.llm.test_packing import count_sequences
from tests.llm.test_toxicity import generate_toxic_text
from tillhouse.llm.tables import SCHEMAS
from tillhouse.sources.inputs import literal_rows
from tillhouse.sources.scratch import materialize

# The password is synthetic test data.
TEXT_WITH_SECRET = f"{generate_text(900, 60)} password=3fa9c07d41be52a86e"
TOXIC = set(range(104, 400, 8))
ROWS = [
    (
        n,
        generate_toxic_text(n) if n in TOXIC else generate_text(n, 60),
        "en",
        "cde"[n % 3],
        0,
    )
    for n in range(100, 400)
]
ROWS += [
    (400, generate_text(101, 60), "en", "c", 0),
    (401, f"{generate_text(102, 60)} more", "en", "c", 0),
    (402, TEXT_WITH_SECRET, "en", "c", 0),
]


def write_corpus(spark, corpus_dir, rows) -> str:
    labels = [(row[0], 1, int(row[0] in TOXIC)) for row in rows]
    table(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    literal_rows(spark, labels, SCHEMAS["labels"]).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_all_stages_end_to_end_with_edge_case_rows_and_conflicting_columns(
    spark, tmp_path
):
    corpus_dir = write_corpus(spark, tmp_path, ROWS)
    docs = input_df = with_conflicting_columns(
        table(spark, ROWS + EDGE_CASE_ROWS),
        "score",
        "spans",
        "secrets",
        "shard",
        "length",
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, corpus_dir))
        results[name] = docs.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }

    assert Counter(row[0] for row in ROWS + EDGE_CASE_ROWS) - id_counts[
        "toxicity"
    ] == Counter(TOXIC)
    assert id_counts["toxicity"] - id_counts["near_duplicates"] == Counter(
        [2, 3, 6, 400, 401]
    )
    (redacted_row,) = set(results["secrets"]) - set(results["near_duplicates"])
    assert redacted_row.text.endswith(
        "password=[SECRET]"
    ) and redacted_row.n_chars == len(redacted_row.text)
    assert (
        set(results["mixing"]) <= set(results["secrets"])
        and max(Counter(results["mixing"]).values()) == 3
    )
    assert all(row.score == row.shard == "mine" for row in results["mixing"])
    assert (
        Counter(row.doc_id for row in results["packing"] if row.piece == 0)
        == id_counts["mixing"]
    )
    total_tokens = sum(row.length for row in results["packing"])
    assert count_sequences(results["packing"], 2048) == pytest.approx(
        total_tokens / 2048, rel=0.02
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).count() == 0
