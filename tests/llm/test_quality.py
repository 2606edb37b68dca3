import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.jobs import quality_verdicts
from tillhouse.llm.quality import clean_documents
from tillhouse.llm.words import WORD_PATTERN

METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_implementation(spark, odd):
    texts = [
        "a a a a",
        "a b c",
        "a b c",
        "x y\nx y\n \n \nx y \nx y",
        "#1 <b> & c|d",
        generate_text(1, 300, syllables=1),
    ]
    rows = clean_documents(
        with_conflicting_columns(
            odd.union(make_documents(spark, texts)), "kept", "n_words", "clean_text"
        )
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + len(texts)
    for row in rows:
        assert tuple(row[name] for name in METRICS) == reference_metrics(row.text)
        assert row.kept == (not row.base_failed)


def test_line_filters_remove_matching_lines_and_preserve_prose(spark):
    expected_faults = {
        "Home | News | Shop | Contact.": "navigation",
        "  Back to top!": "navigation",
        "© Some Shop. All rights reserved.": "boilerplate",
        "This site uses cookies.": "boilerplate",
        "a heading without an end": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "ba### ke$$$ li%%% mo.": "punctuation",
        'She said: "It costs $5, or 10% less."': None,
        "这是一句话。": None,
        f"Our privacy policy says {generate_text(3, 20)} {generate_text(4, 20)}": None,
        " ": None,
    }
    body = generate_text(1, 96)
    rows = clean_documents(
        make_documents(spark, [f"{line}\n{body}" for line in expected_faults])
    ).collect()
    assert [row.line_faults for row in rows] == [
        [fault] if fault else [] for fault in expected_faults.values()
    ]
    assert all(
        row.kept and row.clean_text == (body if row.line_faults else row.text)
        for row in rows
    )


def test_rejects_document_when_cleaning_removes_more_than_half(spark):
    body = generate_text(1, 60).replace("\n", " ")
    texts = [f"{body}\n{'x' * size}" for size in (len(body), len(body) + 1)]
    at_threshold, above_threshold = clean_documents(
        make_documents(spark, texts)
    ).collect()
    assert (at_threshold.lost_share, at_threshold.kept) == (pytest.approx(0.5), True)
    assert (above_threshold.base_failed, above_threshold.kept) == (False, False)


def test_empty_input_returns_no_rows(nothing):
    assert clean_documents(nothing).count() == 0


def test_verdicts_match_quality_labels(spark, sample):
    labelled_df = quality_verdicts(spark, sample).join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.where("n_words >= 50")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1
