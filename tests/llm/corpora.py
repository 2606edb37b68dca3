"""Small synthetic corpora for tests."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.tables import SCHEMAS
from tillhouse.sources.inputs import literal_rows

SYLLABLES = ("ba", "ke", "li", "mo", "nu", "ré", "sa", "tö")


def generate_text(seed: int, n_words: int, syllables: int = 4) -> str:
    """Generate synthetic text with 8 words per sentence and 24 words per line."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, syllables)))
        for _ in range(n_words)
    ]
    separators = [
        ".\n" if n % 24 == 23 else ". " if n % 8 == 7 else " "
        for n in range(n_words - 1)
    ]
    return "".join(
        word + separator for word, separator in zip(words, [*separators, "."])
    )


LONG_TEXT = generate_text(99, 200_000)

# Covers nulls in every column, empty and long texts, a duplicate row, and two distinct rows with the same ID.
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \t\r\n\x0b\x0c ", "en", "a", 7),
    (None, generate_text(1, 70), "en", "b", 5),
    (5, LONG_TEXT, "en", "b", len(LONG_TEXT)),
    (6, generate_text(2, 90), "de", None, 1),
    (6, generate_text(2, 90), "de", None, 1),
    (7, "One", "en", "a", 3),
    (7, "İx y 😀\x1cz </s> <|endoftext|> \x00 á", "en", "é", 9),
]


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(
        spark,
        [
            (doc_id, text, "en", "web", len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
    )


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return literal_rows(spark, rows, SCHEMAS["documents"]).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus columns whose names collide with operator internals or require quoting."""
    edge_case_names = (
        "col",
        "row",
        "key",
        "id",
        "size",
        "digest",
        "rank",
        "rest",
        "a.b",
        "c`d",
    )
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in dict.fromkeys([*names, *edge_case_names])
        ),
    )
