"""Redaction of text spans with placeholders."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def redact(text_col: str, spans_col: str) -> Column:
    """Replace each span, a struct of ``kind``, ``start`` and ``end``, with a ``[KIND]`` placeholder.

    Overlapping spans are merged into one placeholder with the kind of the earliest span. Null text stays null.
    """

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = F.col(text_col).substr(
            acc["done"] + 1, span["start"] - acc["done"]
        )
        appended = F.concat(
            acc["output"], preceding_text, F.lit("["), F.upper(span["kind"]), F.lit("]")
        )
        output = F.when(span["start"] >= acc["done"], appended).otherwise(acc["output"])
        return F.struct(
            output.alias("output"), F.greatest(acc["done"], span["end"]).alias("done")
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["output"], F.substr(text_col, acc["done"] + 1))

    sorted_spans = F.array_sort(
        spans_col,
        lambda left, right: F.signum(left["start"] - right["start"]).cast("int"),
    )
    initial = F.struct(F.lit("").alias("output"), F.lit(0).cast("bigint").alias("done"))
    return F.aggregate(sorted_spans, initial, redact_span, append_remainder)
