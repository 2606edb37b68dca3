"""Strict CSV parsing for the sales feed.

Spark's CSV reader is permissive: it closes unterminated quotes, pads short lines, skips empty ones and
reads ``1e3`` as a number. An import must reject those lines and report their location, so records are
parsed line by line with a regular expression instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.rules import violates_any_rule
from tillhouse.functions.text import try_cast_strict
from tillhouse.ingest.feed import IMPORT_RULES, LENGTH_RULES, log_import
from tillhouse.sources import files
from tillhouse.sources.inputs import FEED_COLUMNS, FEED_FIELDS, read_input
from tillhouse.sources.text_files import read_numbered_lines
from tillhouse.sources.warehouse import Warehouse

CSV_TABLES = STAGED_CSV, REJECTED_CSV = "staged_csv", "rejected_csv"

# Matches one RFC 4180 field. Possessive quantifiers never backtrack, so matching is linear in line length.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_RECORD = rf"^{_FIELD}(?:,{_FIELD}){{{len(FEED_FIELDS) - 1}}}\z"


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def _split_fields(record: Column) -> Column:
    """Split a record into field values, or return null if it is malformed. Unquoted records use a plain split."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),")
    )
    values = F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )
    return F.when(record.rlike(_RECORD), values)


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text``, adding a ``status`` and the eight typed feed columns.

    The status is the first of ``malformed``, ``bad_number``, ``invalid``, ``too_long`` and
    ``staged`` that applies. The first two leave all feed columns null.
    """
    text = F.col("line_text")
    record = F.when(
        text.endswith("\r"), F.substring(text, 1, F.length(text) - 1)
    ).otherwise(text)
    split_df = lines.withColumn("record", record).withColumn(
        "fields", _split_fields(F.col("record"))
    )
    untyped_df = split_df.selectExpr(
        *lines.columns,
        "fields IS NOT NULL AS well_formed",
        *(
            f"nullif(fields[{index}], '') AS {name}_text"
            for index, name in enumerate(FEED_COLUMNS)
        ),
    )
    typed_df = untyped_df.withColumns(
        {f.name: try_cast_strict(F.col(f"{f.name}_text"), f.type) for f in FEED_FIELDS}
    )
    numeric_columns = [field.name for field in FEED_FIELDS if field.type != "string"]
    casts_succeeded = F.expr(
        " AND ".join(
            f"({name} IS NOT NULL OR {name}_text IS NULL)" for name in numeric_columns
        )
    )
    status = (
        F.when(~F.col("well_formed"), "malformed")
        .when(~casts_succeeded, "bad_number")
        .when(violates_any_rule(*IMPORT_RULES), "invalid")
        .when(violates_any_rule(*LENGTH_RULES), "too_long")
        .otherwise("staged")
    )
    is_parsed = F.col("well_formed") & casts_succeeded
    values = [F.when(is_parsed, F.col(name)).alias(name) for name in FEED_COLUMNS]
    return typed_df.select(*lines.columns, status.alias("status"), *values)


def _read_raw_lines(spark: SparkSession, source: str) -> DataFrame:
    if files.exists(spark, f"{source}/feed_csv.parquet"):
        return read_input(spark, source, "feed_csv").distinct()
    return read_numbered_lines(spark, source)


def stage_csv(warehouse: Warehouse, source: str) -> None:
    """Parse the CSV sales in ``source`` and stage them as ``staged_csv`` and ``rejected_csv`` in a single pass."""
    parsed_df = parse_feed_lines(
        _read_raw_lines(warehouse.spark, source).where("line_no > 1")
    )
    is_staged = F.col("status") == "staged"
    records = parsed_df.withColumn("line_text", F.when(~is_staged, F.col("line_text")))
    target_table = F.when(is_staged, STAGED_CSV).otherwise(REJECTED_CSV)
    warehouse.stage(replace=warehouse.split(records, target_table, CSV_TABLES))
    log_import(*(warehouse[name].count() for name in CSV_TABLES))


def ingest_feed_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse raw CSV sales, writing valid records to ``staged_csv`` and the rest to ``rejected_csv``.

    ``source`` contains either the ``feed_csv`` dataset, in which re-uploaded lines are deduplicated, or
    the raw CSV files. The first line of each file is its header. Returns all non-header lines.
    ``target`` can then be used as the source for either full load.
    """
    warehouse = Warehouse(spark, target, source)
    stage_csv(warehouse, source)
    warehouse.commit()
    return warehouse[STAGED_CSV].unionByName(warehouse[REJECTED_CSV]).drop("line_text")
