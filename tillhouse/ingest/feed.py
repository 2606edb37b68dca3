"""Validation of the typed sales feed. Records are accepted or rejected; their values are never modified."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_or_zero
from tillhouse.functions.rules import (
    violates_any_rule,
    first_violated_rule,
    passes_all_rules,
)
from tillhouse.schema import (
    IS_BLANK,
    LINES,
    MEASURES,
    PRODUCT_ID_FORMAT,
    Rule,
    max_length,
)
from tillhouse.sources.inputs import FEED_COLUMNS, FEED_FIELDS, read_input
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FEED_TEXT_MAX_LENGTHS = {
    field.name: field.max_length for field in FEED_FIELDS if field.max_length
}

# Null measures and malformed IDs pass these rules. They are caught downstream, when loading the target tables.
IMPORT_RULES = (
    *(
        Rule("missing_text", (column,), "{0} IS NULL OR " + IS_BLANK)
        for column in FEED_TEXT_MAX_LENGTHS
    ),
    Rule("bad_number", ("quantity", "sales"), "{0} <= 0 OR {1} < 0"),
)
LENGTH_RULES = tuple(
    max_length(column, limit) for column, limit in FEED_TEXT_MAX_LENGTHS.items()
)
STAGING_RULES = IMPORT_RULES + LENGTH_RULES
# Additional rules a record must pass to be loaded as an order line with its own measures.
LINE_RULES = (
    PRODUCT_ID_FORMAT,
    *(rule for rule in LINES.rules if set(rule.columns) <= set(MEASURES)),
)


def validate_records(feed: DataFrame) -> DataFrame:
    """Add ``is_valid`` and ``reject_reason`` to every record."""
    reason = first_violated_rule(IMPORT_RULES)
    return feed.withColumns({"is_valid": reason.isNull(), "reject_reason": reason})


def staged_records(feed: DataFrame) -> DataFrame:
    """Return the records eligible for loading: valid ones whose strings are within the length limits."""
    return feed.where(passes_all_rules(*STAGING_RULES))


def rejected_records(feed: DataFrame, *rules: Rule) -> DataFrame:
    """Return the records that violate any of the rules, with the first violation as ``reject_reason``."""
    return feed.where(violates_any_rule(*rules)).withColumn(
        "reject_reason", first_violated_rule(rules)
    )


def read_staged(spark: SparkSession, source: str) -> DataFrame:
    return staged_records(read_input(spark, source, "sales_feed"))


def import_counts() -> list[Column]:
    """Return aggregate expressions that count valid and invalid records after validation."""
    return [
        F.count_if("is_valid").alias("valid_records"),
        F.count_if(~F.col("is_valid")).alias("invalid_records"),
    ]


def log_import(valid_count: int, invalid_count: int) -> None:
    log.info("Feed import: %d records accepted, %d skipped", valid_count, invalid_count)


def validate_feed(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate every feed record and write ``accepted_feed`` and ``rejected_feed`` in a single pass."""
    records = validate_records(
        read_input(spark, source, "sales_feed").select(FEED_COLUMNS)
    )
    warehouse = Warehouse(spark, target, source)
    target_table = F.when(F.col("is_valid"), "accepted_feed").otherwise("rejected_feed")
    committed = warehouse.commit(
        replace=warehouse.split(
            records, target_table, ["accepted_feed", "rejected_feed"]
        )
    )
    return committed["accepted_feed"].unionByName(committed["rejected_feed"])


def import_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count valid and invalid records per delivery, plus a grand total row with a null ``delivery_no``."""
    records = validate_records(read_input(spark, source, "sales_feed"))
    delivery_counts = records.groupBy("delivery_no").agg(*import_counts())
    # A rollup would omit the grand total for an empty feed. Spark reuses the shuffle for this aggregation.
    grand_total = delivery_counts.agg(
        *(sum_or_zero(column).alias(column) for column in delivery_counts.columns[1:])
    )
    return delivery_counts.unionByName(grand_total, allowMissingColumns=True)
