"""Four post-load integrity checks. Their results are informational and never fail a job."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_or_zero
from tillhouse.functions.rules import violates_any_rule
from tillhouse.operators.joins import anti_join
from tillhouse.operators.merge import union_all
from tillhouse.schema import POSITIVE_QUANTITY
from tillhouse.sources.scratch import checkpoint
from tillhouse.sources.warehouse import Tables, read_tables

log = logging.getLogger(__name__)

ORPHAN_CHECKS = {
    "orphan_products": ("product", "sub_category"),
    "orphan_lines": ("order_product", "order"),
}


def count_orphans(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Return a single-row count of child rows whose join key is null or has no matching parent.

    Child rows are pre-aggregated by key, so each key is joined only once.
    """
    key_counts_df = child_df.groupBy(join_key).count()
    return key_counts_df.join(
        parent_df.select(join_key).distinct(), join_key, "left_anti"
    ).agg(sum_or_zero("count"))


def count_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return a single-row count of duplicates: total rows minus distinct non-null keys."""
    return df.agg(F.count("*") - F.count_distinct(key))


def audit(tables: Tables) -> DataFrame:
    """Run the four integrity checks and log a warning for each non-zero issue count."""
    checks = {
        check: count_orphans(tables[child], tables[parent], f"{parent}_id")
        for check, (child, parent) in ORPHAN_CHECKS.items()
    }
    checks["invalid_quantities"] = (
        tables["order_product"]
        .where(violates_any_rule(POSITIVE_QUANTITY))
        .agg(F.count("*"))
    )
    checks["duplicate_product_ids"] = count_duplicates(tables["product"], "product_id")
    counts_df = union_all(
        count_df.select(F.lit(name), "*").toDF("check_name", "issue_count")
        for name, count_df in checks.items()
    )
    report_df = checkpoint(counts_df)
    for check_name, issue_count in report_df.where("issue_count > 0").collect():
        log.warning("Integrity audit: %s = %d", check_name, issue_count)
    return report_df


def orphan_rows(spark: SparkSession, source: str) -> DataFrame:
    """List the orphan products and order lines counted by the audit, with their missing parent keys."""
    tables = read_tables(spark, source)
    return union_all(
        anti_join(
            tables[child], tables[parent], [f"{parent}_id"], keyed=True
        ).selectExpr(
            f"'{check}' AS check_name",
            f"string({child}_id) AS row_key",
            f"string({parent}_id) AS missing_key",
        )
        for check, (child, parent) in ORPHAN_CHECKS.items()
    )


def integrity_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count orphan products, orphan lines, invalid quantities and duplicate product ids."""
    return audit(read_tables(spark, source))
