"""End-to-end production pipeline from raw CSV files to a published warehouse and its reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import AS_OF, SEED
from tillhouse.functions.measures import sum_or_zero
from tillhouse.ingest.csv_lines import STAGED_CSV, stage_csv
from tillhouse.plans.migration import stage_direct_load
from tillhouse.quality.audit import audit
from tillhouse.reports.profitability import (
    category_report,
    weighted_margin,
    money_totals,
    region_report,
)
from tillhouse.reports.view import VIEW_NAME, sales_view, view_sort_order
from tillhouse.schema import LINES
from tillhouse.sources.warehouse import Tables, Warehouse


def load_csv(
    spark: SparkSession,
    csv_folder: str,
    target: str | None,
    seed: int = SEED,
    as_of: date | None = None,
) -> Warehouse:
    """Validate CSV sales, run a direct load for ``as_of`` (default: today), audit it and publish in one commit.

    Malformed and invalid CSV lines go to ``rejected_csv``, and records that cannot become an order line go to
    ``rejected_feed``, both with their file, line and reason. Audit counts are written to ``integrity_audit``.
    Registers the temp views ``sales_analytics``, ``sales_by_region`` and ``category_margin``, and returns the
    published warehouse.
    """
    warehouse = Warehouse(spark, target).start_over()
    stage_csv(warehouse, csv_folder)
    stage_direct_load(warehouse, warehouse[STAGED_CSV], as_of or date.today(), seed)
    warehouse.commit(replace={"integrity_audit": audit(warehouse)})
    sales_view(warehouse).orderBy(view_sort_order()).createOrReplaceTempView(VIEW_NAME)
    region_report(warehouse).createOrReplaceTempView("sales_by_region")
    category_report(warehouse).createOrReplaceTempView("category_margin")
    return warehouse


def catalogue_report(tables: Tables) -> DataFrame:
    """Return product counts, line counts and totals per sub-category. Assumes the tables pass validation."""
    amount_sums = [
        F.sum(F.when(F.col("sales") > 0, F.col(amount))).alias(amount)
        for amount in ("sales", "profit")
    ]
    product_totals_df = (
        tables[LINES.name]
        .groupBy("product_id")
        .agg(F.count("*").alias("lines"), *amount_sums)
    )
    counts = [
        F.count("*").alias("product_count"),
        sum_or_zero("lines").alias("line_count"),
    ]
    products_df = tables["product"].join(product_totals_df, "product_id", "left")
    totals_df = products_df.groupBy("sub_category_id").agg(
        *counts, *money_totals(), weighted_margin()
    )
    df = (
        tables["sub_category"]
        .join(tables["category"], "category_id")
        .join(totals_df, "sub_category_id", "left")
    )
    return df.select(
        "category_name", "sub_category_name", *totals_df.columns[1:]
    ).fillna(0, totals_df.columns[1:3])


def load_csv_to_reports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = AS_OF,
    seed: int = SEED,
) -> DataFrame:
    """Load raw CSV sales into a published warehouse and return the sub-category report.

    Each line is attributed to its product's stored sub-category. Totals include positive sales only.
    """
    return catalogue_report(load_csv(spark, source, target, seed, as_of))
