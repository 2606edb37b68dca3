"""Reconcile the sales view with the fact table to find missing or overstated sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import EXACT_MONEY, sum_or_zero
from tillhouse.operators.joins import skew_join
from tillhouse.reports.view import (
    COPIED_COLUMNS,
    orders_with_dimensions,
    products_with_dimensions,
    view_rows,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import read_tables


def reconcile_view_with_lines(spark: SparkSession, source: str) -> DataFrame:
    """Summarise lines by their outcome in the view: filtered out, unmatched, included once or duplicated.

    A line's view row count is its product-side match count times its order-side match count,
    so the view itself is never built.
    """
    tables = read_tables(spark, source)
    product_matches = materialize(
        products_with_dimensions(tables)
        .groupBy("product_id")
        .agg(F.count("*").alias("product_paths"))
    )
    stored_orders = tables["order"].selectExpr("order_id", "0 AS paths")
    order_matches = (
        orders_with_dimensions(tables)
        .selectExpr("order_id", "1 AS paths")
        .unionByName(stored_orders)
        .groupBy("order_id")
        .agg(F.sum("paths").alias("order_paths"))
    )
    lines = skew_join(tables["order_product"], product_matches, ["product_id"], "left")
    lines = skew_join(lines, order_matches, ["order_id"], "left")

    has_sales = F.expr("(sales > 0) IS TRUE")
    view_row_count = F.when(has_sales, F.col("product_paths") * F.col("order_paths"))
    outcome = (
        F.when(~has_sales, "no_sales")
        .when(F.isnull("product_paths"), "product_path")
        .when(F.isnull("order_paths"), "order_missing")
        .when(view_row_count == 0, "order_path")
        .when(view_row_count > 1, "multiplied")
        .otherwise("once")
    )
    subtotals = lines.groupBy(
        outcome.alias("fate"), view_row_count.alias("copies")
    ).agg(F.count("*").alias("lines"), F.sum("sales").alias("sales"))
    return subtotals.groupBy("fate").agg(
        F.sum("lines").alias("line_count"),
        sum_or_zero("sales").cast(EXACT_MONEY).alias("line_sales"),
        sum_or_zero(F.col("lines") * F.col("copies")).alias("view_rows"),
        sum_or_zero(F.col("sales") * F.col("copies"))
        .cast(EXACT_MONEY)
        .alias("view_sales"),
    )


def duplicate_view_rows(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate view rows and the amount by which they may overstate sales."""
    return (
        view_rows(read_tables(spark, source))
        .groupBy(*COPIED_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .where("copies > 1")
        .withColumn(
            "surplus_sales", (F.col("sales") * (F.col("copies") - 1)).cast(EXACT_MONEY)
        )
    )
