"""Product ranking reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import EXACT_MONEY, percent, round_money
from tillhouse.operators.numbering import rank_with_running_total
from tillhouse.reports.view import view_rows
from tillhouse.sources.warehouse import read_tables


def best_and_worst_products(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """List each region's ``k`` most and least profitable products.

    Spark also applies the rank filter before the window's shuffle, so a region's task receives
    only ``k`` rows from each upstream task.
    """
    totals = (
        view_rows(read_tables(spark, source))
        .where("profit IS NOT NULL")
        .groupBy("region_name", "product_id")
        .agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))
    )
    scored = totals.selectExpr(
        "*", "stack(2, 'best', -profit, 'worst', profit) AS (list_name, score)"
    )
    rank_window = Window.partitionBy("region_name", "list_name").orderBy(
        "score", "product_id"
    )
    return scored.select(
        "region_name",
        "list_name",
        F.row_number().over(rank_window).alias("list_rank"),
        "product_id",
        round_money(F.col("sales")).alias("total_sales"),
        round_money(F.col("profit")).alias("total_profit"),
    ).where(F.col("list_rank") <= k)


def product_sales_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Rank products by sales, with their cumulative share of total sales (Pareto analysis)."""
    totals = (
        view_rows(read_tables(spark, source))
        .groupBy("product_id")
        .agg(F.sum("sales").alias("total_sales"))
    )
    sort_order = [F.desc("total_sales"), "product_id"]
    ranked = rank_with_running_total(
        totals, sort_order, "total_sales", "sales_rank", "running_sales"
    )
    grand_total = ranked.select(F.sum("total_sales")).scalar()
    return ranked.select(
        "product_id",
        "sales_rank",
        "total_sales",
        F.col("running_sales").cast(EXACT_MONEY),
        percent(F.col("running_sales"), grand_total)
        .cast("decimal(5,2)")
        .alias("running_percent"),
    )
