"""Sales, profit and margin by region, category and segment."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import percent, profit_status, round_money
from tillhouse.reports.view import order_totals, view_rows
from tillhouse.sources.warehouse import Tables, read_tables


def money_totals() -> list[Column]:
    return [
        round_money(F.sum("sales")).alias("total_sales"),
        round_money(F.sum("profit")).alias("total_profit"),
    ]


def weighted_margin() -> Column:
    """Return the sales-weighted profit margin, computed from unrounded sums."""
    return percent(F.sum("profit"), F.sum("sales")).alias("profit_margin")


def region_report(tables: Tables) -> DataFrame:
    totals = order_totals(tables).groupBy("region_name").agg(*money_totals())
    return totals.orderBy(F.desc("total_sales"), "region_name")


def category_report(tables: Tables) -> DataFrame:
    group_cols = ["category_name", "sub_category_name"]
    totals = (
        view_rows(tables).groupBy(group_cols).agg(*money_totals(), weighted_margin())
    )
    return totals.orderBy(F.desc_nulls_first("profit_margin"), *group_cols)


def sales_by_region(spark: SparkSession, source: str) -> DataFrame:
    """Report total sales and profit for each region, highest sales first."""
    return region_report(read_tables(spark, source))


def category_margin(spark: SparkSession, source: str) -> DataFrame:
    """Rank (category, sub-category) pairs by profit margin."""
    return category_report(read_tables(spark, source))


def sales_cube(spark: SparkSession, source: str) -> DataFrame:
    """Compute totals by region, category and segment with all subtotals; a null name marks a subtotal.

    Rows are pre-aggregated before the cube to avoid expanding each view row eight times.
    """
    group_cols = ["region_name", "category_name", "segment_name"]
    base_totals = (
        view_rows(read_tables(spark, source))
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("lines"),
            *(
                F.sum(measure).alias(measure)
                for measure in ("quantity", "sales", "profit")
            ),
        )
    )
    return base_totals.cube(group_cols).agg(
        F.sum("lines").alias("line_count"),
        F.sum("quantity").alias("total_quantity"),
        *money_totals(),
        weighted_margin(),
    )


def profit_status_mix(spark: SparkSession, source: str) -> DataFrame:
    """Break down lines by profit status (loss, break-even or profit) for each region and sub-category."""
    group_cols = ["region_name", "category_name", "sub_category_name"]
    status_totals = (
        view_rows(read_tables(spark, source))
        .groupBy(*group_cols, profit_status().alias("profit_status"))
        .agg(F.count("*").alias("line_count"), *money_totals())
    )
    group_line_count = F.sum("line_count").over(Window.partitionBy(group_cols))
    return status_totals.select(
        *group_cols,
        "profit_status",
        "line_count",
        percent(F.col("line_count"), group_line_count)
        .cast("decimal(5,2)")
        .alias("line_percent"),
        "total_sales",
        "total_profit",
    )
