"""Sales trend reports. Window functions run over daily or monthly aggregates, never individual lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.defaults import AS_OF
from tillhouse.functions.calendar import (
    date_spine,
    is_weekday,
    order_month,
    year_before,
)
from tillhouse.functions.measures import percent, sum_or_zero, round_money
from tillhouse.reports.view import view_for_orders, view_rows
from tillhouse.sources.warehouse import read_tables

WEEK_LOOKBACK_DAYS = 6


def daily_sales_calendar(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each region's sales for every day of the last year, with a rolling seven-day total."""
    tables = read_tables(spark, source)
    start_date = year_before(as_of)
    daily_totals = (
        view_for_orders(
            tables,
            F.col("order_date").between(
                F.date_sub(start_date, WEEK_LOOKBACK_DAYS), as_of
            ),
        )
        .groupBy("region_name", F.col("order_date").alias("calendar_date"))
        .agg(F.count("*").alias("lines"), F.sum("sales").alias("sales"))
    )
    regions = tables["region"].select("region_name").distinct()
    calendar = regions.withColumn(
        "calendar_date", F.explode(date_spine(as_of, WEEK_LOOKBACK_DAYS))
    )
    date_window = Window.partitionBy("region_name").orderBy("calendar_date")
    rolling_sales = F.sum("sales").over(date_window.rowsBetween(-WEEK_LOOKBACK_DAYS, 0))
    return (
        calendar.join(daily_totals, ["region_name", "calendar_date"], "left")
        .select(
            "calendar_date",
            "region_name",
            is_weekday("calendar_date").alias("is_weekday"),
            F.zeroifnull("lines").alias("line_count"),
            round_money(F.zeroifnull("sales")).alias("total_sales"),
            round_money(F.zeroifnull(rolling_sales)).alias("sales_7_days"),
        )
        .where(F.col("calendar_date") >= start_date)
    )


def monthly_sales_growth(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly sales by category and segment, with year-to-date totals and year-over-year growth."""
    group_cols = ["category_name", "segment_name"]
    monthly_totals = (
        view_rows(read_tables(spark, source))
        .where("order_date IS NOT NULL")
        .groupBy(*group_cols, order_month())
        .agg(sum_or_zero("sales").alias("sales"))
    )
    year = F.year("order_month")
    month = F.month("order_month")
    ytd_window = Window.partitionBy(*group_cols, year).orderBy(month)
    prior_year_window = (
        Window.partitionBy(group_cols).orderBy(year * 12 + month).rangeBetween(-12, -12)
    )
    with_prior_year = monthly_totals.withColumn(
        "prior", F.max("sales").over(prior_year_window)
    )
    sales = F.col("sales")
    prior_sales = F.col("prior")
    return with_prior_year.select(
        *group_cols,
        "order_month",
        round_money(sales).alias("total_sales"),
        round_money(F.sum(sales).over(ytd_window)).alias("year_to_date_sales"),
        round_money(prior_sales).alias("prior_year_sales"),
        percent(sales - prior_sales, prior_sales).alias("growth_percent"),
    )
