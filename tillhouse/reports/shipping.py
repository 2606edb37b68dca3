"""Shipping time and order backlog reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.defaults import AS_OF
from tillhouse.functions.calendar import date_spine, order_month, year_before
from tillhouse.functions.measures import days_to_ship, sum_or_zero
from tillhouse.functions.rules import passes_all_rules
from tillhouse.schema import DATE_ORDER
from tillhouse.sources.warehouse import Tables, read_tables


def _dated_orders(tables: Tables) -> DataFrame:
    """Return orders with an order date and a known ship mode, dropping exact duplicate order rows."""
    orders = tables["order"].where("order_date IS NOT NULL").distinct()
    return orders.join(tables["ship_mode"], "ship_mode_id")


def _count_orders_where(condition: str) -> Column:
    return sum_or_zero(F.when(F.expr(condition), F.col("orders")))


def _days_at_percentile(percentile: int) -> Column:
    reaches_percentile = F.expr(
        f"days >= 0 AND shipped_so_far * 100 >= shipped * {percentile}"
    )
    return F.min(F.when(reaches_percentile, F.col("days")))


def shipping_times(spark: SparkSession, source: str) -> DataFrame:
    """Summarise days to ship by ship mode and month, with the exact median and 95th percentile.

    Percentiles are computed from a histogram of days, so no task holds or sorts a month's orders.
    """
    group_cols = ["ship_mode_name", "order_month"]
    histogram = (
        _dated_orders(read_tables(spark, source))
        .groupBy("ship_mode_name", order_month(), days_to_ship().alias("days"))
        .agg(F.count("*").alias("orders"))
    )
    has_valid_duration = F.col("days") >= 0
    shipped_count = F.sum(F.when(has_valid_duration, F.col("orders")))
    month_window = Window.partitionBy(group_cols)
    cumulative = histogram.withColumns(
        {
            "shipped": shipped_count.over(month_window),
            "shipped_so_far": shipped_count.over(month_window.orderBy("days")),
        }
    )
    return cumulative.groupBy(group_cols).agg(
        F.sum("orders").alias("order_count"),
        _count_orders_where("days IS NULL").alias("unshipped_count"),
        _count_orders_where("days < 0").alias("early_count"),
        (
            F.sum(F.when(has_valid_duration, F.col("days") * F.col("orders")))
            / shipped_count
        ).alias("mean_days"),
        _days_at_percentile(50).alias("median_days"),
        _days_at_percentile(95).alias("p95_days"),
        F.max(F.when(has_valid_duration, F.col("days"))).alias("max_days"),
    )


def open_order_backlog(
    spark: SparkSession, source: str, as_of: date = AS_OF
) -> DataFrame:
    """Count unshipped orders at the end of each day of the last year.

    Each order contributes +1 when placed and -1 when shipped, so the backlog is a running sum of daily
    counts rather than a range join. Events before the reporting period are clamped to the day before it starts.
    """
    tables = read_tables(spark, source)
    start_date = year_before(as_of)
    events = (
        _dated_orders(tables)
        .where(passes_all_rules(DATE_ORDER) & (F.col("order_date") <= as_of))
        .where(F.isnull("ship_date") | (F.col("ship_date") >= start_date))
        .selectExpr(
            "ship_mode_name",
            "stack(2, order_date, true, ship_date, false) AS (day, placing)",
        )
        .where("day IS NOT NULL")
    )
    daily_counts = events.groupBy(
        "ship_mode_name",
        F.greatest("day", F.date_sub(start_date, 1)).alias("calendar_date"),
    ).agg(
        F.count_if("placing").alias("placed_count"),
        F.count_if(~F.col("placing")).alias("shipped_count"),
    )
    ship_modes = tables["ship_mode"].select("ship_mode_name").distinct()
    calendar = ship_modes.withColumn(
        "calendar_date", F.explode(date_spine(as_of, lead_in_days=1))
    )
    date_window = Window.partitionBy("ship_mode_name").orderBy("calendar_date")
    return (
        calendar.join(daily_counts, ["calendar_date", "ship_mode_name"], "left")
        .fillna(0, ["placed_count", "shipped_count"])
        .withColumn(
            "open_count",
            F.sum(F.col("placed_count") - F.col("shipped_count")).over(date_window),
        )
        .where(F.col("calendar_date") >= start_date)
    )
