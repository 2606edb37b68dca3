"""Forecast monthly demand per category for the next twelve months."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.defaults import TRAINING_END
from tillhouse.functions.calendar import order_month
from tillhouse.reports.view import view_rows
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import read_tables

# Prior strength: at this many units sold, a category's seasonality and growth get the same weight as the global ones.
PRIOR_UNITS = 20_000


def _build_monthly_history(monthly: DataFrame, forecast_start: date) -> DataFrame:
    """Build a zero-filled monthly series per category, starting at its first sale, with a 12-month lag."""
    last_month = F.add_months(F.lit(forecast_start), -1)
    history = monthly.where(F.col("order_month") <= last_month)
    month_spine = (
        history.groupBy("category_name")
        .agg(F.min("order_month").alias("first_month"))
        .select(
            "category_name",
            F.explode(
                F.sequence("first_month", last_month, F.expr("INTERVAL 1 MONTH"))
            ).alias("order_month"),
        )
    )
    dense = month_spine.join(history, month_spine.columns, "left").fillna(0, ["units"])
    category_window = Window.partitionBy("category_name").orderBy("order_month")
    return dense.select(
        "category_name",
        F.month("order_month").alias("month"),
        "units",
        F.lag("units", 12).over(category_window).alias("year_earlier"),
        (F.add_months("order_month", 12) > last_month).alias("is_recent"),
    )


def _shrink_to_global(category_factor: Column, global_factor: Column) -> Column:
    """Shrink a category's factor towards the global factor, more strongly for categories with fewer units sold."""
    global_factor = F.coalesce(global_factor, F.lit(1.0))
    weight = F.col("all_units") / (F.col("all_units") + PRIOR_UNITS)
    return (
        weight * F.coalesce(category_factor, global_factor)
        + (1 - weight) * global_factor
    )


def forecast_monthly_demand(
    spark: SparkSession, source: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Forecast each category's units for twelve months, starting with the month of ``training_end``.

    The forecast is the product of last year's monthly mean, year-over-year growth and the month's
    seasonal index. Returns forecast and actual quantities.
    """
    forecast_start = training_end.replace(day=1)
    monthly = materialize(
        view_rows(read_tables(spark, source))
        .where("order_date IS NOT NULL AND quantity > 0")
        .groupBy("category_name", order_month())
        .agg(F.sum("quantity").alias("units"))
    )
    history = materialize(_build_monthly_history(monthly, forecast_start))
    growth = F.expr(
        "try_divide(sum(if(year_earlier IS NULL, NULL, units)), sum(year_earlier))"
    )
    category_stats = history.groupBy("category_name").agg(
        F.expr("avg(if(is_recent, units, NULL)) AS level"),
        F.avg("units").alias("mean_units"),
        F.sum("units").alias("all_units"),
        growth.alias("growth"),
    )
    seasonal_index = F.sum("units") / F.sum("mean_units")
    history_with_stats = history.join(category_stats, "category_name")
    category_seasonality = history_with_stats.groupBy("category_name", "month").agg(
        seasonal_index.alias("own_index")
    )
    global_seasonality = history_with_stats.groupBy("month").agg(
        seasonal_index.alias("shared_index")
    )

    forecast_months = F.transform(
        F.sequence(F.lit(0), F.lit(11)),
        lambda n: F.add_months(F.lit(forecast_start), n),
    )
    forecast = (
        F.col("level")
        * _shrink_to_global(F.col("growth"), history.agg(growth).scalar())
        * _shrink_to_global(F.col("own_index"), F.col("shared_index"))
    )
    return (
        category_stats.withColumn("order_month", F.explode(forecast_months))
        .withColumn("month", F.month("order_month"))
        .join(category_seasonality, ["category_name", "month"], "left")
        .join(global_seasonality, "month", "left")
        .join(monthly, ["category_name", "order_month"], "left")
        .select(
            "category_name",
            "order_month",
            F.zeroifnull("units").alias("actual_quantity"),
            forecast.alias("forecast_quantity"),
        )
    )
