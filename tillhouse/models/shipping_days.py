"""Predict how many days an order will take to ship."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import TRAINING_END
from tillhouse.functions.measures import days_to_ship
from tillhouse.models.additive import fit_linear_score
from tillhouse.operators.joins import anti_join, find_duplicate_values, skew_join
from tillhouse.reports.view import join_dimensions
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Tables, read_tables

_FEATURES = ["ship_mode", "region", "weekday"]


def _order_features(tables: Tables) -> DataFrame:
    """Build features for dated orders with a unique id. A missing ship mode or region is encoded as ``unknown``."""
    orders = tables["order"]
    duplicates = find_duplicate_values(orders, "order_id")
    valid = anti_join(
        orders.dropna(subset="order_date"), duplicates, ["order_id"]
    ).withColumn("days", days_to_ship())
    customer_locations = join_dimensions(tables["customer"], tables, ("city", "state"))
    regions = materialize(
        customer_locations.groupBy("customer_id").agg(
            F.min("region_id").alias("region_id")
        )
    )
    enriched = skew_join(valid, regions, ["customer_id"], "left")
    return enriched.selectExpr(
        *("order_id", "order_date", "if(days >= 0, days, NULL) AS actual_days"),
        "coalesce(string(ship_mode_id), 'unknown') AS ship_mode",
        "coalesce(string(region_id), 'unknown') AS region",
        "string(weekday(order_date)) AS weekday",
    )


def predict_days_to_ship(
    spark: SparkSession, source: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Predict days to ship for each order dated on or after ``training_end``, including unshipped orders.

    Ship mode, region and weekday are modelled as additive effects. The regression is fitted to the median
    of each feature combination, making it robust to outliers such as orders delayed for months.
    """
    orders = materialize(_order_features(read_tables(spark, source)))
    is_training = F.col("order_date") < training_end
    medians = materialize(
        orders.where(is_training & F.isnotnull("actual_days"))
        .groupBy(_FEATURES)
        .agg(
            F.percentile_approx("actual_days", 0.5, 1000).alias("days"),
            F.count("*").alias("orders"),
        )
    )
    prediction = F.lit(0.0)
    if not medians.isEmpty():
        regression = LinearRegression(
            labelCol="days", weightCol="orders", regParam=1e-3
        )
        prediction = F.greatest(
            prediction, fit_linear_score(regression, medians, _FEATURES)
        )
    return orders.where(~is_training).select(
        "order_id", "actual_days", prediction.alias("predicted_days")
    )
