"""Cluster customers by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import AS_OF, SEED
from tillhouse.functions.measures import EXACT_MONEY
from tillhouse.operators.sizing import aggregate_high_cardinality
from tillhouse.parallel import map_in_parallel
from tillhouse.reports.view import order_totals
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Tables, read_tables

FEATURES = ("double(recency_days)", "ln(order_count)", "ln(1 + double(total_sales))")
# K-means can converge to a poor local optimum, so keep the best of several initialisations.
NUM_RESTARTS = 3


def _compute_rfm_features(tables: Tables, as_of: date) -> DataFrame:
    """Compute recency, distinct order count and total sales per purchasing customer, with bounded task sizes.

    Duplicate orders are merged first. That step also groups by order, which avoids skew from high-volume customers.
    """
    totals = order_totals(tables).where("order_date IS NOT NULL")
    aggs = [F.max("order_date").alias("order_date"), F.sum("sales").alias("sales")]
    orders = aggregate_high_cardinality(
        totals, ["customer_id", "order_id"], aggs, like=tables["order"]
    )
    customers = aggregate_high_cardinality(
        orders,
        ["customer_id"],
        [*aggs, F.count("*").alias("order_count")],
        like=tables["order"],
    )
    return customers.select(
        "customer_id",
        F.datediff(F.lit(as_of), "order_date").alias("recency_days"),
        "order_count",
        F.col("sales").cast(EXACT_MONEY).alias("total_sales"),
    )


def _with_scaled_features(customers: DataFrame) -> DataFrame:
    """Add ``features`` standardised to zero mean and unit variance. Constant features become 0."""
    stats = customers.selectExpr(
        *(f"array(avg({f}), stddev_pop({f}))" for f in FEATURES)
    ).collect()[0]
    scaled = [
        (F.expr(feature) - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for feature, (mean, stddev) in zip(FEATURES, stats)
    ]
    return customers.withColumn("features", array_to_vector(F.array(scaled)))


def cluster_customers(
    spark: SparkSession, source: str, k: int = 5, as_of: date = AS_OF, seed: int = SEED
) -> DataFrame:
    """Assign each purchasing customer to one of ``k`` clusters using k-means on RFM features."""
    customers = materialize(_compute_rfm_features(read_tables(spark, source), as_of))
    if customers.isEmpty():
        return customers.withColumn("cluster_no", F.lit(0))
    features_df = _with_scaled_features(customers)
    estimators = [
        KMeans(k=k, seed=seed + n, predictionCol="cluster_no", tol=0.01)
        for n in range(NUM_RESTARTS)
    ]
    models = map_in_parallel(
        spark, lambda estimator: estimator.fit(features_df), estimators
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
