"""Predict which order lines will be unprofitable."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import TRAINING_END
from tillhouse.models.additive import fit_linear_score
from tillhouse.operators.joins import skew_join
from tillhouse.sources.inputs import literal_rows
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Tables, read_tables

# The quantile of a product's unit prices used to estimate its undiscounted list price.
LIST_PRICE_QUANTILE = 0.9
# One pseudo-observation per class keeps the model defined when the training data lacks either class.
_PRIOR = [("unknown", 1.0, 0, 1), ("unknown", 1.0, 1, 1)]


def _line_features(tables: Tables) -> DataFrame:
    """Return dated order lines with their sub-category and ratio of unit price to list price."""
    lines = (
        tables["order_product"]
        .where("sales > 0 AND profit IS NOT NULL")
        .selectExpr(
            *("order_product_id", "order_id", "product_id", "profit < 0 AS is_loss"),
            "if(quantity > 0, double(sales) / quantity, NULL) AS unit_price",
        )
    )
    dates = (
        tables["order"]
        .dropna(subset="order_date")
        .groupBy("order_id")
        .agg(F.min("order_date").alias("order_date"))
    )
    list_prices = lines.groupBy("product_id").agg(
        F.percentile_approx("unit_price", LIST_PRICE_QUANTILE, 100).alias("list_price")
    )
    sub_categories = (
        tables["product"]
        .groupBy("product_id")
        .agg(F.min("sub_category_id").alias("sub_category_id"))
    )
    lines = skew_join(
        lines,
        list_prices.join(sub_categories, "product_id", "left"),
        ["product_id"],
        "left",
    )
    return skew_join(lines, dates, ["order_id"]).selectExpr(
        *("order_product_id", "order_date", "is_loss"),
        "coalesce(string(sub_category_id), 'unknown') AS sub_category",
        "rint(least(coalesce(unit_price / list_price, 0.9), 1.1) * 100) / 100 AS price_share",
    )


def predict_line_loss(
    spark: SparkSession, source: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Predict the probability of a loss for each order line dated on or after ``training_end``.

    Fits a logistic regression on sub-category and discount depth. Lines with identical features and label
    are aggregated into one weighted example, so the cost per iteration does not grow with the number of lines.
    """
    lines = materialize(_line_features(read_tables(spark, source)))
    is_training = F.col("order_date") < training_end
    label = F.col("is_loss").cast("bigint").alias("label")
    train_df = (
        lines.where(is_training).groupBy("sub_category", "price_share", label).count()
    )
    train_df = materialize(
        train_df.union(
            literal_rows(spark, _PRIOR, train_df.schema.toNullable().toDDL())
        )
    )
    regression = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4)
    log_odds = fit_linear_score(regression, train_df, ["sub_category"], ["price_share"])
    probability = 1 / (1 + F.exp(-log_odds))
    return lines.where(~is_training).select(
        "order_product_id", "is_loss", probability.alias("loss_probability")
    )
