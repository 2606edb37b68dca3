"""Predict a product's category from its name."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import is_not_blank
from tillhouse.operators.joins import anti_join
from tillhouse.operators.merge import smallest_per_key
from tillhouse.reports.view import products_with_dimensions
from tillhouse.sources.inputs import read_input
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import read_tables


def _with_name_tokens(df: DataFrame) -> DataFrame:
    """Add ``words``, the distinct tokens of the full product name, excluding model numbers."""
    tokens = F.regexp_extract_all(
        F.lower("product_name"), F.lit(r"[\p{L}\p{M}]{2,}"), 0
    )
    return df.withColumn("words", F.array_distinct(tokens))


def _unknown_names(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Return feed product names missing from the catalogue, each with its most frequent feed category."""
    category = F.when(is_not_blank("category"), F.col("category")).alias(
        "feed_category"
    )
    category_counts = (
        feed.where(is_not_blank("product_name"))
        .groupBy("product_name", category)
        .count()
    )
    unmatched = anti_join(category_counts, products, ["product_name"])
    sort_keys = [F.isnull("feed_category"), -F.col("count"), "feed_category"]
    return smallest_per_key(unmatched, ["product_name"], sort_keys).drop("count")


def classify_product_category(spark: SparkSession, source: str) -> DataFrame:
    """Predict a category for each feed product name missing from the catalogue, using only the name.

    Naive Bayes is trained on the catalogue in a single aggregation. Feature hashing avoids
    building a vocabulary that grows with the data.
    """
    tables = read_tables(spark, source)
    names = _unknown_names(read_input(spark, source, "sales_feed"), tables["product"])
    named_products = products_with_dimensions(tables).where(
        is_not_blank("product_name")
    )
    train_df = materialize(
        _with_name_tokens(named_products).select("words", "category_name")
    )
    if train_df.isEmpty():
        return names.withColumn("predicted_category", F.lit(None).cast("string"))
    label_indexer = StringIndexer(inputCol="category_name", outputCol="label").fit(
        train_df
    )
    model = Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="features"),
            # Keep additive smoothing small because most hash buckets are empty.
            NaiveBayes(smoothing=0.001),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_category",
                labels=label_indexer.labels,
            ),
        ]
    ).fit(label_indexer.transform(train_df))
    return model.transform(_with_name_tokens(names)).select(
        *names.columns, "predicted_category"
    )
