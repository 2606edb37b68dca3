"""Streaming ingestion of the sales feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import EXACT_MONEY, sum_or_zero
from tillhouse.functions.rules import passes_all_rules
from tillhouse.ingest.feed import import_counts, staged_records, validate_records
from tillhouse.operators.joins import anti_join
from tillhouse.operators.merge import smallest_per_key, union_all
from tillhouse.schema import PRODUCT_ID_FORMAT
from tillhouse.sources.inputs import stream_input
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import run_stream

STAGED = "staged_feed"
QUARANTINED = "quarantined_feed"
DAILY_SUMMARY = "daily_import_summary"
NEW_PRODUCTS_TABLE = "new_products"


def _import_records(warehouse: Warehouse, feed: DataFrame) -> None:
    target_table = F.when(F.col("is_valid"), STAGED).otherwise(QUARANTINED)
    written = warehouse.stage(
        append=warehouse.split(
            validate_records(feed), target_table, [STAGED, QUARANTINED]
        )
    )
    daily_totals_df = (
        written[STAGED]
        .unionByName(written[QUARANTINED])
        .groupBy(F.to_date("exported_at").alias("export_date"))
        .agg(
            *import_counts(),
            F.sum(F.when(F.col("is_valid"), F.col("sales"))).alias("valid_sales")
        )
    )
    summary_df = (
        warehouse.extended(DAILY_SUMMARY, daily_totals_df)
        .groupBy("export_date")
        .agg(
            F.sum("valid_records").alias("valid_records"),
            F.sum("invalid_records").alias("invalid_records"),
            sum_or_zero("valid_sales").cast(EXACT_MONEY).alias("valid_sales"),
        )
    )
    warehouse.stage(replace={DAILY_SUMMARY: summary_df})


def stream_feed_import(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Route incoming records to ``staged_feed`` or ``quarantined_feed``. Returns the daily summary.

    Late-arriving records are counted under their export date.
    """
    feed = stream_input(spark, source, "sales_feed", files_per_batch)
    return run_stream(
        "feed_import", feed, Warehouse(spark, target, source), _import_records, every
    )[DAILY_SUMMARY]


def _add_new_products(warehouse: Warehouse, feed: DataFrame) -> None:
    attribute_columns = ["product_name", "category", "sub_category"]
    variants_df = (
        staged_records(feed)
        .where(passes_all_rules(PRODUCT_ID_FORMAT))
        .groupBy("product_id", *attribute_columns)
        .agg(F.min("exported_at").alias("first_seen"))
    )
    existing_ids_df = union_all(
        warehouse[name].select("product_id")
        for name in ("product", NEW_PRODUCTS_TABLE)
        if name in warehouse
    )
    new_variants_df = anti_join(variants_df, existing_ids_df, ["product_id"])
    earliest_df = smallest_per_key(
        new_variants_df, ["product_id"], ["first_seen", *attribute_columns]
    )
    warehouse.stage(append={NEW_PRODUCTS_TABLE: earliest_df.drop("first_seen")})


def stream_new_products(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append the first occurrence of each product missing from the catalogue to ``new_products``."""
    feed = stream_input(spark, source, "sales_feed", files_per_batch)
    return run_stream(
        "new_products", feed, Warehouse(spark, target, source), _add_new_products, every
    )[NEW_PRODUCTS_TABLE]
