"""The final data step of a generated load: update the first order's lines with real measures from the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import id_sort_keys
from tillhouse.ingest.feed import read_staged
from tillhouse.operators.joins import semi_join, shared_keys
from tillhouse.operators.merge import smallest_per_key, update_from
from tillhouse.schema import LINES, MEASURES
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse


def overlay_first_order(
    lines: DataFrame, orders: DataFrame, products: DataFrame, staged: DataFrame
) -> DataFrame:
    """Update each line of the first order with its product's smallest staged measures, nulls last.

    Only that order's lines are joined, and only its products' records are aggregated. Adds an
    ``is_overlaid`` flag.
    """
    first_order = orders.select("order_id").orderBy(id_sort_keys("order_id")).first()
    is_first_order = (
        F.col("order_id").eqNullSafe(first_order.order_id)
        if first_order
        else F.lit(False)
    )
    first_order_lines = lines.where(is_first_order)
    product_ids = materialize(shared_keys(products, first_order_lines, ["product_id"]))
    records = semi_join(
        staged.select("product_id", *MEASURES), product_ids, ["product_id"]
    )
    nulls_last = [
        key for measure in MEASURES for key in (F.isnull(measure), F.col(measure))
    ]
    actuals = smallest_per_key(records, ["product_id"], nulls_last)
    overlaid = update_from(
        first_order_lines, actuals, ["product_id"], MEASURES, "is_overlaid"
    )
    return (
        lines.where(~is_first_order)
        .withColumn("is_overlaid", F.lit(False))
        .unionByName(overlaid)
    )


def overlay_feed_measures(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Copy real feed measures onto the lines of the first order. Returns the full order line table."""
    warehouse = Warehouse(spark, target, source)
    lines = overlay_first_order(
        warehouse[LINES.name],
        warehouse["order"],
        warehouse["product"],
        read_staged(spark, source),
    )
    return warehouse.commit(replace={LINES.name: lines})[LINES.name]
