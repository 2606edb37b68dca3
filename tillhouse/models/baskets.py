"""Market basket analysis: find products that are frequently bought together."""

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import semi_join, skew_join
from tillhouse.parallel import task_count
from tillhouse.schema import LINE_PAIR
from tillhouse.sources.inputs import no_rows
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import read_tables


def _mine_frequent_itemsets(items: DataFrame, min_count: int) -> DataFrame:
    """Find itemsets of two or more products in at least ``min_count`` baskets, using parallel FP-growth."""
    baskets = items.groupBy("order_id").agg(F.collect_list("product_id").alias("items"))
    baskets = materialize(baskets.where("size(items) > 1").select("items"))
    basket_count = baskets.count()
    if basket_count < min_count:
        return no_rows(
            items.sparkSession, "product_ids array<string>, basket_count bigint"
        )
    # Subtract 0.5 so that FPGrowth rounds the support threshold up to exactly min_count.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / basket_count,
        numPartitions=task_count(items.sparkSession),
    )
    itemsets = fp_growth.fit(baskets).freqItemsets.where("size(items) > 1")
    return itemsets.selectExpr(
        "sort_array(items) AS product_ids", "freq AS basket_count"
    )


def _products_in_frequent_pairs(items: DataFrame, min_count: int) -> DataFrame:
    """Return the products that appear in a frequent pair. Only these can be in a larger frequent itemset.

    Pruning the rest keeps FP-tree paths short, even for an order containing the whole catalogue. Pairs
    are pre-aggregated map-side, so each task shuffles one row per pair of frequent products.
    """
    baskets = items.groupBy("order_id").agg(
        F.sort_array(F.collect_list("product_id")).alias("items")
    )
    pairs = baskets.selectExpr(
        "items", "posexplode(items) AS (place, product_id)"
    ).selectExpr(
        "product_id", "explode(slice(items, place + 2, size(items))) AS partner"
    )
    frequent_pairs = (
        pairs.groupBy("product_id", "partner")
        .count()
        .where(F.col("count") >= min_count)
    )
    return materialize(
        frequent_pairs.selectExpr(
            "explode(array(product_id, partner)) AS product_id"
        ).distinct()
    )


def frequent_product_sets(
    spark: SparkSession, source: str, min_baskets: int = 10, one_in: int = 2000
) -> DataFrame:
    """Find all frequent product itemsets and compute their lift.

    An itemset is frequent if it is in at least ``min_baskets`` baskets and has support of at least ``1 / one_in``.
    The support threshold bounds the number of frequent products, and therefore the size of any mined basket.
    """
    lines = read_tables(spark, source)["order_product"].where("sales > 0")
    items = materialize(lines.select(*LINE_PAIR).dropna().distinct())
    total_baskets = items.select("order_id").distinct().count()
    min_count = max(min_baskets, ceil(total_baskets / one_in))
    product_counts = materialize(
        items.groupBy("product_id").count().where(F.col("count") >= min_count)
    )
    candidates = _products_in_frequent_pairs(
        semi_join(items, product_counts, ["product_id"], keyed=True), min_count
    )
    itemsets = _mine_frequent_itemsets(
        semi_join(items, candidates, ["product_id"], keyed=True), min_count
    )

    members = skew_join(
        itemsets.withColumn("product_id", F.explode("product_ids")),
        product_counts,
        ["product_id"],
    )
    return (
        members.groupBy("product_ids", "basket_count")
        .agg(F.product(F.col("count") / max(total_baskets, 1)).alias("chance_share"))
        .selectExpr(
            "product_ids",
            "size(product_ids) AS set_size",
            "basket_count",
            f"basket_count / {max(total_baskets, 1)} / chance_share AS lift",
        )
    )
