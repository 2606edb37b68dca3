"""Recommend the products that each customer is likely to buy next.

Customers tend to buy again from the same sub-categories and favour popular products within them. A product's
score is therefore the customer's purchase count in its sub-category times its share of that sub-category's
buyers, plus a prior of ``PRIOR_PURCHASES`` times its share of all buyers.

Candidate generation avoids a customer-product cross join but gives the same results as scoring every product.
Within a sub-category, and across all those a customer has never bought from, ranking by score matches ranking
by popularity. If a customer has bought ``n`` products in such a ranking, its top ``k`` unpurchased products
must be among the first ``n + k``, so the candidate count grows only with purchases.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.defaults import TRAINING_END
from tillhouse.operators.joins import salted_join, skew_join
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.ranges import explode_count
from tillhouse.operators.sizing import aggregate_high_cardinality, sized_join
from tillhouse.reports.view import (
    orders_with_dimensions,
    products_with_dimensions,
    sold_lines,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Tables, read_tables

# Prior strength: pseudo-purchases added per customer, distributed by global popularity.
PRIOR_PURCHASES = 10
_GLOBAL_LIST_KEY = "'all'"


def _count_purchases(tables: Tables, training_end: date) -> DataFrame:
    """Count view rows per customer and product, aggregating before the product join to avoid hot keys."""
    join = partial(sized_join, otherwise=salted_join)
    lines = sold_lines(tables)
    orders = orders_with_dimensions(tables, join).where(
        F.col("order_date") < training_end
    )
    purchases = join(lines, orders, ["order_id"], like=(lines, tables["order"]))
    purchases = materialize(purchases.select("customer_id", "product_id"))
    pair_counts = aggregate_high_cardinality(
        purchases, purchases.columns, [F.count("*").alias("count")]
    )
    products = (
        products_with_dimensions(tables)
        .groupBy("product_id")
        .agg(
            F.min("sub_category_id").alias("sub_category_id"),
            F.count("*").alias("paths"),
        )
    )
    enriched = sized_join(
        pair_counts, products, ["product_id"], like=(purchases, tables["product"])
    )
    return enriched.selectExpr(
        "customer_id", "product_id", "sub_category_id", "count * paths AS lines"
    )


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Rank products by descending popularity, in one list per sub-category and one global list.

    Rows are numbered consecutively across lists, so ``position`` uniquely identifies an entry.
    """
    products = purchases.groupBy("product_id").agg(
        F.min("sub_category_id").alias("sub_category_id"), F.count("*").alias("buyers")
    )
    entries = products.selectExpr(
        "product_id",
        "buyers",
        f"explode(array(string(sub_category_id), {_GLOBAL_LIST_KEY})) AS list",
    )
    return materialize(
        number_rows(entries, ["list", F.desc("buyers"), "product_id"], "position")
    )


def _customer_interests(purchases: DataFrame) -> DataFrame:
    """Return each customer's candidate lists, with counts of ``lines`` purchased and products ``owned``."""
    lists_expr = f"stack(2, string(sub_category_id), lines, {_GLOBAL_LIST_KEY}, 0L) AS (list, lines)"
    aggs = [F.sum("lines").alias("lines"), F.count("*").alias("owned")]
    return aggregate_high_cardinality(
        purchases.selectExpr("customer_id", lists_expr), ["customer_id", "list"], aggs
    )


def recommend_products(
    spark: SparkSession, source: str, k: int = 10, training_end: date = TRAINING_END
) -> DataFrame:
    """Recommend the top ``k`` unpurchased products for each customer with purchases before ``training_end``."""
    purchases = materialize(_count_purchases(read_tables(spark, source), training_end))
    ranked_products = _rank_by_popularity(purchases)
    stats = materialize(
        ranked_products.groupBy("list").agg(
            F.min("position").alias("start"),
            F.count("*").alias("length"),
            F.sum("buyers").alias("all_buyers"),
        )
    )
    weight = F.col("lines") / F.col("all_buyers") + PRIOR_PURCHASES / max(
        purchases.count(), 1
    )
    interests = materialize(
        skew_join(_customer_interests(purchases), stats, ["list"]).withColumn(
            "weight", weight
        )
    )
    candidate_positions = explode_count(
        interests, f"least(owned + {k}, length)", "offset"
    ).selectExpr("customer_id", "start + offset AS position", "weight")
    candidates = sized_join(
        candidate_positions, ranked_products, ["position"]
    ).selectExpr(
        "customer_id", "product_id", "weight * buyers AS score", "false AS is_owned"
    )
    pairs = candidates.union(
        purchases.selectExpr("customer_id", "product_id", "0D", "true")
    )
    aggs = [F.max("score").alias("score"), F.max("is_owned").alias("is_owned")]
    customers = candidate_positions.select("customer_id").union(
        purchases.select("customer_id")
    )
    scores = aggregate_high_cardinality(
        pairs, ["customer_id", "product_id"], aggs, ["customer_id"], customers
    ).where("NOT is_owned")
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    recommendations = scores.select(
        "customer_id", F.row_number().over(rank_window).alias("pick_rank"), "product_id"
    )
    return recommendations.where(F.col("pick_rank") <= k)
