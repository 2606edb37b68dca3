"""Approximate reports based on sketches and sampling, with known error bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import SEED
from tillhouse.functions.draws import random_bool
from tillhouse.functions.measures import (
    EXACT_MONEY,
    from_thousandths,
    line_margin_thousandths,
)
from tillhouse.functions.text import is_not_blank
from tillhouse.operators.joins import flag_matches, find_duplicate_values, skew_join
from tillhouse.operators.ranges import explode_count
from tillhouse.operators.sampling import sample_distinct, sample_bernoulli
from tillhouse.parallel import in_parallel
from tillhouse.reports.view import (
    orders_with_dimensions,
    products_with_dimensions,
    sold_lines,
    view_rows,
)
from tillhouse.schema import LINES
from tillhouse.sources.inputs import read_input
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import read_tables

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
HLL_PRECISION = 14
# The quantile rank error is at most 1 / QUANTILE_ACCURACY of a group's row count.
QUANTILE_ACCURACY = 1000
MARGIN_QUANTILES = {"margin_p05": 0.05, "margin_p50": 0.5, "margin_p95": 0.95}
# A frequent-items sketch of this size has a count error below 0.0003 of the total row count.
TRACKED_PRODUCTS = 10_000
COUNT_ERROR = 0.0005


def approx_distinct_buyers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct customers and orders by region and category; a null name marks a subtotal.

    Subtotals merge the finest-grained sketches, so an id in several groups is counted once.
    """
    group_cols = ["region_name", "category_name"]
    sketches = (
        view_rows(read_tables(spark, source))
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg(F.xxhash64("customer_id"), HLL_PRECISION).alias(
                "customers"
            ),
            F.hll_sketch_agg(F.xxhash64("order_id"), HLL_PRECISION).alias("orders"),
        )
    )
    return sketches.cube(group_cols).agg(
        F.sum("lines").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
    )


def approx_margin_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentile of line margins in each sub-category."""
    group_cols = ["category_name", "sub_category_name"]
    # The sketch stores integers exactly, and rounding afterwards preserves their order.
    quantiles = F.percentile_approx(
        line_margin_thousandths(), list(MARGIN_QUANTILES.values()), QUANTILE_ACCURACY
    )
    margin_stats = (
        view_rows(read_tables(spark, source))
        .where("profit IS NOT NULL")
        .groupBy(group_cols)
        .agg(F.count("*").alias("line_count"), quantiles.alias("quantiles"))
    )
    margin_cols = [
        from_thousandths(F.col("quantiles")[index]).alias(name)
        for index, name in enumerate(MARGIN_QUANTILES)
    ]
    return margin_stats.select(*group_cols, "line_count", *margin_cols)


def approx_hot_feed_products(
    spark: SparkSession, source: str, share: float = 0.005
) -> DataFrame:
    """Find heavy-hitter products with at least ``share`` of the feed's rows, in one scan and fixed memory."""
    if share < 2 * COUNT_ERROR:
        raise ValueError(
            f"shares below {2 * COUNT_ERROR} are lost in the error of the sketch"
        )
    threshold = share - COUNT_ERROR
    top_products = F.expr(
        f"approx_top_k(product_id, {int(1 / threshold) + 1}, {TRACKED_PRODUCTS})"
    )
    return (
        read_input(spark, source, "sales_feed")
        .where(is_not_blank("product_id"))
        .agg(top_products.alias("leaders"), F.count("*").alias("total_rows"))
        .selectExpr("inline(leaders) AS (product_id, approx_rows)", "total_rows")
        .where(F.col("approx_rows") >= F.col("total_rows") * threshold)
    )


def _with_duplicate_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Materialize one side of the view's join and return it with its small set of duplicate keys."""
    df = materialize(df)
    return df, find_duplicate_values(df, key)


def estimate_region_sales(
    spark: SparkSession, source: str, one_in: int = 5, seed: int = SEED
) -> DataFrame:
    """Estimate each region's sales from a random sample of view rows, with a standard error.

    Lines with at most one view row are sampled at the scan, so the joins process only the sample. The few
    lines that fan out on duplicate parent keys are all retained, and their view rows are sampled independently.
    """
    tables = read_tables(spark, source)
    (products, duplicate_product_ids), (orders, duplicate_order_ids) = in_parallel(
        spark,
        lambda: _with_duplicate_keys(
            products_with_dimensions(tables).select("product_id"), "product_id"
        ),
        lambda: _with_duplicate_keys(
            orders_with_dimensions(tables).select("order_id", "region_name"), "order_id"
        ),
    )
    lines = flag_matches(
        sold_lines(tables),
        duplicate_product_ids,
        ["product_id"],
        "product_repeats",
        distinct=True,
    )
    lines = flag_matches(
        lines, duplicate_order_ids, ["order_id"], "order_repeats", distinct=True
    )
    has_fanout = F.col("product_repeats") | F.col("order_repeats")
    lines = lines.where(has_fanout | random_bool(1 / one_in, seed, "line", LINES.key))

    # Sampled lines are grouped by region; fanned-out rows are grouped by region and line.
    grouped = materialize(
        skew_join(skew_join(lines, products, ["product_id"]), orders, ["order_id"])
        .groupBy(
            "region_name",
            F.when(has_fanout, F.struct(LINES.key, "sales")).alias("line"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.sum("sales").alias("sales"),
            F.expr("sum(sales * sales) AS squares"),
        )
    )
    fanout_rows = explode_count(grouped.where("line IS NOT NULL"), "rows", "copy")
    fanout_sample = fanout_rows.where(
        random_bool(1 / one_in, seed, "copy", "line", "region_name", "copy")
    ).selectExpr("region_name", "line", "1L", "line.sales", "line.sales * line.sales")
    totals = grouped.where("line IS NULL").union(fanout_sample).groupBy("region_name")
    totals = totals.agg(
        *(F.sum(name).alias(name) for name in ("rows", "sales", "squares"))
    )
    regions = tables["region"].select("region_name").distinct()
    return regions.join(totals, "region_name", "left").select(
        "region_name",
        F.zeroifnull("rows").alias("sampled_rows"),
        (F.zeroifnull("sales") * one_in).cast(EXACT_MONEY).alias("estimated_sales"),
        F.sqrt(F.zeroifnull("squares").cast("double") * one_in * (one_in - 1)).alias(
            "standard_error"
        ),
    )


def sample_order_lines(
    spark: SparkSession, source: str, fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random sample of all order lines."""
    lines = read_tables(spark, source)[LINES.name].select(LINES.given_columns)
    return sample_bernoulli(lines, [LINES.key], fraction, seed)


def pick_random_products(
    spark: SparkSession, source: str, k: int = 3, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random sample of ``k`` distinct products."""
    sampled = sample_distinct(
        read_tables(spark, source)["product"], "product_id", k, seed
    )
    return sampled.select(F.col("pick_no").cast("int"), "product_id")
