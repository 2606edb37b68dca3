"""The denormalised sales view.

Each view row is an order line with positive sales, inner-joined on all eleven foreign keys. A null or
unmatched key drops the line, and a duplicate parent id fans it out into multiple rows. A sale's
location comes from its customer.
"""

from collections import ChainMap
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    days_to_ship,
    line_margin_percent,
    profit_status,
)
from tillhouse.operators.joins import Join, semi_join, skew_join
from tillhouse.operators.key_sets import KeySet
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.sizing import is_large, aggregate_high_cardinality, sized_join
from tillhouse.sources.scratch import materialize, new_output_folder
from tillhouse.sources.warehouse import Tables, read_tables

VIEW_NAME = "sales_analytics"
COPIED_COLUMNS = (
    *(
        "region_name",
        "country_name",
        "state_name",
        "city_name",
        "customer_name",
        "segment_name",
    ),
    *("category_name", "sub_category_name", "product_name"),
    *("order_date", "ship_date", "ship_mode_name"),
    *("quantity", "sales", "profit"),
)

# The small dimension tables of each large table, in join order (children before parents).
PRODUCT_DIMENSIONS = ("sub_category", "category")
ORDER_DIMENSIONS = ("ship_mode", "segment", "city", "state", "country", "region")


def join_dimensions(
    df: DataFrame, tables: Tables, dimensions: tuple[str, ...]
) -> DataFrame:
    """Join ``df`` to each dimension table in turn on its foreign key."""
    return reduce(
        lambda joined, name: joined.join(tables[name], f"{name}_id"), dimensions, df
    )


def sold_lines(tables: Tables) -> DataFrame:
    """Return order lines with positive sales. Other lines are valid but excluded from reports."""
    return tables["order_product"].where("sales > 0").drop("profit_margin")


def orders_with_customers(tables: Tables, join: Join = skew_join) -> DataFrame:
    return join(tables["order"], tables["customer"], ["customer_id"])


def products_with_dimensions(tables: Tables) -> DataFrame:
    """Inner-join products to their sub-category and category dimensions."""
    return join_dimensions(tables["product"], tables, PRODUCT_DIMENSIONS)


def orders_with_dimensions(tables: Tables, join: Join = skew_join) -> DataFrame:
    """Inner-join orders to their customer, ship mode, segment and location dimensions."""
    return join_dimensions(
        orders_with_customers(tables, join), tables, ORDER_DIMENSIONS
    )


def view_rows(tables: Tables, join: Join = skew_join) -> DataFrame:
    """Return view rows with all id and name columns. Reports read and shuffle only the columns they select.

    Customers are joined to orders rather than to the larger lines table. The eight small dimensions
    are joined last, so that shuffles carry their ids instead of their names.
    """
    lines = join(sold_lines(tables), tables["product"], ["product_id"])
    lines = join(lines, orders_with_customers(tables, join), ["order_id"])
    return join_dimensions(lines, tables, PRODUCT_DIMENSIONS + ORDER_DIMENSIONS)


def view_for_orders(tables: Tables, condition: Column) -> DataFrame:
    """Return view rows for orders matching ``condition``. Only their lines are shuffled for the product join."""
    lines = skew_join(
        sold_lines(tables), orders_with_customers(tables).where(condition), ["order_id"]
    )
    return join_dimensions(
        skew_join(lines, tables["product"], ["product_id"]),
        tables,
        PRODUCT_DIMENSIONS + ORDER_DIMENSIONS,
    )


def _repeat_per_product_match(
    lines: DataFrame, tables: Tables, join: Join
) -> DataFrame:
    """Emit each line once per product dimension match. Only products with zero or multiple matches are joined."""
    sold_products = lines.selectExpr("product_id", "0 AS paths")
    match_counts = sold_products.union(
        products_with_dimensions(tables).selectExpr("product_id", "1")
    ).groupBy("product_id")
    match_counts = match_counts.agg(F.sum("paths").alias("paths")).where("paths <> 1")
    exploded_matches = materialize(
        match_counts.selectExpr(
            "product_id", "explode(sequence(least(paths, 1), paths)) AS path_no"
        )
    )
    joined = KeySet(exploded_matches, ["product_id"]).left_join(
        lines, exploded_matches, join
    )
    return joined.where("product_id IS NOT NULL AND path_no IS DISTINCT FROM 0").drop(
        "path_no"
    )


def order_totals(tables: Tables, join: Join = skew_join) -> DataFrame:
    """Aggregate the view to one row per order and dimension match, for reports that need no product columns.

    Lines are aggregated before the order join, so even a very large order joins as one row. When there are too many
    lines for one task, they are shuffled only once, and each task gets a bounded number of lines or orders.
    """
    lines = sold_lines(tables)
    orders = tables["order"]
    agg_exprs = [
        F.count("*").alias("view_rows"),
        F.sum("sales").alias("sales"),
        F.sum("profit").alias("profit"),
    ]
    if is_large(tables["order_product"]):
        matched_lines = _repeat_per_product_match(lines, tables, join).select(
            "order_id", "sales", "profit"
        )
        totals = aggregate_high_cardinality(
            matched_lines, ["order_id"], agg_exprs, like=lines
        )
        customer_orders = orders_with_customers(
            tables, partial(sized_join, otherwise=join)
        )
        totals = sized_join(
            customer_orders, totals, ["order_id"], like=(orders, orders)
        )
    else:
        lines = join_dimensions(
            join(lines, tables["product"], ["product_id"]), tables, PRODUCT_DIMENSIONS
        )
        totals = skew_join(
            lines.groupBy("order_id").agg(*agg_exprs),
            orders_with_customers(tables, join),
            ["order_id"],
        )
    return join_dimensions(totals, tables, ORDER_DIMENSIONS)


def view_for_lines(tables: Tables, lines: DataFrame) -> DataFrame:
    """Return view rows for a small set of lines. Only the orders they reference are joined to customers."""
    orders = semi_join(tables["order"], lines, ["order_id"])
    return view_rows(ChainMap({"order_product": lines, "order": orders}, tables))


def view_columns() -> list[Column | str]:
    """Return the eighteen columns exposed to analysts: names, dates and measures, but no ids."""
    return [
        *COPIED_COLUMNS,
        line_margin_percent().alias("profit_margin_percent"),
        profit_status().alias("profit_status"),
        days_to_ship().alias("days_to_ship"),
    ]


def sales_view(tables: Tables) -> DataFrame:
    return view_rows(tables).select(view_columns())


def view_sort_order() -> list[Column]:
    """Return the view's sort order: order date descending with nulls first, then region and category."""
    return [
        F.desc_nulls_first("order_date"),
        F.asc("region_name"),
        F.asc("category_name"),
    ]


def sales_analytics(
    spark: SparkSession, source: str, view_name: str = VIEW_NAME
) -> DataFrame:
    """Return every sold line with its location, customer, product, shipping and profitability columns.

    Registers a sorted temp view named ``view_name``; Spark eliminates its sort under an aggregate. The
    returned DataFrame is unsorted to avoid shuffling the whole view.
    """
    view = sales_view(read_tables(spark, source))
    view.orderBy(view_sort_order()).createOrReplaceTempView(view_name)
    return view


def export_sorted_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the sorted view as Parquet to a new directory, with row positions for pagination.

    Each file holds one range of positions, and file names sort in the same order as the ranges.
    Returns an index of the export.
    """
    target = target or new_output_folder(spark, "export")
    numbered = number_rows(
        sales_view(read_tables(spark, source)), view_sort_order(), "row_position"
    )
    numbered.write.parquet(target)
    exported = spark.read.schema(numbered.schema).parquet(target)
    return exported.select(
        *("row_position", "order_date", "region_name", "category_name"),
        *("customer_name", "product_name", "sales"),
    )
