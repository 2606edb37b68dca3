"""Customer value and geographic sales reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.defaults import AS_OF
from tillhouse.functions.measures import percent, round_money
from tillhouse.operators.joins import flag_matches
from tillhouse.operators.sizing import aggregate_high_cardinality, sized_join
from tillhouse.reports.view import order_totals, orders_with_customers, view_rows
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import read_tables

LOCATION_COLUMNS = ["country_name", "state_name", "city_name"]


def customer_value(spark: SparkSession, source: str, as_of: date = AS_OF) -> DataFrame:
    """Summarise orders, recency, sales and profit per customer, including customers with no purchases."""
    tables = read_tables(spark, source)
    activity = (
        view_rows(tables)
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.count_distinct("product_id").alias("product_count"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.sum("sales").alias("sales"),
            F.sum("profit").alias("profit"),
        )
    )
    customers = tables["customer"].select("customer_id").distinct()
    return customers.join(activity, "customer_id", "left").select(
        "customer_id",
        F.zeroifnull("order_count").alias("order_count"),
        F.zeroifnull("product_count").alias("product_count"),
        "first_order_date",
        "last_order_date",
        F.datediff(F.lit(as_of), "last_order_date").alias("days_since_last_order"),
        round_money(F.zeroifnull("sales")).alias("total_sales"),
        round_money(F.zeroifnull("profit")).alias("total_profit"),
    )


def geography_drilldown(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate sales by country, state and city, with each location's share of its parent's total.

    Duplicate ids can map an order or customer to several locations, so those need a distinct count at
    each level. Counts of all other orders are additive, so their ids are dropped after the join.
    """
    tables = read_tables(spark, source)
    orders = orders_with_customers(tables, sized_join).select("order_id")
    order_counts = aggregate_high_cardinality(
        orders, ["order_id"], [F.count("*").alias("copies")], like=tables["order"]
    )
    duplicate_order_ids = materialize(
        order_counts.where("copies > 1").select("order_id")
    )
    customer_totals = (
        flag_matches(order_totals(tables), duplicate_order_ids, ["order_id"], "repeats")
        .groupBy(
            *LOCATION_COLUMNS,
            "customer_id",
            F.expr("if(repeats, order_id, NULL) AS repeated_order"),
        )
        .agg(
            F.count_if(~F.col("repeats")).alias("single_orders"),
            F.sum("sales").alias("sales"),
        )
    )
    grouping_sets = [LOCATION_COLUMNS[:1], LOCATION_COLUMNS[:2], LOCATION_COLUMNS]
    location_totals = customer_totals.groupingSets(
        grouping_sets, *LOCATION_COLUMNS
    ).agg(
        (3 - F.grouping("state_name") - F.grouping("city_name"))
        .cast("int")
        .alias("depth"),
        F.count_distinct("customer_id").alias("customer_count"),
        (F.sum("single_orders") + F.count_distinct("repeated_order")).alias(
            "order_count"
        ),
        F.sum("sales").cast("decimal(22,4)").alias("sales"),
    )
    parent_window = Window.partitionBy(
        "depth",
        F.expr("if(depth > 1, country_name, NULL)"),
        F.expr("if(depth > 2, state_name, NULL)"),
    )
    share = percent(F.col("sales"), F.sum("sales").over(parent_window))
    return location_totals.select(
        "depth",
        *LOCATION_COLUMNS,
        "customer_count",
        "order_count",
        round_money(F.col("sales")).alias("total_sales"),
        share.cast("decimal(5,2)").alias("share_percent"),
    )
