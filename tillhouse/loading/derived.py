"""Columns that the warehouse generates: business keys and the stored profit margin."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import business_key, id_sort_keys
from tillhouse.functions.measures import line_margin_percent
from tillhouse.functions.rules import passes_all_rules
from tillhouse.operators.numbering import number_rows
from tillhouse.schema import LINES, MARGIN_OVERFLOW, TABLES
from tillhouse.sources.warehouse import read_tables


def renumber_orders(spark: SparkSession, source: str) -> DataFrame:
    """Map every order row to a new, gapless business key in date order."""
    table = TABLES["order"]
    order_by = [
        F.asc_nulls_last("order_date"),
        *id_sort_keys("customer_id"),
        *id_sort_keys("order_id"),
        F.asc_nulls_last("ship_date"),
        F.asc_nulls_last("ship_mode_id"),
    ]
    numbered = number_rows(
        read_tables(spark, source)["order"], order_by, "order_number"
    )
    new_id = business_key(table.key_prefix, F.col("order_number"))
    return numbered.select("order_number", new_id.alias("new_order_id"), *table.columns)


def stored_profit_margin(spark: SparkSession, source: str) -> DataFrame:
    """Return each order line's stored margin, the unbounded ratio that reports use, and an overflow flag."""
    return read_tables(spark, source)[LINES.name].select(
        LINES.key,
        "profit_margin",
        line_margin_percent().alias("profit_margin_percent"),
        (~passes_all_rules(MARGIN_OVERFLOW)).alias("margin_overflows"),
    )
