"""Deletes that preserve referential integrity, with ``ON DELETE RESTRICT`` semantics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_or_zero
from tillhouse.operators.joins import anti_join, skew_join
from tillhouse.operators.merge import union_all
from tillhouse.schema import TABLES
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse


def delete_unless_referenced(
    warehouse: Warehouse, table_name: str, request_key: Column
) -> DataFrame:
    """Delete groups of rows from a table, skipping a whole group if a child row references any of its rows.

    Rows with the same non-null ``request_key`` form a group. Returns a report with one row per group.
    """
    table = TABLES[table_name]
    df = warehouse[table_name].withColumn("request", request_key)
    targets = (
        df.where("request IS NOT NULL")
        .groupBy("request", table.key)
        .agg(F.count("*").alias("rows"))
    )
    children = [df.limit(0), *(warehouse[child.name] for child in table.children)]
    reference_counts = (
        union_all(child.select(table.key) for child in children)
        .groupBy(table.key)
        .count()
    )
    report = materialize(
        skew_join(targets, reference_counts, [table.key], "left")
        .groupBy("request")
        .agg(
            F.sum("rows").alias("target_rows"),
            sum_or_zero(F.when(F.col("count") > 0, F.col("rows"))).alias(
                "blocked_rows"
            ),
            sum_or_zero("count").alias("blocking_rows"),
        )
        .withColumn("deleted_rows", F.expr("if(blocked_rows = 0, target_rows, 0)"))
    )
    remaining = anti_join(df, report.where("deleted_rows > 0"), ["request"])
    warehouse.commit(replace={table_name: remaining.select(table.columns)})
    return report


def restrict_delete(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    table: str = "customer",
    by: str = "city_id",
    where: str = "true",
) -> DataFrame:
    """Delete a table's rows by group and report the groups blocked by foreign key references.

    Each distinct value of the ``by`` column among the rows matching ``where`` is one delete request.
    The defaults delete the customers of every city that has no orders.
    """
    request_key = F.when(F.expr(where), F.col(by))
    report = delete_unless_referenced(
        Warehouse(spark, target, source), table, request_key
    )
    blocking_column = (
        "blocking_orders"
        if TABLES["order"] in TABLES[table].children
        else "blocking_rows"
    )
    return report.withColumnsRenamed({"request": by, "blocking_rows": blocking_column})
