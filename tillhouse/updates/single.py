"""Apply a single update by key to any column of any table."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.rules import first_violated_rule
from tillhouse.operators.joins import semi_join
from tillhouse.schema import TABLES, Table
from tillhouse.sources.inputs import literal_rows
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import ConcurrentCommitError, Tables, Warehouse
from tillhouse.updates.requests import REQUEST_ARGUMENTS, parse_requests, with_outcome

log = logging.getLogger(__name__)


def _find_key_violation(
    tables: Tables, table: Table, updated_df: DataFrame, column: str
) -> str | None:
    """Return the first key constraint violated by updating ``column`` in the matched rows, or None."""
    if column not in (
        table.key,
        *table.unique,
        *(parent.key for parent in table.parents),
    ):
        return None
    matched_df = materialize(updated_df.where("is_match"))
    for parent in table.parents:
        if (
            column == parent.key
            and semi_join(tables[parent.name], matched_df, [column]).isEmpty()
        ):
            return "foreign_key"
    for rule, key in table.keys.items():
        if column in key:
            key_counts = semi_join(updated_df, matched_df, key).groupBy(*key).count()
            if not key_counts.where("count > 1").isEmpty():
                return rule
    if column == table.key:
        old_keys = matched_df.where(F.col("old_value") != F.col(column)).selectExpr(
            f"old_value AS {column}"
        )
        if not all(
            semi_join(tables[child.name], old_keys, [column]).isEmpty()
            for child in table.children
        ):
            return "key_has_children"
    return None


def _commit(
    warehouse: Warehouse, table: Table, updated_df: DataFrame, column: str
) -> None:
    """Commit all rows for the affected keys as a patch, or rewrite the table if the key column is updated."""
    output_df = updated_df.select(table.columns)
    if column != table.key:
        affected_keys = materialize(
            updated_df.where("is_match").select(table.key).distinct()
        )
        warehouse.commit(
            patch={
                table.name: semi_join(output_df, affected_keys, [table.key], keyed=True)
            }
        )
    else:
        warehouse.commit(replace={table.name: output_df})


def _try_apply_request(
    warehouse: Warehouse, request_df: DataFrame
) -> tuple[int, str | None]:
    """Commit a parsed request if it is valid. Return the matched row count and the violated rule, if any."""
    request = request_df.collect()[0]
    if request.name_error or request.argument_fault:
        return 0, None
    table = TABLES[request.table_name]
    column = request.column_to_update
    is_match = F.col(request.primary_key_column) == F.lit(request.key).cast(
        table.types[request.primary_key_column]
    )
    new_value = F.when(
        is_match, F.lit(request.value).cast(table.types[column])
    ).otherwise(F.col(column))
    updated_df = warehouse[table.name].withColumns(
        {"is_match": is_match, "old_value": F.col(column), column: new_value}
    )
    row_violation = first_violated_rule(
        rule for rule in table.rules if column in rule.columns
    )
    match_count, violation = (
        updated_df.where("is_match")
        .agg(F.count("*"), F.min(row_violation))
        .collect()[0]
    )
    if match_count:
        violation = violation or _find_key_violation(
            warehouse, table, updated_df, column
        )
        if not violation:
            _commit(warehouse, table, updated_df, column)
    return match_count, violation


def update_column(
    warehouse: Warehouse,
    table: str | None,
    key_column: str | None,
    key_value: str | None,
    column: str | None,
    new_value: str | None,
) -> str:
    """Set ``column`` wherever ``key_column`` equals ``key_value``, and return a status message.

    All request arguments are strings, and both values are cast to their columns' types. Only the rules
    that involve the column are checked, and only on the matched rows. A failed update does not raise:
    it leaves the table unchanged and returns a message that begins with ``Error:``.
    """
    arguments = [(table, key_column, key_value, column, new_value)]
    ddl = ", ".join(f"{argument} string" for argument in REQUEST_ARGUMENTS)
    request_df = parse_requests(literal_rows(warehouse.spark, arguments, ddl))
    try:
        match_count, violation = _try_apply_request(warehouse, request_df)
    except (PySparkException, Py4JJavaError, ConcurrentCommitError) as error:
        log.exception("Update of %s.%s failed", table, column)
        return f"Error: {str(error).splitlines()[0]}"
    validated_df = request_df.withColumns(
        {"matched_rows": F.lit(match_count), "rule_fault": F.lit(violation)}
    )
    return with_outcome(validated_df).collect()[0].status


def update_by_key(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    table: str | None = "order",
    key_column: str | None = "customer_id",
    key_value: str | None = "CUST-000001",
    column: str | None = "ship_date",
    new_value: str | None = "2024-12-31",
) -> DataFrame:
    """Update any column of any table by key, and return the table with a ``status`` column added.

    The defaults are an example that sets the ship date on all orders of the first customer. For an
    unknown table, the result contains only the status.
    """
    warehouse = Warehouse(spark, target, source)
    status = update_column(warehouse, table, key_column, key_value, column, new_value)
    log.info(status)
    df = warehouse[table] if table in TABLES else spark.range(1).drop("id")
    return df.withColumn("status", F.lit(status))
