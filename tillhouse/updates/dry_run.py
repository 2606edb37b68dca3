"""Evaluate each update request in isolation, without modifying the warehouse.

Requests are not joined directly to their matched rows, as a hot key would produce a Cartesian product.
Instead, the rows at each address are aggregated into the statistics needed to validate any request for
it. Only key updates need row-level checks. These start from the smaller of two sets: the rows at the
address, or the rows that already have the new value.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import (
    Join,
    semi_join,
    make_salted_join,
    salted_join,
    shared_keys,
    skew_join,
)
from tillhouse.operators.merge import union_all
from tillhouse.schema import TABLES, Table
from tillhouse.sources.inputs import read_input
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Tables, Warehouse
from tillhouse.updates.addressing import (
    ADDRESS_COLUMNS,
    IS_RUNNABLE,
    ColumnsInUse,
    addressed_rows,
)
from tillhouse.updates.requests import (
    COLUMN_TYPES,
    WORST_CASE_AGGREGATES,
    add_rule_violation,
    check_foreign_keys,
    pair_rule,
    parse_requests,
    with_outcome,
)

_TARGET_COLUMNS = ["table_name", "column_to_update"]
_CHANGE_COLUMNS = [*ADDRESS_COLUMNS, "column_to_update"]


def _profile_matched_rows(matched: DataFrame) -> DataFrame:
    worst_case_aggs = [
        F.expr(
            aggregate.format(f"cast(cells['{column}'] AS {COLUMN_TYPES[column]})")
        ).alias(column)
        for column, aggregate in WORST_CASE_AGGREGATES.items()
    ]
    return matched.groupBy(ADDRESS_COLUMNS).agg(
        F.count("*").alias("matched_rows"), *worst_case_aggs
    )


def _cross_column_violation() -> Column:
    """Return the cross-column rule that the new value violates, given the other column's worst-case value."""
    cases = [
        f"WHEN column_to_update = '{column}' "
        f"AND {rule.broken(**{column: f'try_cast(value AS {COLUMN_TYPES[column]})'})} THEN '{rule.name}'"
        for rule in filter(None, map(pair_rule, TABLES.values()))
        for column in rule.columns
    ]
    return F.expr(f"CASE {' '.join(cases)} END")


def _split_composite_key(
    df: DataFrame, table: Table, column: str, sql_template: str, *extra_columns: str
) -> DataFrame:
    """Split the key containing ``column`` into that column's value (``held``) and the remainder (``rest``)."""
    rule, key = next((rule, key) for rule, key in table.keys.items() if column in key)
    rest_sql = next(
        (sql_template.format(other) for other in key if other != column), "''"
    )
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"'{column}' AS column_to_update",
        f"'{rule}' AS key_rule",
        f"{sql_template.format(column)} AS held",
        f"{rest_sql} AS rest",
        *extra_columns,
    ).where("rest IS NOT NULL")


def _find_key_collisions(
    updates: DataFrame, matched_keys: DataFrame, existing_keys: DataFrame
) -> DataFrame:
    """Return the updates that would give a matched row the same key as another existing row."""
    value_columns = [*_TARGET_COLUMNS, "value"]
    rest_columns = [*_TARGET_COLUMNS, "rest"]
    candidates = semi_join(
        semi_join(
            existing_keys.withColumnRenamed("held", "value"), updates, value_columns
        ),
        matched_keys,
        rest_columns,
    )
    key_counts = materialize(
        candidates.groupBy(*value_columns, "rest").agg(F.count("*").alias("holders"))
    )
    with_counts = salted_join(
        updates,
        matched_keys.groupBy(_CHANGE_COLUMNS).agg(F.count("*").alias("at_address")),
        _CHANGE_COLUMNS,
    )
    with_counts = materialize(
        skew_join(
            with_counts,
            key_counts.groupBy(value_columns).agg(F.count("*").alias("with_value")),
            value_columns,
        )
    )
    by_address = salted_join(
        matched_keys, with_counts.where("at_address <= with_value"), _CHANGE_COLUMNS
    )
    by_value = skew_join(
        with_counts.where("at_address > with_value"), key_counts, value_columns
    )
    joined = skew_join(by_address, key_counts, [*value_columns, "rest"]).unionByName(
        skew_join(by_value, matched_keys, [*_CHANGE_COLUMNS, "rest"])
    )
    return (
        joined.where("holders > if(held = value, 1, 0)")
        .select(*_CHANGE_COLUMNS, "value", "key_rule")
        .distinct()
    )


def _check_keys(
    requests: DataFrame,
    updates: DataFrame,
    tables: Tables,
    matched: DataFrame,
    in_use: ColumnsInUse,
    join: Join,
) -> DataFrame:
    """Flag requests that would violate a primary key or unique constraint."""
    targets = [
        (t, column)
        for t, column in in_use.targets
        if any(column in key for key in t.keys.values())
    ]
    if not targets:
        return requests
    existing_keys = union_all(
        _split_composite_key(tables[t.name], t, column, "cast({} AS string)")
        for t, column in targets
    )
    matched_keys = union_all(
        _split_composite_key(
            matched.where(F.col("table_name") == t.name),
            t,
            column,
            "cells['{}']",
            *ADDRESS_COLUMNS[1:],
        )
        for t, column in targets
    )
    matched_keys = salted_join(
        matched_keys,
        updates.select(_CHANGE_COLUMNS).distinct(),
        _CHANGE_COLUMNS,
        "left_semi",
    )
    groups = matched_keys.groupBy(*_CHANGE_COLUMNS, "key_rule", "rest")
    groups = materialize(
        groups.agg(F.count("*").alias("movers"), F.max("held").alias("held"))
    )

    # Matched rows that share the rest of the key collide with each other, regardless of the new value.
    colliding = (
        groups.where("movers > 1").select(*_CHANGE_COLUMNS, "key_rule").distinct()
    )
    requests = add_rule_violation(
        join(requests, colliding, _CHANGE_COLUMNS, "left"), F.col("key_rule")
    ).drop("key_rule")

    existing_collisions = _find_key_collisions(
        updates,
        materialize(salted_join(groups, colliding, _CHANGE_COLUMNS, "left_anti")),
        existing_keys,
    )
    return add_rule_violation(
        join(requests, existing_collisions, [*_CHANGE_COLUMNS, "value"], "left"),
        F.col("key_rule"),
    ).drop("key_rule")


def _check_child_references(
    requests: DataFrame,
    updates: DataFrame,
    tables: Tables,
    matched: DataFrame,
    in_use: ColumnsInUse,
    join: Join,
) -> DataFrame:
    """Flag requests that would change a primary key referenced by a child row."""
    rekeyed_tables = [table for table, column in in_use.targets if column == table.key]
    if not rekeyed_tables:
        return requests
    pk_name_sql = "concat(table_name, '_id')"
    keys = matched.selectExpr(
        *ADDRESS_COLUMNS,
        f"{pk_name_sql} AS column_to_update",
        f"cells[{pk_name_sql}] AS old_key",
    )
    child_keys = union_all(
        tables[child.name].selectExpr(
            f"'{table.name}' AS table_name", f"{table.key} AS old_key"
        )
        for table in rekeyed_tables
        for child in table.children
    )
    join_keys = ["table_name", "old_key"]
    keys = salted_join(
        keys, updates.select(_CHANGE_COLUMNS).distinct(), _CHANGE_COLUMNS, "left_semi"
    )
    bounds = semi_join(
        keys, shared_keys(child_keys, keys, join_keys), join_keys
    ).groupBy(_CHANGE_COLUMNS)
    bounds = bounds.agg(
        F.min("old_key").alias("lowest_key"), F.max("old_key").alias("highest_key")
    )
    changes_key = F.expr("lowest_key <> value OR highest_key <> value")
    return add_rule_violation(
        join(requests, bounds, _CHANGE_COLUMNS, "left"),
        F.when(changes_key, "key_has_children"),
    )


def dry_run(tables: Tables, log: DataFrame) -> DataFrame:
    """Return each request with the ``outcome``, ``matched_rows`` and ``status`` it would have in isolation."""
    requests = materialize(parse_requests(log))
    runnable_requests = requests.where(IS_RUNNABLE)
    in_use = ColumnsInUse.of(runnable_requests)
    matched = materialize(addressed_rows(tables, runnable_requests, in_use))
    updates = materialize(
        runnable_requests.where("rule_fault IS NULL")
        .select(*_CHANGE_COLUMNS, "value")
        .distinct()
    )

    join = make_salted_join(requests, ADDRESS_COLUMNS)
    requests = check_foreign_keys(requests, tables, in_use.parents)
    requests = add_rule_violation(
        join(requests, _profile_matched_rows(matched), ADDRESS_COLUMNS, "left"),
        _cross_column_violation(),
    )
    requests = _check_keys(requests, updates, tables, matched, in_use, join)
    requests = _check_child_references(requests, updates, tables, matched, in_use, join)
    return with_outcome(requests).select(
        *log.columns, "outcome", "matched_rows", "status"
    )


def update_request_outcomes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report which of the eight outcomes each request would have, without changing anything."""
    outcomes = dry_run(
        Warehouse(spark, target, source), read_input(spark, source, "update_request")
    )
    return outcomes.select("request_id", "outcome", "matched_rows")
