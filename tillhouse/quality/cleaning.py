"""Publish a valid warehouse by quarantining invalid rows and their dependent child rows."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.rules import violates_any_rule
from tillhouse.operators.joins import skew_join
from tillhouse.operators.merge import union_all
from tillhouse.parallel import map_in_parallel
from tillhouse.quality.key_checks import (
    flag_key_violations,
    flag_orphans,
    find_key_violations,
)
from tillhouse.schema import TABLES, Table, tables_by_dependency_level
from tillhouse.sources.inputs import literal_rows
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse, read_tables

ROW_OUTCOMES = ("broken", "orphaned", "surplus", "published")


def _classify_rows(table: Table, df: DataFrame, violations_df: DataFrame) -> DataFrame:
    """Assign each row an outcome, marking duplicate keys as ``contested`` for later deduplication."""
    flagged_df = flag_orphans(df, table, violations_df)
    for rule, columns in table.keys.items():
        flagged_df = flag_key_violations(
            flagged_df, table, violations_df, rule, columns, "shares_key"
        )
    outcome = (
        F.when(violates_any_rule(*table.rules), "broken")
        .when(F.col("is_orphan"), "orphaned")
        .when(F.col("shares_key"), "contested")
        .otherwise("published")
    )
    return flagged_df.select(*table.columns, outcome.alias("fate"))


def _resolve_duplicate_keys(table: Table, duplicates_df: DataFrame) -> DataFrame:
    """Mark the first row per key as ``published`` and the rest as ``surplus``.

    Rows are ordered by all columns, nulls last, with file name and row index as tie-breakers.
    """
    nulls_last = [
        key for column in table.columns for key in (F.isnull(column), F.col(column))
    ]
    tie_breaker = F.struct("_metadata.file_name", "_metadata.row_index")
    ranked_df = duplicates_df.select(
        *table.columns, F.struct(*nulls_last, tie_breaker).alias("rank")
    )
    df, is_first = ranked_df, F.lit(True)
    for rule, columns in table.keys.items():
        df = skew_join(
            df, ranked_df.groupBy(*columns).agg(F.min("rank").alias(rule)), columns
        )
        is_first &= F.col("rank") == F.col(rule)
    return df.select(
        *table.columns, F.when(is_first, "published").otherwise("surplus").alias("fate")
    )


def _clean_table(
    warehouse: Warehouse, table: Table, df: DataFrame, violations_df: DataFrame
) -> None:
    """Stage a table's valid and quarantined rows. Only rows that need deduplication are written twice."""
    targets = [table.name, f"quarantined_{table.name}"]
    outcome = F.col("fate")
    route = (
        F.when(outcome == "published", targets[0])
        .when(outcome != "contested", targets[1])
        .otherwise(outcome)
    )
    partitions = warehouse.split(
        _classify_rows(table, df, violations_df), route, [*targets, "contested"]
    )
    duplicates_partition = partitions.pop("contested")
    warehouse.stage(replace=partitions)
    if duplicates_partition.path:
        resolved_df = _resolve_duplicate_keys(
            table, warehouse.read_part(duplicates_partition)
        )
        warehouse.stage(append=warehouse.split(resolved_df, route, targets))


def _count_outcomes(warehouse: Warehouse) -> DataFrame:
    outcome_dfs = [
        literal_rows(
            warehouse.spark,
            [(name, "") for name in TABLES],
            "table_name string, fate string",
        )
    ]
    for name in TABLES:
        outcome_dfs.append(
            warehouse[name].selectExpr(f"'{name}' AS table_name", "'published' AS fate")
        )
        outcome_dfs.append(
            warehouse[f"quarantined_{name}"].selectExpr(
                f"'{name}' AS table_name", "fate"
            )
        )
    return (
        union_all(outcome_dfs)
        .groupBy("table_name")
        .agg(
            F.count_if(F.col("fate") != "").alias("input_rows"),
            *(
                F.count_if(F.col("fate") == outcome).alias(f"{outcome}_rows")
                for outcome in ROW_OUTCOMES
            ),
        )
    )


def publish_clean_warehouse(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the rows that pass all rules and write the rest to ``quarantined_<table>``.

    Parent tables are cleaned before child tables. In order of precedence, a row is ``broken`` if it violates a
    row-level rule, ``orphaned`` if a parent was not published, or ``surplus`` if it duplicates the key of a
    remaining row that sorts before it. Returns the row count of each outcome by table.
    """
    source_tables = read_tables(spark, source)
    warehouse = Warehouse(spark, target).start_over()
    for level_tables in tables_by_dependency_level():
        tables = ChainMap(
            {table.name: source_tables[table.name] for table in level_tables}, warehouse
        )
        violations_df = materialize(
            find_key_violations(tables, unique=level_tables, referring=level_tables)
        )
        task_args = [
            (table, tables[table.name], violations_df) for table in level_tables
        ]
        map_in_parallel(spark, lambda args: _clean_table(warehouse, *args), task_args)
    warehouse.commit()
    return _count_outcomes(warehouse)
