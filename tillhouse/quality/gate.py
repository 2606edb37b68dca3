"""Data quality gate that validates tables before publishing, since Parquet does not enforce constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.rules import violates_any_rule
from tillhouse.operators.merge import union_all
from tillhouse.parallel import in_parallel
from tillhouse.quality.key_checks import flag_orphans, find_key_violations
from tillhouse.schema import TABLES, Table
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Tables, Warehouse, read_tables


class RuleViolationError(ValueError):
    """Raised when rows violate validation rules. Nothing is published."""


def _violated_rule_names(table: Table, df: DataFrame) -> DataFrame:
    """List the rule types each row violates, once per type even if several columns violate it."""
    conditions = {"foreign_key": ["is_orphan"]}
    for rule in table.rules:
        conditions.setdefault(rule.name, []).append(rule.broken())
    predicates = {name: " OR ".join(clauses) for name, clauses in conditions.items()}
    rule_names_sql = ", ".join(
        f"if({predicate}, '{name}', NULL)" for name, predicate in predicates.items()
    )
    return df.where(" OR ".join(predicates.values())).selectExpr(
        f"'{table.name}' AS table_name",
        f"explode(array({rule_names_sql})) AS rule_name",
        "1L AS row_count",
    )


def count_violations(tables: Tables) -> DataFrame:
    """Count violating rows by table and rule, omitting rules with no violations."""
    tables = {name: tables[name] for name in TABLES}
    bad_keys_df = materialize(find_key_violations(tables))
    fk_df = (
        bad_keys_df.where("rule_name = 'foreign_key'")
        .groupBy("table_name")
        .agg(F.count_distinct("column_name"))
    )
    # Flag individual rows in tables with several violated foreign keys, so a row missing two parents counts once.
    multi_fk = [
        name for name, violated_fk_count in fk_df.collect() if violated_fk_count > 1
    ]
    is_counted_per_row = (F.col("rule_name") == "foreign_key") & F.col(
        "table_name"
    ).isin(multi_fk)
    violation_dfs = [
        bad_keys_df.where(~is_counted_per_row).select(
            "table_name", "rule_name", "row_count"
        )
    ]
    for name, table in TABLES.items():
        df = tables[name]
        df = (
            flag_orphans(df, table, bad_keys_df)
            if name in multi_fk
            else df.withColumn("is_orphan", F.lit(False))
        )
        violation_dfs.append(_violated_rule_names(table, df))
    return (
        union_all(violation_dfs)
        .where("rule_name IS NOT NULL")
        .groupBy("table_name", "rule_name")
        .agg(F.sum("row_count").alias("violating_rows"))
    )


def require_valid(tables: Tables) -> None:
    """Raise ``RuleViolationError`` if the tables violate any rule in the schema.

    Key and row-level checks run in parallel. Per-rule counts are computed only if a violation is found.
    """
    tables = {name: tables[name] for name in TABLES}
    invalid_df = union_all(
        tables[name].where(violates_any_rule(*table.rules)).selectExpr("true AS faulty")
        for name, table in TABLES.items()
    )
    if any(
        in_parallel(
            invalid_df.sparkSession,
            invalid_df.count,
            lambda: find_key_violations(tables).count(),
        )
    ):
        violations = sorted(count_violations(tables).collect())
        raise RuleViolationError(
            "; ".join(f"{t}: {n} rows break {rule}" for t, rule, n in violations)
        )


def publish_if_valid(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the tables of ``source`` to ``target`` only if they pass all rules.

    Returns the violation report, which is empty if the tables were published. The report is stored
    separately under ``<target>/gate``, and failed validation leaves the warehouse version unchanged.
    """
    source_tables = read_tables(spark, source)
    warehouse = Warehouse(spark, target).start_over()
    report_store = Warehouse(spark, f"{warehouse.folder}/gate")
    report_df = report_store.commit(
        replace={"violations": count_violations(source_tables)}
    )["violations"]
    if report_df.isEmpty():
        warehouse.commit(replace={name: source_tables[name] for name in TABLES})
    return report_df
