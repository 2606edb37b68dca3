"""Row-level validation checks. All rules for a table are evaluated in a single scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import REPORT_MONEY, line_margin_percent
from tillhouse.functions.rules import violates_any_rule
from tillhouse.operators.merge import union_all
from tillhouse.schema import MARGIN_OVERFLOW, TABLES, Rule, Table
from tillhouse.sources.warehouse import Tables, read_tables

# SQL for the length or magnitude of the violating value, for rules that enforce a size limit.
_VIOLATION_SIZE_SQL = {
    "length": "length(rtrim({0}))",
    "margin_overflow": "abs(margin_percent)",
}


def _rule_check_sql(rule: Rule) -> str:
    """Return SQL for the rule name, checked column name, violation flag and size of the value."""
    column = "profit_margin" if rule is MARGIN_OVERFLOW else rule.columns[0]
    size_sql = _VIOLATION_SIZE_SQL.get(rule.name, "NULL").format(column)
    return f"'{rule.name}', '{column}', {rule.broken()}, cast({size_sql} AS {REPORT_MONEY})"


def _table_violations(table: Table, df: DataFrame, rules: list[Rule]) -> DataFrame:
    invalid_df = df.where(violates_any_rule(*rules))
    if MARGIN_OVERFLOW in rules:
        invalid_df = invalid_df.withColumn("margin_percent", line_margin_percent())
    checks_sql = ", ".join(map(_rule_check_sql, rules))
    return invalid_df.selectExpr(
        f"'{table.name}' AS table_name",
        f"cast({table.key} AS string) AS row_key",
        f"stack({len(rules)}, {checks_sql}) AS (rule_name, column_name, broken, size)",
    )


def row_violations(tables: Tables, *rule_names: str) -> DataFrame:
    """Return one record per row and violated rule, checking only the rules in ``rule_names``."""
    rules_by_table = {
        name: [r for r in table.rules if r.name in rule_names]
        for name, table in TABLES.items()
    }
    results_df = union_all(
        _table_violations(TABLES[name], tables[name], rules)
        for name, rules in rules_by_table.items()
        if rules
    )
    return results_df.where("broken").drop("broken")


def _count_violating_rows(violations_df: DataFrame, group_column: str) -> DataFrame:
    return violations_df.groupBy("table_name", group_column, "row_key").agg(
        F.count("*").alias("violating_rows")
    )


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Find rows with a null in a required column."""
    return _count_violating_rows(
        row_violations(read_tables(spark, source), "not_null"), "column_name"
    )


def check_text_rules(spark: SparkSession, source: str) -> DataFrame:
    """Find blank names, invalid ship modes and malformed product ids."""
    tables = read_tables(spark, source)
    return _count_violating_rows(
        row_violations(tables, "non_blank", "allowed_value", "id_format"), "rule_name"
    )


def check_dates_and_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Find orders shipped before they were placed, and out-of-range quantities or sales."""
    return _count_violating_rows(
        row_violations(read_tables(spark, source), "date_order", "range"), "column_name"
    )


def check_type_limits(spark: SparkSession, source: str) -> DataFrame:
    """Find strings over their length limit and margins that overflow, with the maximum size for each key."""
    return (
        row_violations(read_tables(spark, source), *_VIOLATION_SIZE_SQL)
        .groupBy("table_name", "column_name", "row_key")
        .agg(F.count("*").alias("violating_rows"), F.max("size").alias("worst_size"))
    )
