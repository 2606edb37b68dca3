"""Parsing and validation of update requests.

A request is five strings that describe ``UPDATE table SET column = value WHERE key_column = key``.
This module contains the checks that do not need the matched rows, and the status messages that all
update jobs share.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import try_cast_strict
from tillhouse.operators.joins import flag_matches, shared_keys
from tillhouse.operators.merge import union_all
from tillhouse.schema import TABLES, Rule, Table
from tillhouse.sources.inputs import read_input
from tillhouse.sources.warehouse import Tables

REQUEST_ARGUMENTS = (
    "table_name",
    "primary_key_column",
    "primary_key_value",
    "column_to_update",
    "new_value",
)
REQUEST_ORDER_COLUMNS = ("requested_at", "request_id")

# The status message template for each outcome, followed by the columns that fill its placeholders.
STATUS_MESSAGES = {
    "missing_parameter": ("Error: Missing required parameters",),
    "unknown_table": ("Error: Table %s does not exist", "table_name"),
    "unknown_key_column": (
        "Error: Primary key column %s does not exist in table %s",
        "primary_key_column",
        "table_name",
    ),
    "unknown_column": (
        "Error: Column %s does not exist in table %s",
        "column_to_update",
        "table_name",
    ),
    "refused": (
        "Error: Update of %s.%s refused: %s",
        "table_name",
        "column_to_update",
        "refusal",
    ),
    "no_rows": (
        "Warning: No rows were updated. The specified primary key value might not exist.",
    ),
    "one_row": (
        "Success: Updated column %s for row with %s = %s",
        "column_to_update",
        "primary_key_column",
        "primary_key_value",
    ),
    "many_rows": (
        "Warning: Multiple rows (%s) were updated. "
        "This suggests the column specified is not a proper primary key.",
        "matched_rows",
    ),
}

# For each column of a two-column rule, the aggregate that selects the value that would violate it first.
WORST_CASE_AGGREGATES = {
    "ship_date": "min({0})",
    "order_date": "max({0})",
    "sales": "min(if({0} > 0, {0}, NULL))",
    "profit": "max(abs({0}))",
}

# A column name has the same type in every table.
COLUMN_TYPES = {
    column: dtype for table in TABLES.values() for column, dtype in table.types.items()
}


def pair_rule(table: Table) -> Rule | None:
    """Return the table's two-column check constraint, if it has one."""
    return next((rule for rule in table.checks if len(rule.columns) == 2), None)


def _column_match_sql(argument: str, columns: Iterable[tuple[Table, str]]) -> str:
    """Build a SQL predicate for whether ``table_name`` and ``argument`` identify one of the given columns."""
    qualified_names = ", ".join(f"'{table.name}.{column}'" for table, column in columns)
    return f"concat(table_name, '.', {argument}) IN ({qualified_names})"


def _name_error() -> Column:
    """Return the outcome for a missing argument or an unknown table or column, otherwise null."""
    columns = [(table, column) for table in TABLES.values() for column in table.columns]
    return (
        F.when(
            F.expr(
                " OR ".join(f"{argument} IS NULL" for argument in REQUEST_ARGUMENTS[:4])
            ),
            "missing_parameter",
        )
        .when(F.expr(f"table_name NOT IN {tuple(TABLES)}"), "unknown_table")
        .when(
            ~F.expr(_column_match_sql("primary_key_column", columns)),
            "unknown_key_column",
        )
        .when(~F.expr(_column_match_sql("column_to_update", columns)), "unknown_column")
    )


def _normalize_value(value_column: str, name_column: str) -> Column:
    """Cast a string to the type of the column named in ``name_column`` and back, so equal values compare equal."""
    result = F.col(value_column)
    for dtype in sorted(set(COLUMN_TYPES.values()) - {"string"}):
        columns = ", ".join(
            f"'{name}'"
            for name, column_type in COLUMN_TYPES.items()
            if column_type == dtype
        )
        normalized = try_cast_strict(F.col(value_column), dtype).cast("string")
        result = F.when(F.expr(f"{name_column} IN ({columns})"), normalized).otherwise(
            result
        )
    return result


def _argument_error() -> Column:
    """Return the reason a request is rejected even if it matches no rows, otherwise null."""
    generated_columns = [
        (table, table.key) for table in TABLES.values() if table.has_identity
    ]
    generated_columns += [
        (table, f.name) for table in TABLES.values() for f in table.fields if f.derived
    ]
    return (
        F.when(F.isnull("key"), "bad_key_value")
        .when(F.expr("value IS NULL AND new_value IS NOT NULL"), "bad_new_value")
        .when(
            F.expr(_column_match_sql("column_to_update", generated_columns)),
            "generated_column",
        )
    )


def _value_error() -> Column:
    """Return the first single-column rule that the new value violates, otherwise null."""
    columns_by_rule: dict[tuple[str, str], list[tuple[Table, str]]] = {}
    for table in TABLES.values():
        for rule in table.rules:
            if len(rule.columns) == 1:
                (column,) = rule.columns
                predicate = rule.broken(
                    **{column: f"try_cast(value AS {COLUMN_TYPES[column]})"}
                )
                columns_by_rule.setdefault((rule.name, predicate), []).append(
                    (table, column)
                )
    cases = [
        f"WHEN {_column_match_sql('column_to_update', columns)} AND {predicate} THEN '{name}'"
        for (name, predicate), columns in columns_by_rule.items()
    ]
    return F.expr(f"CASE {' '.join(cases)} END")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add the normalized ``key`` and ``value`` strings and the validation error columns.

    ``name_error`` and ``argument_fault`` always fail a request. ``rule_fault`` fails it only if
    it matches a row, and is also populated by later checks that read the tables.
    """
    normalized_df = requests.withColumns(
        {
            "name_error": _name_error(),
            "key": _normalize_value("primary_key_value", "primary_key_column"),
            "value": _normalize_value("new_value", "column_to_update"),
        }
    )
    return normalized_df.withColumns(
        {"argument_fault": _argument_error(), "rule_fault": _value_error()}
    )


def filter_primary_key_requests(
    requests: DataFrame, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Return the parsed requests that target ``table`` by its primary key and update one of ``columns``."""
    table_requests = requests.where(
        f"table_name = '{table.name}' AND primary_key_column = '{table.key}'"
    )
    return parse_requests(
        table_requests.where(F.col("column_to_update").isin(*columns))
    )


def add_rule_violation(requests: DataFrame, violation: Column) -> DataFrame:
    """Set ``rule_fault`` unless an earlier check has already set it."""
    return requests.withColumn("rule_fault", F.coalesce("rule_fault", violation))


def check_foreign_keys(
    requests: DataFrame, tables: Tables, parents: Sequence[Table]
) -> DataFrame:
    """Flag requests that would set a foreign key to a value missing from the referenced table in ``parents``."""
    if not parents:
        return requests
    join_keys = ["column_to_update", "value"]
    parent_keys = union_all(
        tables[parent.name].selectExpr(
            f"'{parent.key}' AS column_to_update",
            f"cast({parent.key} AS string) AS value",
        )
        for parent in parents
    )
    foreign_keys = [
        (child, parent.key) for parent in parents for child in parent.children
    ]
    is_orphan = F.expr(
        f"{_column_match_sql('column_to_update', foreign_keys)} AND NOT has_parent"
    )
    flagged_df = flag_matches(
        requests, shared_keys(parent_keys, requests, join_keys), join_keys, "has_parent"
    )
    return add_rule_violation(flagged_df, F.when(is_orphan, "foreign_key")).drop(
        "has_parent"
    )


def _status_message(outcome_column: str, outcomes: Iterable[str]) -> Column:
    cases = [
        f"WHEN '{name}' THEN format_string({', '.join([repr(STATUS_MESSAGES[name][0]), *STATUS_MESSAGES[name][1:]])})"
        for name in outcomes
    ]
    return F.expr(f"CASE {outcome_column} {' '.join(cases)} END")


def with_outcome(requests: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``status`` to validated requests, based on their ``matched_rows``.

    A null ``matched_rows`` is treated as 0. The count is set to null for failed requests.
    """
    match_count = F.zeroifnull("matched_rows")
    rejection_reason = F.coalesce(
        "argument_fault", F.when(match_count > 0, F.col("rule_fault"))
    )
    failure = F.coalesce("name_error", F.when(rejection_reason.isNotNull(), "refused"))
    success = (
        F.when(match_count == 0, "no_rows")
        .when(match_count == 1, "one_row")
        .otherwise("many_rows")
    )
    outcomes_df = requests.withColumns(
        {
            "refusal": rejection_reason,
            "outcome": F.coalesce(failure, success),
            "matched_rows": F.when(failure.isNull(), match_count),
        }
    )
    return outcomes_df.withColumn("status", _status_message("outcome", STATUS_MESSAGES))


def select_status_columns(outcomes_df: DataFrame) -> DataFrame:
    """Select the columns that are stored for each processed request."""
    return outcomes_df.select("request_id", "outcome", "matched_rows", "status")


def validate_update_requests(spark: SparkSession, source: str) -> DataFrame:
    """Validate the arguments and names of every request, exactly as submitted, without accessing table data."""
    validated_df = read_input(spark, source, "update_request").withColumn(
        "name_error", _name_error()
    )
    name_errors = (
        "missing_parameter",
        "unknown_table",
        "unknown_key_column",
        "unknown_column",
    )
    return validated_df.select(
        "request_id",
        F.isnull("name_error").alias("is_valid"),
        _status_message("name_error", name_errors).alias("status"),
    )
