"""Primary, unique and foreign key constraint checks.

All keys are checked in a single aggregation, with a bounded number of key values per task. A foreign key is
counted together with the primary key it references. Hot keys are aggregated map-side, so a value that
accounts for a third of a table costs no more than any other.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.operators.merge import union_all
from tillhouse.operators.sizing import aggregate_high_cardinality
from tillhouse.schema import TABLES, Table
from tillhouse.sources.warehouse import Tables, read_tables

_VALUE_COLUMNS = ["first_value", "second_value"]


def key_as_strings(columns: Sequence[str]) -> list[str]:
    """Return SQL that casts a one- or two-column key to two strings, the second empty if unused."""
    exprs = [*(f"cast({column} AS string)" for column in columns), "''"]
    return [f"{expr} AS {name}" for expr, name in zip(exprs, _VALUE_COLUMNS)]


def _key_entry_sql(
    key_no: int, table: Table, columns: Sequence[str], refers: bool = False
) -> str:
    """Return SQL that encodes a key value in a struct schema shared by all keys, keeping bigint ids numeric."""
    bigints = [column for column in columns if table.types[column] == "bigint"]
    strings = [
        *(column for column in columns if column not in bigints),
        "string(NULL)",
        "string(NULL)",
    ]
    not_null_sql = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    fields = f"{bigints[0] if bigints else '0L'} AS number, {strings[0]} AS text, {strings[1]} AS second_text"
    return f"struct(if({not_null_sql}, {key_no}, NULL) AS key_no, {fields}, {refers} AS refers)"


def find_key_violations(
    tables: Tables,
    unique: Iterable[Table] = TABLES.values(),
    referring: Iterable[Table] = TABLES.values(),
) -> DataFrame:
    """Return violating key values as strings, each with its ``row_count``. Keys containing a null are ignored.

    Violations are duplicate primary or unique keys in the ``unique`` tables, and foreign keys with no
    matching parent row in the ``referring`` tables. Assumes each table has at most one child table.
    """
    unique, child_by_parent = list(unique), {
        parent: child for child in referring for parent in child.parents
    }
    keys = [(table, rule) for table in unique for rule in table.keys]
    keys += [
        (parent, "primary_key") for parent in child_by_parent if parent not in unique
    ]
    entries, cases = defaultdict(list), []
    for key_no, (table, rule) in enumerate(keys):
        columns = table.keys[rule]
        entries[table.name].append(_key_entry_sql(key_no, table, columns))
        second_value_sql = (
            "''" if len(columns) == 1 else "coalesce(second_text, string(number))"
        )
        key_sql = f"'{columns[0]}', coalesce(text, string(number)), {second_value_sql}"
        if table in unique:
            cases.append(
                f"WHEN key_no = {key_no} AND held > 1 THEN array('{table.name}', '{rule}', {key_sql})"
            )
        if rule == "primary_key" and (child := child_by_parent.get(table)):
            entries[child.name].append(
                _key_entry_sql(key_no, child, columns, refers=True)
            )
            cases.append(
                f"WHEN key_no = {key_no} AND held = 0 THEN array('{child.name}', 'foreign_key', {key_sql})"
            )
    keys_df = union_all(
        tables[name].selectExpr(f"inline(array({', '.join(exprs)}))")
        for name, exprs in entries.items()
    )
    aggs = [F.count_if(~F.col("refers")).alias("held"), F.count("*").alias("rows")]
    group_columns = ["key_no", "number", "text", "second_text"]
    counts_df = aggregate_high_cardinality(
        keys_df.where("key_no IS NOT NULL"), group_columns, aggs
    ).where("held <> 1")
    result_df = counts_df.selectExpr(
        f"CASE {' '.join(cases)} END AS fault", "if(held = 0, rows, held) AS row_count"
    )
    names = ["table_name", "rule_name", "column_name", *_VALUE_COLUMNS]
    return result_df.dropna().select(
        *(F.col("fault")[i].alias(name) for i, name in enumerate(names)), "row_count"
    )


def flag_key_violations(
    df: DataFrame,
    table: Table,
    violations_df: DataFrame,
    rule: str,
    columns: Sequence[str],
    flag_column: str,
) -> DataFrame:
    """Set ``flag_column`` on rows whose key is in ``violations_df``, preserving flags that are already set.

    Joining against the few violating keys, rather than all valid ones, lets Spark broadcast them.
    """
    bad_keys_df = violations_df.where(
        f"table_name = '{table.name}' AND rule_name = '{rule}' AND column_name = '{columns[0]}'"
    ).select(*_VALUE_COLUMNS, "row_count")
    joined_df = skew_join(
        df.selectExpr("*", *key_as_strings(columns)),
        bad_keys_df,
        _VALUE_COLUMNS,
        "left",
    )
    existing_flag = flag_column if flag_column in df.columns else "false"
    flagged_df = joined_df.withColumn(
        flag_column, F.expr(f"{existing_flag} OR row_count IS NOT NULL")
    )
    return flagged_df.drop(*_VALUE_COLUMNS, "row_count")


def flag_orphans(df: DataFrame, table: Table, violations_df: DataFrame) -> DataFrame:
    """Add an ``is_orphan`` column that is true if any of the row's foreign keys is in ``violations_df``."""
    df = df.withColumn("is_orphan", F.lit(False))
    for parent in table.parents:
        df = flag_key_violations(
            df, table, violations_df, "foreign_key", [parent.key], "is_orphan"
        )
    return df


def check_unique_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate primary key and unique key values."""
    return find_key_violations(read_tables(spark, source), referring=()).drop(
        "column_name"
    )


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find foreign key values with no matching parent, and count the orphan rows for each."""
    return find_key_violations(read_tables(spark, source), unique=()).selectExpr(
        "table_name",
        "column_name",
        "first_value AS missing_value",
        "row_count AS orphan_rows",
    )
