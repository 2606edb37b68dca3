"""Track which rows match each address (table, key column, key value) during a replay, and their final values.

Rows that start at the same requested addresses are matched by the same requests throughout the log. They
form a *cohort*, which is replayed as one row with a row count, ``copies``. A *validity interval* is the range
of steps, from ``since`` (exclusive) to ``until`` (inclusive), during which a cohort matches an address.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import with_profit_margin
from tillhouse.operators.joins import skew_join
from tillhouse.operators.merge import largest_per_key, union_all
from tillhouse.operators.sequences import Sequences
from tillhouse.parallel import map_in_parallel
from tillhouse.schema import LINES, MARGIN_OVERFLOW, MONEY_TYPE, TABLES, Table
from tillhouse.sources.inputs import no_rows
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Tables
from tillhouse.updates.addressing import ADDRESS_COLUMNS, ColumnsInUse

END_OF_LOG = 2**63 - 1

_ROW_COLUMNS = ["table_name", "row_id", "copies"]
# The hash comes first so that joins sort on a number and rarely need to compare signatures.
_COHORT_KEY = ["signature_hash", "signature"]
_GROUP_DDL = "table_name string, signature_hash bigint, signature array<string>, copies bigint, cells map<string,string>"
# For each column of a two-column rule, the aggregate that selects the cohort value that would violate it first.
_WORST_CASE_AGGREGATES = {
    "ship_date": "min(ship_date)",
    "order_date": "max(order_date)",
    "sales": "coalesce(min(if(sales > 0, sales, NULL)), min(sales))",
    "profit": "max_by(profit, abs(profit))",
}


class MutableRows(NamedTuple):
    """The rows a replay can update. A row's first match is always on a stored value, so no others can change.

    ``tables`` holds each targeted table with every row's cohort ``signature``, or null if it has no cohort.
    Each cohort has its ``addresses`` and its worst-case values in ``cells``. It has ``members`` (its distinct
    rows with their own ``cells``) only if one of its keys may be updated. In that case its ``row_id`` is the
    lowest ``member_id``.
    """

    tables: Tables
    cohorts: DataFrame
    members: DataFrame


def _with_signatures(
    table: Table, df: DataFrame, requested_keys: dict[str, DataFrame]
) -> DataFrame:
    """Add a ``signature`` of each row's key values found in ``requested_keys``, ``needs_members`` and ``row_no``."""
    for column, keys in requested_keys.items():
        df = skew_join(df, keys.toDF(column, f"by_{column}"), [column], "left")
    flags = ", ".join(f"by_{column}" for column in requested_keys)
    signature_parts = [
        f"if(by_{column} IS NULL, NULL, string({column}))" for column in requested_keys
    ]
    # When requests match lines by margin, the same write can still give two lines different addresses.
    if table == LINES and "profit_margin" in requested_keys:
        signature_parts += [f"string({column})" for column in MARGIN_OVERFLOW.columns]
    return df.selectExpr(
        *table.columns,
        f"if(coalesce({flags}) IS NULL, NULL, array({', '.join(signature_parts)})) AS signature",
        f"greatest({flags}, false) AS needs_members",
        f"if(coalesce({flags}) IS NULL, NULL, monotonically_increasing_id()) AS row_no",
    )


def _group_cohort_rows(
    table: Table,
    df: DataFrame,
    group_by: list[str],
    exprs: dict[str, str],
    id_column: str,
) -> DataFrame:
    """Aggregate each cohort's rows by ``group_by``, giving each group an ID that is unique across all tables."""
    entries_sql = ", ".join(
        f"'{column}', string({expr})"
        for column, expr in exprs.items()
        if column in table.columns
    )
    groups = (
        df.where("signature IS NOT NULL")
        .groupBy("signature", *group_by)
        .agg(
            F.expr(
                f"min(row_no) * {len(TABLES)} + {list(TABLES).index(table.name)} AS {id_column}"
            ),
            F.count("*").alias("copies"),
            F.expr(f"cast(map({entries_sql}) AS map<string,string>) AS cells"),
        )
    )
    return groups.drop(*group_by).withColumns(
        {"table_name": F.lit(table.name), "signature_hash": F.xxhash64("signature")}
    )


def find_mutable_rows(
    tables: Tables, requests: DataFrame, in_use: ColumnsInUse
) -> MutableRows:
    """Find the rows that the runnable requests can update and group them into cohorts.

    Table rows keep their types. Only cohorts and members, which may be far fewer, are cast to strings.
    """
    spark = requests.sparkSession
    addresses = materialize(
        requests.groupBy(ADDRESS_COLUMNS).agg(
            F.max("needs_members").alias("needs_members")
        )
    )

    def get_requested_keys(table: Table, column: str) -> DataFrame:
        column_addresses = addresses.where(
            f"table_name = '{table.name}' AND primary_key_column = '{column}'"
        )
        return column_addresses.selectExpr(
            f"try_cast(key AS {table.types[column]})", "needs_members"
        )

    def build_cohorts(table: Table) -> tuple[DataFrame, DataFrame, DataFrame]:
        keys = {
            column: get_requested_keys(table, column)
            for key_table, column in in_use.keys
            if key_table == table
        }
        df = materialize(_with_signatures(table, tables[table.name], keys))
        addresses_sql = ", ".join(
            f"struct('{c}' AS primary_key_column, signature[{i}] AS key)"
            for i, c in enumerate(keys)
        )
        cohorts = _group_cohort_rows(table, df, [], _WORST_CASE_AGGREGATES, "row_id")
        cohorts = cohorts.withColumn(
            "addresses",
            F.expr(f"filter(array({addresses_sql}), place -> place.key IS NOT NULL)"),
        )
        member_exprs = {column: column for column in table.columns}
        return (
            df,
            cohorts,
            _group_cohort_rows(
                table,
                df.where("needs_members"),
                table.columns,
                member_exprs,
                "member_id",
            ),
        )

    target_tables = list(dict.fromkeys(table for table, _ in in_use.keys))
    results = map_in_parallel(spark, build_cohorts, target_tables)
    cohort_ddl = f"{_GROUP_DDL}, row_id bigint, addresses array<struct<primary_key_column string, key string>>"
    cohorts = materialize(
        union_all([no_rows(spark, cohort_ddl), *(df for _, df, _ in results)])
    )
    members = union_all(
        [
            no_rows(spark, f"{_GROUP_DDL}, member_id bigint"),
            *(df for _, _, df in results),
        ]
    )
    join_keys = [*_COHORT_KEY, "table_name"]
    members = skew_join(members, cohorts.select(*join_keys, "row_id"), join_keys).drop(
        *_COHORT_KEY, "table_name"
    )
    return MutableRows(
        {table.name: df for table, (df, _, _) in zip(target_tables, results)},
        cohorts,
        materialize(members),
    )


def _addressable_cells(cells: DataFrame, in_use: ColumnsInUse) -> DataFrame:
    """Filter cell values to the columns that requests use as lookup keys."""
    cells = cells.toDF(*_ROW_COLUMNS, "since", "primary_key_column", "key")
    key_columns = [f"{table.name}.{column}" for table, column in in_use.keys]
    return cells.where(
        F.concat_ws(".", "table_name", "primary_key_column").isin(key_columns)
    )


def _written_cells(writes: DataFrame) -> DataFrame:
    """Return the written cell values and the profit margins derived from them."""
    sales, profit = MARGIN_OVERFLOW.columns
    measures = writes.where(F.col("pair_rule") == MARGIN_OVERFLOW.name).withColumns(
        {
            sales: F.col("after.first").cast(MONEY_TYPE),
            profit: F.col("after.second").cast(MONEY_TYPE),
        }
    )
    margins = with_profit_margin(measures).selectExpr(
        *_ROW_COLUMNS, "step", "'profit_margin'", "string(profit_margin)"
    )
    return writes.select(*_ROW_COLUMNS, "step", "column_to_update", "value").union(
        margins
    )


def build_initial_intervals(
    mutable_rows: MutableRows, in_use: ColumnsInUse
) -> DataFrame:
    """Build the validity intervals as they are before any request is applied."""
    starts = _addressable_cells(
        mutable_rows.cohorts.selectExpr(*_ROW_COLUMNS, "0L", "inline(addresses)"),
        in_use,
    )
    return starts.withColumn("until", F.lit(END_OF_LOG))


def apply_writes_to_intervals(
    initial_intervals: DataFrame, writes: DataFrame, in_use: ColumnsInUse
) -> DataFrame:
    """Return the validity intervals after each write closes its cell's current interval and opens a new one."""
    starts = initial_intervals.drop("until").union(
        _addressable_cells(_written_cells(writes), in_use)
    )
    intervals = Sequences.of(
        starts, ["row_id", "primary_key_column"], ["since"]
    ).with_next("until", F.col("since"))
    return (
        intervals.rows.fillna({"until": END_OF_LOG})
        .where("key IS NOT NULL")
        .drop("chunk")
    )


def count_matched_rows(requests: DataFrame, intervals: DataFrame) -> DataFrame:
    """Count the rows that match each request's address at its step, using a running sum."""
    deltas = intervals.selectExpr(
        *ADDRESS_COLUMNS,
        "stack(2, since, copies, until, -copies) AS (step, change)",
        "false AS asks",
    )
    events = (
        deltas.union(requests.selectExpr(*ADDRESS_COLUMNS, "step", "0", "true"))
        .groupBy(*ADDRESS_COLUMNS, "step")
        .agg(F.sum("change").alias("change"), F.max("asks").alias("asks"))
    )
    timeline = Sequences.of(
        materialize(events), ADDRESS_COLUMNS, ["step"]
    ).with_sum_so_far("matched_rows", F.col("change"))
    return timeline.rows.where("asks").select("step", "matched_rows")


def get_latest_unread_writes(requests: DataFrame, intervals: DataFrame) -> DataFrame:
    """For each validity interval and column, return the latest write to its address within the interval."""
    write_key = [*ADDRESS_COLUMNS, "column_to_update"]
    column_intervals = skew_join(
        intervals, requests.select(write_key).distinct(), ADDRESS_COLUMNS
    ).withColumnRenamed("until", "step")
    events = requests.select(
        *write_key, "step", F.struct("step", "value").alias("write")
    ).unionByName(
        column_intervals.select(*write_key, "step").distinct(), allowMissingColumns=True
    )
    timeline = Sequences.of(materialize(events), write_key, ["step"]).with_previous(
        "last", F.col("write")
    )
    interval_ends = timeline.rows.where("write IS NULL").select(
        *write_key, "step", "last"
    )
    latest_writes = skew_join(
        column_intervals, interval_ends, [*write_key, "step"]
    ).where("last.step > since")
    return latest_writes.select("row_id", "column_to_update", "last.*")


def get_changed_cohorts(mutable_rows: MutableRows, *writes: DataFrame) -> DataFrame:
    """Return the updated cohorts, each with a ``written`` map of the latest value per column."""
    cell_key = ["row_id", "column_to_update"]
    latest_writes = largest_per_key(
        union_all(df.select(*cell_key, "step", "value") for df in writes),
        cell_key,
        ["step"],
    )
    written = F.map_from_entries(
        F.collect_list(F.struct("column_to_update", "value"))
    ).alias("written")
    cohorts = mutable_rows.cohorts.select("row_id", "table_name", *_COHORT_KEY)
    return skew_join(latest_writes.groupBy("row_id").agg(written), cohorts, ["row_id"])


def apply_updates(
    table: Table, mutable_rows: MutableRows, changed_cohorts: DataFrame
) -> DataFrame:
    """Apply the final values to a table. Rows that no request matches are not shuffled."""
    df = mutable_rows.tables[table.name]
    columns = table.given_columns
    typed_values = {
        c: F.struct(F.col("written")[c].cast(table.types[c]).alias("value"))
        for c in columns
    }
    changes = changed_cohorts.where(F.col("table_name") == table.name).select(
        *_COHORT_KEY,
        *(
            F.when(F.map_contains_key("written", c), typed_values[c]).alias(f"new_{c}")
            for c in columns
        ),
    )
    matched_df = df.where("signature IS NOT NULL").withColumn(
        "signature_hash", F.xxhash64("signature")
    )
    joined_df = skew_join(matched_df, changes, _COHORT_KEY, "left")
    updated_df = joined_df.selectExpr(
        *(f"if(new_{c} IS NULL, {c}, new_{c}.value) AS {c}" for c in columns)
    )
    return df.where("signature IS NULL").select(columns).union(updated_df)
