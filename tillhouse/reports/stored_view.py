"""A materialized sales view, refreshed incrementally from changes in any of the twelve base tables.

The view is stored in its own warehouse with a snapshot of its base tables. A refresh diffs that snapshot against
the new one, propagates the changed keys to the dependent order lines, and recomputes the joins for only those lines.
View rows are filtered with a bitmap of line ids to avoid a shuffle.
"""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import anti_join
from tillhouse.operators.key_sets import KeySet
from tillhouse.operators.merge import union_all
from tillhouse.operators.sizing import repartition_by_row_count, is_large
from tillhouse.parallel import in_parallel, map_in_parallel
from tillhouse.plans.changes import diff_rows
from tillhouse.reports.view import COPIED_COLUMNS, view_columns, view_rows
from tillhouse.schema import LINES, TABLES, Table, tables_by_dependency_level
from tillhouse.sources.inputs import has_table_copies, no_rows, read_later_state
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.warehouse import TOMBSTONE_COLUMN, Tables, Warehouse, read_tables

STORED_VIEW_TABLE = "sales_view"
# The change type of each line affected by the last refresh that was not a no-op.
LINE_STATES_TABLE = "line_states"


def _build_view(tables: Tables) -> DataFrame:
    """Build view rows with their line ids. They are written directly, so Spark can split skewed keys in plain joins."""
    return view_rows(tables, lambda left, right, on: left.join(right, on)).select(
        LINES.key, *view_columns()
    )


def _filter_changed_blocks(
    table: Table, old_tables: Tables, new_tables: Tables
) -> list[Tables]:
    """Filter both snapshots of a table to the blocks of eight ids whose 64-bit checksums differ."""
    snapshots = [
        tables[table.name].withColumn("run", F.shiftright(table.key, 3))
        for tables in (old_tables, new_tables)
    ]
    row_hash = F.xxhash64(
        *table.given_columns, *map(F.isnull, table.given_columns)
    ).alias("digest")
    signed_hashes = union_all(
        df.select("run", row_hash, F.lit(sign).alias("sign"))
        for df, sign in zip(snapshots, (-1, 1))
    )
    # Sum the high and low 32 bits of the hashes separately to avoid overflow.
    checksum_differs = "sum(sign * shiftright(digest, 32)) <> 0 OR sum(sign * shiftright(shiftleft(digest, 32), 32)) <> 0"
    changed_blocks = (
        signed_hashes.groupBy("run")
        .agg(F.expr(checksum_differs).alias("differs"))
        .where("differs")
    )
    changed_blocks = KeySet(materialize(changed_blocks), ["run"])
    return [{table.name: changed_blocks.found(df).drop("run")} for df in snapshots]


def _changed_keys(table: Table, old_tables: Tables, new_tables: Tables) -> DataFrame:
    """Return the keys of changed rows. Null keys are dropped because no line can join to them."""
    if table.has_identity and is_large(new_tables[table.name]):
        old_tables, new_tables = _filter_changed_blocks(table, old_tables, new_tables)
    return materialize(
        diff_rows(table, old_tables, new_tables).select(table.key).dropna().distinct()
    )


def _affected_lines(new_tables: Tables, changed_keys: Tables) -> DataFrame:
    """Return the ids of lines that changed or that reference a changed row, directly or transitively."""
    affected_keys = dict(changed_keys)

    def propagate_parent_changes(table: Table) -> None:
        child_dfs = (
            KeySet(affected_keys[p.name], [p.key]).found(new_tables[table.name])
            for p in table.parents
        )
        keys = union_all(
            df.select(table.key) for df in (changed_keys[table.name], *child_dfs)
        )
        affected_keys[table.name] = materialize(keys.distinct())

    for level in tables_by_dependency_level()[1:]:
        map_in_parallel(
            changed_keys[LINES.name].sparkSession, propagate_parent_changes, level
        )
    return affected_keys[LINES.name]


def _diff_view_lines(old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Return lines whose view rows differ, counting duplicates: ``entered`` if new to the view, else ``changed``.

    Rows are compared by SHA-256 digest, which is much smaller than their name columns.
    """
    combined = old_rows.withColumn("is_old", F.lit(True)).unionByName(
        new_rows.withColumn("is_old", F.lit(False))
    )
    combined = combined.select(
        LINES.key,
        "is_old",
        F.unhex(F.sha2(F.to_json(F.struct(*COPIED_COLUMNS)), 256)).alias("digest"),
    )
    counts = repartition_by_row_count(
        combined, 2 * new_rows.count(), [LINES.key]
    ).groupBy(LINES.key, "digest")
    counts = counts.agg(
        F.count_if("is_old").alias("before"), F.count("*").alias("both")
    )
    line_state = F.when(F.max("before") == 0, "entered").when(
        F.max(F.expr("both <> 2 * before")), "changed"
    )
    return counts.groupBy(LINES.key).agg(line_state.alias("line_state")).dropna()


def _build_patch(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Build a patch with upserts for the keys found in ``df`` and tombstones for the remaining keys."""
    key_cols = keys.columns[:1]
    upserts = KeySet(keys, key_cols).found(df)
    tombstones = anti_join(keys.select(key_cols), upserts, key_cols).withColumn(
        TOMBSTONE_COLUMN, F.lit(True)
    )
    return upserts.unionByName(tombstones, allowMissingColumns=True)


def _with_line_states(view: DataFrame, line_states: DataFrame) -> DataFrame:
    flagged = view
    for state in ("entered", "changed"):
        flagged = KeySet(
            line_states.where(F.col("line_state") == state), [LINES.key]
        ).flag(flagged, state)
    return flagged.selectExpr(
        *view.columns,
        "if(entered, 'entered', if(changed, 'changed', 'kept')) AS line_state",
    )


def store_view(warehouse: Warehouse) -> None:
    """Build the view from the warehouse's own tables and commit it, including line ids."""
    empty_states = no_rows(warehouse.spark, f"{LINES.key} bigint, line_state string")
    warehouse.commit(
        replace={
            STORED_VIEW_TABLE: _build_view(warehouse),
            LINE_STATES_TABLE: empty_states,
        }
    )


def refresh_view(warehouse: Warehouse, new_tables: Tables) -> None:
    """Update the materialized view and its base tables to a new snapshot in one commit, writing only the changes."""
    spark, new_tables = warehouse.spark, {name: new_tables[name] for name in TABLES}
    with scratch_scope(spark):
        key_dfs = map_in_parallel(
            spark,
            lambda table: _changed_keys(table, warehouse, new_tables),
            TABLES.values(),
        )
        changed_keys = dict(zip(TABLES, key_dfs))
        if union_all(df.select() for df in key_dfs).isEmpty():
            return

        def compute_view_changes() -> tuple[DataFrame, DataFrame]:
            affected_keys = KeySet(
                _affected_lines(new_tables, changed_keys), [LINES.key]
            )
            lines = materialize(affected_keys.found(new_tables[LINES.name]))
            orders = KeySet(
                materialize(lines.select("order_id").distinct()), ["order_id"]
            ).found(new_tables["order"])
            new_rows = materialize(
                _build_view(ChainMap({LINES.name: lines, "order": orders}, new_tables))
            )
            return new_rows, materialize(
                _diff_view_lines(
                    affected_keys.found(warehouse[STORED_VIEW_TABLE]), new_rows
                )
            )

        def stage_tables() -> None:
            patches = map_in_parallel(
                spark,
                lambda name: _build_patch(new_tables[name], changed_keys[name]),
                TABLES,
            )
            warehouse.stage(patch=dict(zip(TABLES, patches)))

        (new_rows, line_states), _ = in_parallel(
            spark, compute_view_changes, stage_tables
        )
        warehouse.commit(
            patch={STORED_VIEW_TABLE: _build_patch(new_rows, line_states)},
            replace={LINE_STATES_TABLE: line_states},
        )


def maintain_sales_view(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Incrementally maintain a materialized sales view under ``<target>/view`` as its base tables change.

    The first run builds the view from the source's file snapshots, if any. Every run then refreshes it from the
    source's ``later`` snapshots, falling back to its latest tables. Returns the view with each line's ``line_state``:
    ``entered`` (inserted), ``changed`` (updated) or ``kept`` (unchanged).
    """
    warehouse = Warehouse(spark, target and f"{target}/view", source)
    if STORED_VIEW_TABLE not in warehouse:
        store_view(warehouse)
    has_later_snapshot = has_table_copies(spark, source, "later")
    refresh_view(
        warehouse,
        (
            read_later_state(spark, source)
            if has_later_snapshot
            else read_tables(spark, source)
        ),
    )
    return _with_line_states(warehouse[STORED_VIEW_TABLE], warehouse[LINE_STATES_TABLE])
