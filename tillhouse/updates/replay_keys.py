"""Primary, unique and foreign key checks for a replay, during which key values change over time.

Each check needs the number of rows with a given value just before a step. This is the stored count plus
a running sum of the rows that earlier steps updated to or from that value.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import semi_join, anti_join, skew_join
from tillhouse.operators.merge import union_all
from tillhouse.operators.sequences import Sequences
from tillhouse.quality.key_checks import key_as_strings
from tillhouse.schema import Table
from tillhouse.sources.inputs import literal_rows, no_rows
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Tables

_KEY_VALUE_COLUMNS = ["key_no", "first", "second"]

Key = tuple[Table, tuple[str, ...]]


def keys_involved(table: Table, column: str) -> Iterator[tuple[Key, bool, str | None]]:
    """Yield ``(key, is_modified, violation to check)`` for each key that a column update modifies or depends on.

    Identity keys never change, so foreign keys to them are checked before the replay instead.
    """
    for rule, columns in table.keys.items():
        if column in columns:
            yield (table, columns), True, rule
    for parent in table.parents:
        if column == parent.key and not parent.has_identity:
            yield (table, (column,)), True, None
            yield (parent, (column,)), False, "foreign_key"
    if column == table.key:
        for child in table.children:
            yield (child, (column,)), False, "key_has_children"


class KeyChecker:
    """Finds steps that violate a key constraint, scanning the tables only for values not yet counted."""

    def __init__(
        self, spark: SparkSession, tables: Tables, targets: Sequence[tuple[Table, str]]
    ):
        self._tables = tables
        self._keys: dict[Key, int] = {}
        roles = [
            (
                table.name,
                column,
                self._keys.setdefault(key, len(self._keys)),
                len(key[1]) == 2,
                is_modified,
                violation,
            )
            for table, column in targets
            for key, is_modified, violation in keys_involved(table, column)
        ]
        self._roles = literal_rows(
            spark,
            roles,
            "table_name string, column_to_update string, key_no int, is_pair boolean, is_moved boolean, fault string",
        )
        self._stored_counts = no_rows(
            spark, "key_no int, first string, second string, stored bigint"
        )

    def faults(self, attempts: DataFrame) -> DataFrame:
        """Return ``step`` and ``key_fault`` for attempted writes that violate a key, given earlier writes."""
        if not self._keys:
            return no_rows(attempts.sparkSession, "step bigint, key_fault string")
        events = materialize(self._events(attempts))
        self._count_new_values(events.where("fault IS NOT NULL"))
        timeline = Sequences.of(events, _KEY_VALUE_COLUMNS, ["step"]).with_sum_so_far(
            "moved_in", F.col("change")
        )
        checks = skew_join(
            timeline.rows.where("fault IS NOT NULL"),
            self._stored_counts,
            _KEY_VALUE_COLUMNS,
        )
        is_violated = """CASE fault
            WHEN 'foreign_key' THEN stored + moved_in = 0
            WHEN 'key_has_children' THEN stored + moved_in > 0
            ELSE stored + moved_in + arriving > 1
        END"""
        return checks.where(is_violated).selectExpr("step", "fault AS key_fault")

    def _events(self, attempts: DataFrame) -> DataFrame:
        """Return the row count deltas and any violation to check, per key value and step.

        ``arriving`` is the attempted delta and ``change`` is the applied delta.
        """

        def key_value_sql(struct_column: str) -> str:
            single_key = f"struct(if(sets_first, {struct_column}.first, {struct_column}.second) AS first, '' AS second)"
            return f"if(is_pair, {struct_column}, {single_key})"

        key_changes = attempts.join(
            self._roles, ["table_name", "column_to_update"]
        ).selectExpr(
            *("key_no", "step", "fault", "NOT (vetoed OR conflicts) AS applied"),
            f"{key_value_sql('before')} AS old",
            f"{key_value_sql('after')} AS new",
            "if(is_moved AND old <> new, copies, 0) AS rows",
        )
        deltas = key_changes.selectExpr(
            *("key_no", "step", "applied"),
            """stack(2,
                new, rows, nullif(fault, 'key_has_children'),
                old, -rows, if(fault = 'key_has_children' AND old <> new, fault, NULL)
            ) AS (value, rows, fault)""",
        )
        return (
            deltas.select("*", "value.*")
            .dropna(subset=_KEY_VALUE_COLUMNS)
            .groupBy(*_KEY_VALUE_COLUMNS, "step")
            .agg(
                F.sum("rows").alias("arriving"),
                F.expr("sum(if(applied, rows, 0)) AS change"),
                F.max("fault").alias("fault"),
            )
        )

    def _count_new_values(self, checks: DataFrame) -> None:
        required_keys = checks.select(_KEY_VALUE_COLUMNS).distinct()
        new_keys = materialize(
            anti_join(required_keys, self._stored_counts, _KEY_VALUE_COLUMNS)
        )
        if new_keys.isEmpty():
            return
        stored_keys = union_all(
            self._tables[table.name]
            .selectExpr(f"{key_no}", *key_as_strings(columns))
            .toDF(*_KEY_VALUE_COLUMNS)
            for (table, columns), key_no in self._keys.items()
        )
        counts = [
            self._stored_counts,
            new_keys.withColumn("stored", F.lit(0)),
            semi_join(stored_keys, new_keys, _KEY_VALUE_COLUMNS).withColumn(
                "stored", F.lit(1)
            ),
        ]
        self._stored_counts = materialize(
            union_all(counts)
            .groupBy(_KEY_VALUE_COLUMNS)
            .agg(F.sum("stored").alias("stored"))
        )
