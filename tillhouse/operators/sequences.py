"""Ordered window functions over keys that may be heavily skewed.

A regular window processes all rows of a key in one task. Here a hot key is split into consecutive chunks.
Windows run within each chunk, and one summary row per chunk propagates results across chunk boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import semi_join, anti_join
from tillhouse.operators.numbering import number_rows
from tillhouse.sources.scratch import materialize

WINDOW_CHUNK_ROWS = 20_000


@dataclass(frozen=True)
class Sequences:
    """Rows with a ``chunk`` column, which is 0 for unsplit keys and positive and increasing within a split key."""

    rows: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]
    has_cuts: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        chunk_rows: int | None = None,
    ) -> "Sequences":
        """Split keys with more than ``chunk_rows`` rows into chunks. Keys must not be null.

        ``rows`` is read more than once, so it should be cheap to compute.
        """
        chunk_rows = chunk_rows or WINDOW_CHUNK_ROWS
        hot_keys = rows.groupBy(*key).count().where(F.col("count") > chunk_rows)
        has_hot_keys = not hot_keys.isEmpty()
        chunked = rows.withColumn("chunk", F.lit(0).cast("bigint"))
        if has_hot_keys:
            hot_keys = materialize(hot_keys)
            numbered = number_rows(
                semi_join(rows, hot_keys, key),
                [*key, *order],
                "chunk",
                start=chunk_rows,
            )
            hot_key_rows = numbered.withColumn(
                "chunk", F.expr(f"chunk div {chunk_rows}")
            )
            chunked = anti_join(chunked, hot_keys, key).unionByName(hot_key_rows)
        return cls(chunked, tuple(key), tuple(order), has_hot_keys)

    def where(self, condition: Column | str) -> "Sequences":
        return replace(self, rows=self.rows.where(condition))

    def with_previous(self, name: str, value: Column) -> "Sequences":
        """Add the last non-null ``value`` among the key's preceding rows."""
        rows = self._carry(name, self._stamped(value), F.max, F.greatest, F.asc)
        return replace(self, rows=rows.withColumn(name, F.col(name).value))

    def with_next(self, name: str, value: Column) -> "Sequences":
        """Add the first non-null ``value`` among the key's following rows."""
        rows = self._carry(name, self._stamped(value), F.min, F.least, F.desc)
        return replace(self, rows=rows.withColumn(name, F.col(name).value))

    def with_sum_so_far(self, name: str, value: Column) -> "Sequences":
        """Add the running total of ``value`` over the key's preceding rows, or 0 for its first row."""
        rows = self._carry(
            name, value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b), F.asc
        )
        return replace(self, rows=rows.withColumn(name, F.zeroifnull(name)))

    def _stamped(self, value: Column) -> Column:
        """Wrap a non-null value in a (sort key, value) struct, so that the maximum holds the latest value."""
        return F.when(
            value.isNotNull(),
            F.struct(F.struct(*self.order).alias("place"), value.alias("value")),
        )

    def _carry(
        self,
        name: str,
        value: Column,
        aggregate_fn: Callable[[Column | str], Column],
        combine_fn: Callable[[str, str], Column],
        sort_direction: Callable[[str], Column],
    ) -> DataFrame:
        """Aggregate the preceding rows in ``sort_direction``, first within each chunk and then across chunks."""

        def preceding_window(
            partition_cols: Sequence[str], order: Sequence[str]
        ) -> Window:
            window = Window.partitionBy(*partition_cols).orderBy(
                *map(sort_direction, order)
            )
            return window.rowsBetween(Window.unboundedPreceding, -1)

        chunk_key = [*self.key, "chunk"]
        rows = self.rows.withColumn(
            name, aggregate_fn(value).over(preceding_window(chunk_key, self.order))
        )
        if not self.has_cuts:
            return rows
        summaries = (
            self.rows.where("chunk > 0")
            .groupBy(chunk_key)
            .agg(aggregate_fn(value).alias("summary"))
        )
        preceding_summary = (
            aggregate_fn("summary")
            .over(preceding_window(self.key, ["chunk"]))
            .alias("carried")
        )
        joined = rows.join(
            summaries.select(*chunk_key, preceding_summary), chunk_key, "left"
        )
        return joined.withColumn(name, combine_fn(name, "carried")).drop("carried")
