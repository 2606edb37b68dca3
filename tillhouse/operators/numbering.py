"""Gapless row numbers and running totals over a whole table, without a single-partition window.

Rows are range-partitioned, sorted and numbered within each partition, then offset by the size of all
preceding partitions. Only per-partition totals are collected to the driver.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.parallel import task_count
from tillhouse.sources.scratch import checkpoint, materialize

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row offset within a partition in its lower 33 bits.
_ROW_OFFSET_MASK = 2**33 - 1


def sort_into_range_partitions(
    df: DataFrame, order: Order, num_partitions: int | None = None
) -> DataFrame:
    """Sort like ``orderBy``, but allow a large group of ties to span multiple partitions.

    Ties are split by source partition ID, which is deterministic across task retries.
    If ``num_partitions`` is omitted, Spark chooses it based on the data size.
    """
    partition_args = [num_partitions] if num_partitions else []
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*partition_args, *order, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order)
    )


def _row_offset() -> Column:
    return F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)


def _with_partition_offsets(
    df: DataFrame, order: Order, num_partitions: int | None = None
) -> DataFrame:
    """Add each row's partition ID (``_range``) and zero-based offset within that partition (``_place``).

    Range boundaries are sampled, so the result is checkpointed to keep them stable before counting.
    """
    sorted_df = sort_into_range_partitions(df, order, num_partitions)
    return checkpoint(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_place": _row_offset()}
        )
    )


def _preceding_partition_totals(
    partitioned: DataFrame, *aggregates: Column
) -> list[Column]:
    """Return one column per aggregate, holding its sum over all partitions preceding the row's own."""
    if partitioned.rdd.getNumPartitions() <= 1:
        return [F.lit(0)] * len(aggregates)
    totals_df = partitioned.groupBy("_range").agg(*aggregates)
    partition_totals = {row[0]: row for row in totals_df.collect()}
    columns = []
    for index, (_, dtype) in enumerate(totals_df.dtypes[1:], start=1):
        totals = [
            partition_totals[n][index] if n in partition_totals else 0
            for n in range(max(partition_totals, default=0))
        ]
        offsets = ",".join(
            map(str, accumulate((total or 0 for total in totals), initial=0))
        )
        columns.append(
            F.split(F.lit(offsets), ",").cast(f"array<{dtype}>")[F.col("_range")]
        )
    return columns


def number_rows(
    df: DataFrame, order: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Number all rows from ``start`` without gaps. Tied rows get consecutive numbers."""
    partitioned = _with_partition_offsets(df, order)
    (preceding_count,) = _preceding_partition_totals(partitioned, F.count("*"))
    return partitioned.select(
        *df.columns, (preceding_count + F.col("_place") + start).alias(output_col)
    )


def rank_with_running_total(
    df: DataFrame, order: Order, value_col: str, rank_col: str, total_col: str
) -> DataFrame:
    """Number all rows from 1 and add a running total of ``value_col`` that includes the current row."""
    partitioned = _with_partition_offsets(df, order)
    preceding_count, preceding_sum = _preceding_partition_totals(
        partitioned, F.count("*"), F.sum(value_col)
    )
    running_window = Window.partitionBy("_range").orderBy("_place")
    return partitioned.select(
        *df.columns,
        (preceding_count + F.col("_place") + 1).alias(rank_col),
        (
            preceding_sum + F.coalesce(F.sum(value_col).over(running_window), F.lit(0))
        ).alias(total_col),
    )


def number_expansion(
    df: DataFrame,
    order: Order,
    expand_fn: Callable[[DataFrame], DataFrame],
    group_col: str,
    output_col: str,
) -> DataFrame:
    """Expand each row into multiple rows and number them from 1, sorted by ``group_col`` and then ``order``.

    ``expand_fn`` must not shuffle, and must add ``group_col``, a low-cardinality int that is unique
    within each input row's expansion. Only the input rows are shuffled: each task sorts and numbers
    its own output, then applies global offsets derived from counts per partition and group.
    """
    expanded = expand_fn(
        _with_partition_offsets(df, order, task_count(df.sparkSession))
    )
    expanded = expanded.withColumnRenamed("_range", "_part")
    group_key = [group_col, "_part"]
    counts = rank_with_running_total(
        materialize(expanded.groupBy(group_key).count()),
        group_key,
        "count",
        "_rank",
        "_end",
    )
    end_in_partition = F.sum("count").over(
        Window.partitionBy("_part").orderBy(group_col)
    )
    offsets = materialize(
        counts.select(*group_key, (F.col("_end") - end_in_partition).alias("_shift"))
    )
    # A single integer sort key lets Spark use radix sort instead of comparing rows.
    sort_key = F.col(group_col).cast("bigint") * (_ROW_OFFSET_MASK + 1) + F.col(
        "_place"
    )
    sorted_df = expanded.sortWithinPartitions(sort_key).withColumn(
        "_place", _row_offset()
    )
    numbered = sorted_df.join(offsets, group_key).withColumn(
        output_col, F.expr("_shift + _place + 1")
    )
    return numbered.drop("_part", "_place", "_shift")
