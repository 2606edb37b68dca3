"""Aggregations and joins that bound the number of rows per task regardless of table size.

Spark sizes tasks by compressed bytes, so millions of narrow rows can end up in a single hash table or sort. Here the
partition count is based on the row count instead. The row count and hot keys are estimated from a sample, like range
partition boundaries. The estimates affect only partitioning: results are always computed from all rows.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.defaults import SEED
from tillhouse.operators.joins import Join, skew_join

ROWS_PER_TASK = 500_000
# Above this many shuffle partitions, a task buffers and sorts all its output, so increase partition size first.
_STREAMED_PARTITIONS = 200
_MAX_GROWTH = 10
_SAMPLE_ONE_IN = 20
_MAX_HOT_KEYS = 50


def is_large(rows: DataFrame) -> bool:
    """Return whether a table has more rows than a single task should process."""
    return rows.count() > ROWS_PER_TASK


def repartition_by_row_count(
    rows: DataFrame, row_count: int, key: Sequence[str]
) -> DataFrame:
    """Repartition about ``row_count`` rows by a key that must not be skewed. Small inputs are returned unchanged."""
    if row_count <= ROWS_PER_TASK:
        return rows
    target_partitions = ceil(row_count / ROWS_PER_TASK)
    num_partitions = max(
        min(target_partitions, _STREAMED_PARTITIONS),
        ceil(target_partitions / _MAX_GROWTH),
    )
    return rows.repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism), *key
    )


def _estimate_size_and_hot_keys(
    rows: DataFrame, key: Sequence[str]
) -> tuple[int, dict[int, int]]:
    """Estimate the total row count, and the count for each key hash that exceeds half of ``ROWS_PER_TASK``."""
    hashes = rows.select(F.hash(*key).alias("key_hash")).sample(
        1 / _SAMPLE_ONE_IN, SEED
    )
    sample_count, top_keys = hashes.agg(
        F.count("*"), F.expr(f"approx_top_k(key_hash, {_MAX_HOT_KEYS})")
    ).first()
    sizes = {key_hash: count * _SAMPLE_ONE_IN for key_hash, count in top_keys}
    return sample_count * _SAMPLE_ONE_IN, {
        key_hash: size for key_hash, size in sizes.items() if 2 * size > ROWS_PER_TASK
    }


def aggregate_high_cardinality(
    rows: DataFrame,
    by: Sequence[str],
    aggregates: Sequence[Column],
    spread: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Run ``groupBy(by).agg(aggregates)`` on data with nearly as many groups as rows.

    Rows are repartitioned by ``spread``, which defaults to ``by``. Rows with a hot key skip this and are pre-aggregated
    map-side. If ``rows`` is expensive to compute, pass a cheap DataFrame with similar keys as ``like`` for estimation.
    """
    spread = spread or by
    row_count, hot_keys = _estimate_size_and_hot_keys(
        rows if like is None else like, spread
    )
    subsets = [repartition_by_row_count(rows, row_count, spread)]
    if hot_keys and row_count > ROWS_PER_TASK:
        is_hot = F.hash(*spread).isin(*hot_keys)
        subsets = [
            repartition_by_row_count(rows.where(~is_hot), row_count, spread),
            rows.where(is_hot),
        ]
    groups, *hot_groups = (subset.groupBy(*by).agg(*aggregates) for subset in subsets)
    return groups.union(*hot_groups) if hot_groups else groups


def sized_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    like: tuple[DataFrame, DataFrame] | None = None,
    otherwise: Join = skew_join,
) -> DataFrame:
    """Inner join two large DataFrames with matching key types, falling back to ``otherwise`` if either is small.

    For hot keys, left rows are salted by their first column and right rows are replicated. If the inputs are expensive
    to compute, pass cheap DataFrames with similar sizes and keys as ``like`` for estimation.
    """
    left_proxy, right_proxy = like or (left, right)
    right_count = right_proxy.count()
    row_count, hot_keys = (
        _estimate_size_and_hot_keys(left_proxy, on)
        if 4 * right_count > ROWS_PER_TASK
        else (0, {})
    )
    if row_count <= ROWS_PER_TASK:
        return otherwise(left, right, on)
    key_hash = F.hash(*on).cast("bigint")
    salt_count = F.lit(1)
    if hot_keys:
        salt_count = F.when(
            F.hash(*on).isin(*hot_keys),
            ceil(4 * max(hot_keys.values()) / ROWS_PER_TASK),
        ).otherwise(1)
    left = left.withColumn(
        "_slot", key_hash + F.pmod(F.xxhash64(left.columns[0]), salt_count)
    )
    right = right.withColumn(
        "_slot", F.explode(F.sequence(key_hash, key_hash + salt_count - 1))
    )
    key = ["_slot", *on]
    row_count = max(row_count, right_count)
    return (
        repartition_by_row_count(left, row_count, key)
        .join(repartition_by_row_count(right, row_count, key), key)
        .drop("_slot")
    )
