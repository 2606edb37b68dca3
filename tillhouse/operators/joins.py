"""Joins where both tables may be large and the join keys may be skewed.

None of these joins uses a broadcast hint. Spark broadcasts a side if its measured size is small
enough, and otherwise shuffles both.
"""

from collections.abc import Callable, Sequence
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.parallel import task_count
from tillhouse.sources.scratch import materialize

Join = Callable[..., DataFrame]

# A key is salted if it accounts for more than 1/N of the rows, so fewer than N keys are salted.
SALT_SAMPLE_ONE_IN = 50
SALTS_PER_TASK = 4


def _key_hash(left: DataFrame, right: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key, casting mismatched types to a common type so that equal keys get equal hashes."""
    if all(
        left.schema[column].dataType == right.schema[column].dataType for column in on
    ):
        return F.hash(*on)
    return F.hash(
        *(
            F.col(name).cast(dtype)
            for name, dtype in left.select(*on).union(right.select(*on)).dtypes
        )
    )


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that stays eligible for adaptive query execution (AQE) skew handling.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later step
    reuses the join's partitioning. Grouping by the join key just before or after the join therefore
    disables the optimization. Adding a hash of the key to the join condition gives the join its own
    partitioning without changing the result.
    """
    key_hash = _key_hash(left, right, on)
    left = left.withColumn("_key_hash", key_hash)
    right = right.withColumn("_key_hash", key_hash)
    return left.join(right, [*on, "_key_hash"], how).drop("_key_hash")


def _salt_counts(df: DataFrame, key_hash: Column) -> Column:
    """Return each key's salt count: proportional to its share of ``df`` if a top-k sketch finds it hot, else 1."""
    total_salts = SALTS_PER_TASK * task_count(df.sparkSession)
    aggregates = [F.count("*"), F.expr(f"approx_top_k(key_hash, {SALT_SAMPLE_ONE_IN})")]
    total_rows, top_keys = (
        df.select(key_hash.alias("key_hash")).agg(*aggregates).first()
    )
    hot_key_salts = [
        F.when(key_hash == key, ceil(total_salts * count / total_rows))
        for key, count in top_keys
        if count * SALT_SAMPLE_ONE_IN > total_rows
    ]
    return F.coalesce(*hot_key_salts, F.lit(1))


def _join_with_salts(
    salts: Column, left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    left = left.withColumn(
        "_salt", F.pmod(F.xxhash64(F.spark_partition_id(), "*"), salts)
    )
    right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
    return skew_join(left, right, [*on, "_salt"], how).drop("_salt")


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a ``skew_join`` that salts the hottest keys of ``left``, at the cost of an extra scan of its keys.

    AQE detects skew by compressed partition size, so it can miss a hot key whose rows are nearly
    identical. A top-k sketch finds such keys instead. Their left rows are salted by content and partition
    ID, which is deterministic across task retries. Their right rows, which should be few, are replicated.
    """
    return _join_with_salts(
        _salt_counts(left, _key_hash(left, right, on)), left, right, on, how
    )


def make_salted_join(df: DataFrame, key: Sequence[str]) -> Join:
    """Build a reusable ``salted_join`` for a chain of joins from ``df``, scanning for hot keys only once.

    Each join must include ``key`` in its join columns, and may include others.
    """
    key_hash = F.hash(
        *(F.col(name).cast(dtype) for name, dtype in df.select(*key).dtypes)
    )
    return partial(_join_with_salts, _salt_counts(df, key_hash))


def _select_join_keys(other: DataFrame, on: Sequence[str], keyed: bool) -> DataFrame:
    return other.select(*on) if keyed else other.select(*on).distinct()


def semi_join(
    df: DataFrame, other: DataFrame, on: Sequence[str], keyed: bool = False
) -> DataFrame:
    """Return the rows whose key exists in ``other``. Multiple matches do not duplicate a row.

    The keys of ``other`` are deduplicated in a separate shuffle to remove skew. Set ``keyed`` to skip
    this when they are nearly unique, as in a parent table; the result is the same.
    """
    return skew_join(df, _select_join_keys(other, on, keyed), on, "left_semi").select(
        df.columns
    )


def anti_join(
    df: DataFrame, other: DataFrame, on: Sequence[str], keyed: bool = False
) -> DataFrame:
    """Return the rows that ``semi_join`` excludes. A key containing a null never matches."""
    return skew_join(df, _select_join_keys(other, on, keyed), on, "left_anti").select(
        df.columns
    )


def filter_to_batch_range(table: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Filter ``table`` to the batch's min/max range of ``column``, enabling data skipping on sorted files."""
    min_value, max_value = batch.agg(F.min(column), F.max(column)).first()
    return table.where(F.col(column).between(min_value, max_value))


def shared_keys(table: DataFrame, batch: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the distinct keys present in both a large table and a batch.

    If the batch is small enough to broadcast, Spark uses it to filter the table scan. Otherwise the
    keys are deduplicated first, so the join has no skew.
    """
    return (
        table.select(*on)
        .distinct()
        .join(batch.select(*on).distinct(), list(on), "left_semi")
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated values of ``column``, materialized so that the join planner knows their size."""
    return materialize(df.groupBy(column).count().where("count > 1").select(column))


def flag_matches(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    flag_col: str,
    distinct: bool = False,
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in ``other``.

    Set ``distinct`` to skip a shuffle if the keys of ``other`` are guaranteed to be unique.
    """
    keys = _select_join_keys(other, on, distinct).withColumn(flag_col, F.lit(True))
    joined = skew_join(df, keys, on, "left")
    return joined.select(*df.columns, F.isnotnull(flag_col).alias(flag_col))
