"""Insert-if-absent, update-from and union operations on DataFrames."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import shared_keys, skew_join


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def _one_per_key(
    df: DataFrame, key: Sequence[str], aggregate_fn, order: Sequence[Column | str]
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in key]
    deduplicated = df.groupBy(*key).agg(
        aggregate_fn(F.struct(*value_cols), F.struct(*order)).alias("_row")
    )
    return deduplicated.select(*key, "_row.*")


def smallest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``. Each task shuffles only one row per key."""
    return _one_per_key(df, key, F.min_by, order)


def largest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by ``order``. Each task shuffles only one row per key."""
    return _one_per_key(df, key, F.max_by, order)


def find_new_rows(batch: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``batch``, which has one row per key, whose keys are not in the much larger ``target``.

    An anti join cannot broadcast its left side. Looking up the batch's keys first lets a small
    batch be checked with a single scan of the target's key columns, without shuffling them.
    """
    return batch.join(shared_keys(target, batch, key), list(key), "left_anti").select(
        batch.columns
    )


def update_from(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    flag_col: str,
) -> DataFrame:
    """Update ``columns`` in the target rows that match ``source``, which must have one row per key.

    No rows are inserted, and source nulls overwrite target values. ``flag_col`` marks the
    matched rows. Any additional source columns are passed through.
    """
    source_aliases = {column: f"_new_{column}" for column in columns}
    source = source.withColumnsRenamed(source_aliases).withColumn(flag_col, F.lit(True))
    is_matched = F.isnotnull(flag_col)
    updates = {
        old: F.when(is_matched, F.col(new)).otherwise(F.col(old))
        for old, new in source_aliases.items()
    }
    joined = skew_join(target, source, key, "left")
    return joined.withColumns(updates | {flag_col: is_matched}).drop(
        *source_aliases.values()
    )
