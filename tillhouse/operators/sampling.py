"""Deterministic sampling that depends on the seed and the data, but not on row order or partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.draws import random_bool, random_bits
from tillhouse.operators.numbering import number_rows


def sample_bernoulli(
    df: DataFrame, key: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Sample each key independently with probability ``fraction``, without a shuffle."""
    return df.where(random_bool(fraction, seed, "sample", *key))


def _lowest_draws(df: DataFrame, column: str, k: int, seed: int) -> DataFrame:
    """Return the ``k`` distinct values with the lowest random draws. A per-task top-k avoids a global sort."""
    values = (
        df.select(column)
        .distinct()
        .withColumn("draw", random_bits(seed, "pick", column))
    )
    return values.orderBy("draw", column).limit(k)


def sample_distinct(df: DataFrame, column: str, k: int, seed: int) -> DataFrame:
    """Sample ``k`` of the column's distinct values uniformly, numbering them in ``pick_no``."""
    return number_rows(
        _lowest_draws(df, column, k, seed), ["draw", column], "pick_no"
    ).drop("draw")


def collect_distinct_sample(df: DataFrame, column: str, k: int, seed: int) -> list:
    """Collect the same values as ``sample_distinct``. ``k`` should be small enough to inline them in a query plan."""
    return [row[column] for row in _lowest_draws(df, column, k, seed).collect()]
