"""Deterministic pseudorandom values derived from a seed and a row's key.

``rand()`` depends on row order and partitioning, so a task retried after an executor is lost
could produce different values. Hashing the key avoids this. The ``tag`` identifies the value being
generated and salts the hash, so multiple values for the same row are independent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_RESOLUTION = 2**53


def random_bits(seed: int, tag: str, *key_columns: Column | str) -> Column:
    """Return 64 pseudorandom bits by hashing the seed, tag and key columns."""
    return F.xxhash64(F.lit(f"{seed}|{tag}"), *key_columns)


def random_int(
    low: int, high: int, seed: int, tag: str, *key_columns: Column | str
) -> Column:
    """Return a uniformly distributed integer from ``low`` to ``high``, inclusive."""
    return F.pmod(random_bits(seed, tag, *key_columns), F.lit(high - low + 1)) + low


def random_bool(
    probability: float, seed: int, tag: str, *key_columns: Column | str
) -> Column:
    """Return true with the given probability."""
    if not 0 <= probability <= 1:
        raise ValueError(f"probability must lie between 0 and 1, not {probability}")
    return random_int(0, _RESOLUTION - 1, seed, tag, *key_columns) < int(
        probability * _RESOLUTION
    )
