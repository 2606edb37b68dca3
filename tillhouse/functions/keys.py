"""Format, parse and sort business keys such as ``CUST-000001`` and ``ORD-000001``."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_DIGITS = 6


def business_key(prefix: str, number: Column, digits: int = KEY_DIGITS) -> Column:
    """Append the zero-padded ``number`` to ``prefix``. It is never truncated, so keys cannot collide."""
    number_str = number.cast("string")
    return F.concat(
        F.lit(prefix),
        F.lpad(number_str, F.greatest(F.length(number_str), F.lit(digits)), "0"),
    )


def key_number(prefix: str, column: str) -> Column:
    """Extract the numeric suffix of a well-formed business key; return null for any other string."""
    pattern = rf"^{re.escape(prefix)}([0-9]{{1,18}})\z"
    return F.regexp_extract(column, pattern, 1).try_cast("bigint")


def id_sort_keys(column: str) -> list[Column]:
    """Return sort keys that order ``ORD-999999`` before ``ORD-1000000``, with nulls last."""
    return [F.length(column).asc_nulls_last(), F.asc_nulls_last(column)]
