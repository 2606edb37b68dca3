"""String predicates and strict casts from strings to column types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schema import IS_BLANK, Table

# The only accepted formats. Spark's built-in casts would also accept "1e3", "2024" or "2024-01-05 noon".
_TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "decimal": r"[+-]?[0-9]+(\.[0-9]+)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def is_not_blank(column: str) -> Column:
    """Return true unless the string is null, empty or only spaces. The result is never null."""
    return F.expr(f"{column} IS NOT NULL AND NOT ({IS_BLANK.format(column)})")


def row_to_string_array(table: Table) -> Column:
    """Return a row's stored columns as an array of strings, preserving nulls."""
    return F.array([F.col(column).cast("string") for column in table.given_columns])


def try_cast_strict(text: Column, data_type: str) -> Column:
    """Cast ``text`` to ``data_type``, returning null if it is malformed or out of range.

    Leading and trailing spaces are ignored and decimals are rounded to their scale. Casting to string is a no-op.
    """
    if data_type == "string":
        return text
    pattern = _TYPE_PATTERNS[data_type.partition("(")[0]]
    return F.when(text.rlike(rf"^ *{pattern} *\z"), F.trim(text).try_cast(data_type))
