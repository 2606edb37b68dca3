"""Identity columns, sequences and column defaults, applied to a whole batch at once."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import business_key, key_number
from tillhouse.operators.numbering import Order, number_rows
from tillhouse.parallel import in_parallel
from tillhouse.schema import Table


def max_key_number(table: Table, existing: DataFrame) -> int:
    """Return the highest number among the existing primary keys, or 0. Non-standard keys are ignored."""
    sequence_number = (
        key_number(table.key_prefix, table.key)
        if table.key_prefix
        else F.col(table.key)
    )
    return existing.select(F.max(sequence_number)).collect()[0][0] or 0


def assign_keys(
    table: Table, batch: DataFrame, existing: DataFrame | int, order: Order
) -> DataFrame:
    """Assign consecutive primary keys to new rows in ``order``, continuing from the highest existing key.

    ``existing`` is either the existing rows or their highest key number, if known without a scan.
    """
    numbered, max_number = in_parallel(
        batch.sparkSession,
        lambda: number_rows(batch, order, "_number"),
        lambda: (
            existing if isinstance(existing, int) else max_key_number(table, existing)
        ),
    )
    sequence_number = F.col("_number") + max_number
    key = (
        business_key(table.key_prefix, sequence_number)
        if table.key_prefix
        else sequence_number
    )
    return numbered.select(key.alias(table.key), *batch.columns)


def apply_defaults(table: Table, batch: DataFrame, as_of: date) -> DataFrame:
    """Add the non-key, non-derived columns missing from a batch. Required dates default to ``as_of``.

    All other columns default to null. Explicit nulls in the batch are preserved.
    """
    missing_fields = [
        f for f in table.fields[1:] if f.name not in batch.columns and not f.derived
    ]
    return batch.withColumns(
        {
            f.name: F.lit(as_of if f.type == "date" and f.required else None).cast(
                f.type
            )
            for f in missing_fields
        }
    )
