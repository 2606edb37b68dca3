"""Explode each row into a given number of rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.parallel import task_count

BLOCK_ROWS = 10_000


def explode_count(rows: DataFrame, count_sql: str, name: str) -> DataFrame:
    """Repeat each row as many times as the SQL expression ``count_sql`` specifies, indexing the copies from 0.

    A plain ``explode(sequence())`` builds the entire array in a single task, however large. Here the
    first block is generated without a shuffle, and any remaining blocks are distributed across the cluster.
    """
    with_counts = rows.withColumn("_count", F.expr(count_sql)).where("_count > 0")
    remaining_blocks = (
        with_counts.where(F.col("_count") > BLOCK_ROWS)
        .withColumn(
            "_start",
            F.expr(f"explode(sequence({BLOCK_ROWS}L, _count - 1, {BLOCK_ROWS}L))"),
        )
        .repartition(task_count(rows.sparkSession), "_start")
    )
    blocks = with_counts.withColumn("_start", F.lit(0).cast("bigint")).unionByName(
        remaining_blocks
    )
    copy_index = F.expr(
        f"explode(sequence(_start, least(_start + {BLOCK_ROWS}, _count) - 1))"
    )
    return blocks.select(*rows.columns, copy_index.alias(name))
