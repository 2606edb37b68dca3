"""Read text files with per-file line numbers."""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.sources.files import qualify_path
from tillhouse.sources.scratch import checkpoint

_SCHEME_AND_HOST = r"^[^/]*(//[^/]*)?"


def _relative_path(spark: SparkSession, folder: str) -> Column:
    """Return each file's path relative to ``folder``, or starting at its first glob segment if it has one."""
    path = re.sub(_SCHEME_AND_HOST, "", qualify_path(spark, folder))
    depth = re.split(r"/[^/]*[*?{[]", path)[0].rstrip("/").count("/")
    encoded_path = F.regexp_replace(
        "_metadata.file_path", f"{_SCHEME_AND_HOST}/([^/]*/){{0,{depth}}}", ""
    )
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the files in ``folder`` as ``file_name``, 1-based ``line_no`` and ``line_text``.

    File names are relative to the folder, and LF is the only line separator. Large files are read in
    parallel blocks; lines are numbered within each block, then offset by the preceding blocks' line counts.
    """
    block_keys = ["file_name", "block_start"]
    lines_df = checkpoint(
        spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
            _relative_path(spark, folder).alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line_text"),
        )
    )
    block_stats_df = lines_df.groupBy(block_keys).agg(
        F.min("place").alias("first_place"), F.count("*").alias("lines")
    )
    prior_line_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    ) - F.col("lines")
    offsets_df = block_stats_df.select(
        *block_keys, (prior_line_count - F.col("first_place")).alias("shift")
    )
    return lines_df.join(offsets_df, block_keys).selectExpr(
        "file_name", "place + shift + 1 AS line_no", "line_text"
    )
