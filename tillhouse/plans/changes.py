"""Row-level diffs between two warehouse snapshots."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import row_to_string_array
from tillhouse.operators.merge import union_all
from tillhouse.operators.sizing import aggregate_high_cardinality
from tillhouse.parallel import map_in_parallel
from tillhouse.schema import LINES, TABLES, Table
from tillhouse.sources.inputs import has_table_copies, read_later_state
from tillhouse.sources.warehouse import Tables, read_tables


def diff_rows(table: Table, earlier: Tables, later: Tables) -> DataFrame:
    """Return each distinct row whose count differs between snapshots, with the signed difference as ``gain``.

    Uses a single aggregation instead of a join, so nulls compare equal and heavily duplicated rows cause no skew.
    """
    signed_rows = union_all(
        snapshot[table.name].withColumn("gain", F.lit(sign))
        for snapshot, sign in ((earlier, -1), (later, 1))
    )
    # Rows with adjacent IDs are similar, so they compress better when shuffled to the same partition.
    key_bucket = F.shiftright(table.key, 6) if table.has_identity else F.col(table.key)
    signed_rows = signed_rows.select(
        *table.given_columns, "gain", key_bucket.alias("_run")
    )
    count_diffs = aggregate_high_cardinality(
        signed_rows,
        ["_run", *table.given_columns],
        [F.sum("gain").alias("gain")],
        spread=["_run"],
    )
    return count_diffs.where("gain <> 0").drop("_run")


def compare_states(earlier: Tables, later: Tables) -> DataFrame:
    """Return each table's added (``gained``) and removed (``lost``) rows as string arrays, with counts in ``copies``."""
    spark = later[LINES.name].sparkSession
    diffs = map_in_parallel(
        spark, lambda table: diff_rows(table, earlier, later), TABLES.values()
    )
    return union_all(
        diff_df.select(
            F.lit(name).alias("table_name"),
            F.col(table.key).cast("string").alias("row_key"),
            row_to_string_array(table).alias("row_values"),
            F.expr("if(gain > 0, 'gained', 'lost') AS change"),
            F.abs("gain").alias("copies"),
        )
        for (name, table), diff_df in zip(TABLES.items(), diffs)
    )


def warehouse_changes(
    spark: SparkSession, source: str, later: str | None = None, since: int | None = None
) -> DataFrame:
    """List the rows added to or removed from each table between two snapshots. An update appears as one of each.

    Compares ``source`` with the directory ``later``, if given. Otherwise, if ``since`` is omitted and ``source`` has
    later table copies, compares the originals with those. Otherwise compares version ``since`` (by default the
    previous version) with the latest, without reading tables that no commit in between has modified.
    """
    tables = read_tables(spark, source)
    if later:
        return compare_states(tables, read_tables(spark, later))
    if since is None and has_table_copies(spark, source, "later"):
        return compare_states(tables, read_later_state(spark, source))
    earlier = tables.at_version(max(tables.version - 1, 0) if since is None else since)
    unchanged_tables = {
        name: tables[name].limit(0)
        for name in TABLES
        if earlier.layers(name) == tables.layers(name)
    }
    return compare_states(
        ChainMap(unchanged_tables, earlier), ChainMap(unchanged_tables, tables)
    )
