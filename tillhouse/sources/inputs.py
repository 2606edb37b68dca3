"""Readers for the datasets in a source folder, using explicit schemas.

A source folder holds one Parquet file or directory per dataset, named ``<dataset>.parquet``: the
inputs below, and file copies of the warehouse tables. Each copy is named ``wh_<table>``, except
that the five id/name lookup tables share ``wh_lookup``.

It may also hold a later snapshot of all tables. Orders and lines are then in ``later_<table>``, customers
and products share ``later_master``, and the eight small tables share ``later_hierarchy``.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.measures import with_profit_margin
from tillhouse.schema import LINES, LOOKUP_TABLES, MONEY_TYPE, TABLES, Field
from tillhouse.sources import files

FEED_FIELDS = (
    Field("region", "string", 50),
    Field("product_id", "string", 50),
    Field("category", "string", 50),
    Field("sub_category", "string", 50),
    Field("product_name", "string", 255),
    Field("sales", MONEY_TYPE),
    Field("quantity", "int"),
    Field("profit", MONEY_TYPE),
)
FEED_COLUMNS = [field.name for field in FEED_FIELDS]


def _ddl(fields: tuple[Field, ...]) -> str:
    return ", ".join(
        dict.fromkeys(
            f"{field.name} {field.type}" for field in fields if not field.derived
        )
    )


def _tables_ddl(*table_names: str) -> str:
    return _ddl(tuple(field for name in table_names for field in TABLES[name].fields))


_MEMBERS_DDL = "table_name string, member_id bigint, member_name string"

SCHEMAS = {
    "sales_feed": f"{_ddl(FEED_FIELDS)}, delivery_no int, exported_at timestamp_ntz",
    "feed_csv": "file_name string, line_no bigint, line_text string",
    "update_request": (
        "request_id bigint, requested_at timestamp_ntz, table_name string, "
        "primary_key_column string, primary_key_value string, "
        "column_to_update string, new_value string"
    ),
    "line_intake": (
        "intake_id bigint, batch_id bigint, changed_at timestamp_ntz, "
        f"order_id string, product_id string, quantity bigint, sales {MONEY_TYPE}, profit {MONEY_TYPE}"
    ),
    "wh_lookup": _MEMBERS_DDL,
    **{f"wh_{name}": _tables_ddl(name) for name in TABLES if name not in LOOKUP_TABLES},
    "later_hierarchy": f"{_MEMBERS_DDL}, {_tables_ddl('sub_category', 'state', 'city')}",
    "later_master": f"table_name string, {_tables_ddl('customer', 'product')}",
    "later_order": _tables_ddl("order"),
    "later_order_product": _tables_ddl(LINES.name),
}


def read_input(spark: SparkSession, source: str, dataset: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[dataset]).parquet(f"{source}/{dataset}.parquet")


def stream_input(
    spark: SparkSession, source: str, dataset: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a dataset as a file stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[dataset])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a direct path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{source}/{{{dataset}.parquet}}")


def _extract_table(dataset_df: DataFrame, name: str) -> DataFrame:
    """Select one table's rows and declared columns from a dataset that may contain several tables."""
    table_df = (
        dataset_df.where(f"table_name = '{name}'")
        if "table_name" in dataset_df.columns
        else dataset_df
    )
    if name in LOOKUP_TABLES:
        return table_df.selectExpr(
            f"member_id AS {name}_id", f"member_name AS {name}_name"
        )
    return (
        with_profit_margin(table_df)
        if name == LINES.name
        else table_df.select(TABLES[name].columns)
    )


def has_table_copies(spark: SparkSession, source: str, prefix: str = "wh") -> bool:
    """Return whether ``source`` has any table copy with ``prefix`` (``wh`` or ``later``).

    Raises ``FileNotFoundError`` if the folder does not exist.
    """
    if not files.count_glob_matches(spark, source):
        raise FileNotFoundError(source)
    return files.count_glob_matches(spark, f"{source}/{prefix}_*.parquet") > 0


def read_table_copy(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a warehouse table from its file copy, with the declared columns."""
    return _extract_table(
        read_input(
            spark, source, "wh_lookup" if name in LOOKUP_TABLES else f"wh_{name}"
        ),
        name,
    )


def read_later_state(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Read all twelve tables from the later snapshot."""
    suffix_by_table = {
        "customer": "master",
        "product": "master",
        "order": "order",
        LINES.name: LINES.name,
    }
    datasets = {
        suffix: read_input(spark, source, f"later_{suffix}")
        for suffix in {"hierarchy", *suffix_by_table.values()}
    }
    return {
        name: _extract_table(datasets[suffix_by_table.get(name, "hierarchy")], name)
        for name in TABLES
    }


def literal_rows(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame of literal rows, embedded in the plan to avoid starting a Python worker."""
    if not rows:
        return no_rows(spark, ddl)
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=schema.names), schema
    )


def no_rows(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(cast(array() AS array<struct<{ddl}>>)) LIMIT 0")
