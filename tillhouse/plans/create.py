"""Create a self-contained warehouse from file copies of its tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_or_zero
from tillhouse.operators.merge import union_all
from tillhouse.schema import TABLES, Field, Table
from tillhouse.sources.inputs import literal_rows
from tillhouse.sources.warehouse import Tables, Warehouse, read_tables


def _encode_field_sql(field: Field) -> str:
    """Return SQL that losslessly encodes a field as a (bigint, string) pair, with the unused element null."""
    if field.type == "string":
        return f"cast(NULL AS bigint), {field.name}"
    numeric_template = {"bigint": "{}", "date": "unix_date({})"}.get(
        field.type, "{} * 10000"
    )
    return (
        f"cast({numeric_template.format(field.name)} AS bigint), cast(NULL AS string)"
    )


def _unpivot_columns(
    table: Table, df: DataFrame, column_ids: dict[tuple[str, str], int]
) -> DataFrame:
    stack_args = [
        f"{column_ids[table.name, f.name]}L, {_encode_field_sql(f)}"
        for f in table.fields
    ]
    return df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_no, number, text)"
    )


def profile_columns(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count the rows, nulls and distinct values of every column in the schema, in one scan per table."""
    columns = [
        (name, column, position)
        for name, table in TABLES.items()
        for position, column in enumerate(table.columns, start=1)
    ]
    column_ids = {
        (name, column): column_id for column_id, (name, column, _) in enumerate(columns)
    }
    unpivoted_df = union_all(
        _unpivot_columns(table, tables[name], column_ids)
        for name, table in TABLES.items()
    )
    is_null = F.expr("number IS NULL AND text IS NULL")
    counts_df = (
        unpivoted_df.groupBy("column_no", "number", "text")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            sum_or_zero(F.when(is_null, F.col("count"))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
        )
    )
    columns_df = literal_rows(
        spark,
        [(column_id, *column) for column_id, column in enumerate(columns)],
        "column_no bigint, table_name string, column_name string, column_position int",
    )
    return columns_df.join(counts_df, "column_no", "left").drop("column_no").fillna(0)


def create_warehouse(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the twelve typed tables, including the derived margin, and return their column profile.

    Invalid rows are not filtered out. Rerunning overwrites the tables.
    """
    source_tables = read_tables(spark, source)
    warehouse = Warehouse(spark, target).start_over()
    warehouse.commit(replace={name: source_tables[name] for name in TABLES})
    return profile_columns(spark, warehouse)
