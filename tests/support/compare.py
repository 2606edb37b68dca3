"""Helpers for comparing results with each other and with DuckDB, ignoring row order."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.crosscheck import with_shared_ctes
from tillhouse.sources.inputs import SCHEMAS


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return tuple(value) if isinstance(value, list) else value


def row_multiset(rows: DataFrame | Iterable) -> Counter:
    """Count occurrences of each Row, dict or tuple for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(map(_normalize_value, row.values() if isinstance(row, dict) else row))
        for row in rows
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which is the final plan if the DataFrame has been collected."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def connect(source: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for dataset in SCHEMAS:
        path = Path(source) / f"{dataset}.parquet"
        connection.execute(
            f"CREATE VIEW {dataset} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def sql(source: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement that may reference the shared CTEs, such as ``view_rows``."""
    return connect(source).execute(with_shared_ctes(statement)).fetchall()
