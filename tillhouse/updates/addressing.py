"""Look up the rows matched by update requests across all tables.

An *address* is a (table, key column, key value) lookup. Rows from different tables share a common schema,
with ``cells`` mapping column names to string values, so downstream joins can process all tables together.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.operators.merge import union_all
from tillhouse.schema import TABLES, Table
from tillhouse.sources.inputs import no_rows
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Tables

ADDRESS_COLUMNS = ["table_name", "primary_key_column", "key"]
REQUEST_TYPE_COLUMNS = ["table_name", "primary_key_column", "column_to_update"]
IS_RUNNABLE = "name_error IS NULL AND argument_fault IS NULL"


@dataclass(frozen=True)
class ColumnsInUse:
    """Distinct request types in a log, as (table, key column, target column). The schema bounds their number."""

    shapes: list[tuple[Table, str, str]]

    @classmethod
    def of(cls, runnable_requests: DataFrame) -> "ColumnsInUse":
        request_types = sorted(
            runnable_requests.select(REQUEST_TYPE_COLUMNS).distinct().collect()
        )
        return cls(
            [
                (TABLES[name], key_column, column)
                for name, key_column, column in request_types
            ]
        )

    @property
    def keys(self) -> list[tuple[Table, str]]:
        return list(
            dict.fromkeys((table, key_column) for table, key_column, _ in self.shapes)
        )

    @property
    def targets(self) -> list[tuple[Table, str]]:
        return list(dict.fromkeys((table, column) for table, _, column in self.shapes))

    @property
    def parents(self) -> list[Table]:
        """Parent tables referenced by the target columns that are foreign keys."""
        referenced = (
            p
            for table, column in self.targets
            for p in table.parents
            if p.key == column
        )
        return list(dict.fromkeys(referenced))


def _lookup_rows(
    table: Table, df: DataFrame, key_column: str, addresses: DataFrame
) -> DataFrame:
    """Semi-join on the key column's native type, then cast only the matching rows to strings."""
    keys = addresses.where(
        f"table_name = '{table.name}' AND primary_key_column = '{key_column}'"
    )
    keys = keys.selectExpr(
        f"try_cast(key AS {table.types[key_column]}) AS {key_column}"
    )
    map_entries = ", ".join(f"'{column}', string({column})" for column in table.columns)
    return df.join(keys, key_column, "left_semi").selectExpr(
        f"'{table.name}' AS table_name",
        f"'{key_column}' AS primary_key_column",
        f"string({key_column}) AS key",
        f"map({map_entries}) AS cells",
    )


def addressed_rows(
    tables: Tables, runnable_requests: DataFrame, in_use: ColumnsInUse
) -> DataFrame:
    """Return the existing rows that match each distinct address in the requests."""
    addresses = materialize(runnable_requests.select(ADDRESS_COLUMNS).distinct())
    ddl = "table_name string, primary_key_column string, key string, cells map<string,string>"
    matches = [
        _lookup_rows(table, tables[table.name], column, addresses)
        for table, column in in_use.keys
    ]
    return union_all([no_rows(runnable_requests.sparkSession, ddl), *matches])
