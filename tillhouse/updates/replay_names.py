"""Conflict detection for requests that update unique names, such as region and city names.

Each rename releases one name and claims another, so renames can form a dependency chain as long as the log. Rows and
requests linked by a name or an address form a connected component. Components are independent and are processed in
parallel. Order matters within a component, so its requests are replayed sequentially against the rows they reference.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import semi_join, skew_join
from tillhouse.operators.merge import union_all
from tillhouse.schema import LINES, Table
from tillhouse.sources.inputs import no_rows
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Tables
from tillhouse.updates.addressing import ADDRESS_COLUMNS, ColumnsInUse

_NAME_CONFLICT_DDL = "step bigint, name_is_taken boolean"


def _row_nodes(table: Table, df: DataFrame, in_use: ColumnsInUse) -> DataFrame:
    """Return an edge from each distinct row (``node``) to its name and to each of its addresses (``linked``)."""
    columns = dict.fromkeys(
        [
            table.unique[0],
            *(column for key_table, column in in_use.keys if key_table == table),
        ]
    )
    nodes_sql = ", ".join(
        f"xxhash64('{table.name}', '{column}', string({column}))" for column in columns
    )
    row_json_sql = f"to_json(struct({', '.join(f'string({column}) AS {column}' for column in table.columns)}))"
    return (
        df.groupBy(table.columns)
        .count()
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"{row_json_sql} AS cells",
            "count AS copies",
            f"xxhash64({row_json_sql}) AS node",
            f"explode(array({nodes_sql})) AS linked",
        )
    )


def _replay_components(
    events: DataFrame, unique_columns: dict[str, tuple[str, ...]]
) -> DataFrame:
    """Load each component's rows, then replay its requests in order.

    A task keeps only the rows of its current component in memory.
    """

    def get_unique_key(row: dict) -> tuple:
        return row["table"], *(
            row.get(column) for column in unique_columns[row["table"]]
        )

    def apply_or_reject(request: dict, row_index: dict, key_counts: Counter) -> bool:
        """Apply the request in place unless it would duplicate a unique key. Return True if it is rejected."""
        table = request["table_name"]
        column = request["column_to_update"]
        value = request["value"]
        rows = list(
            row_index.get(
                (table, request["primary_key_column"], request["key"]), {}
            ).values()
        )
        new_keys = [get_unique_key(row | {column: value}) for row in rows]
        deltas = Counter()
        for row, key in zip(rows, new_keys):
            deltas[get_unique_key(row)] -= row["copies"]
            deltas[key] += row["copies"]
        if column in unique_columns[table] and any(
            None not in key and key_counts[key] + deltas[key] > 1 for key in new_keys
        ):
            return True
        key_counts.update(deltas)
        for row in rows:
            row_index[table, column, value][id(row)] = row_index[
                table, column, row.get(column)
            ].pop(id(row), row)
            row[column] = value
        return False

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        component = None
        row_index = {}
        key_counts = Counter()
        for batch in batches:
            conflict_flags = []
            for event in batch.to_pylist():
                if event["component"] != component:
                    component = event["component"]
                    row_index = defaultdict(dict)
                    key_counts = Counter()
                if event["step"] is None:
                    row_values = json.loads(event["cells"])
                    row = row_values | {
                        "table": event["table_name"],
                        "copies": event["copies"],
                    }
                    key_counts[get_unique_key(row)] += row["copies"]
                    for column, value in row_values.items():
                        row_index[row["table"], column, value][id(row)] = row
                conflict_flags.append(
                    event["step"] and apply_or_reject(event, row_index, key_counts)
                )
            yield pa.record_batch(
                [batch["step"], pa.array(conflict_flags, pa.bool_())],
                ["step", "name_is_taken"],
            )

    sorted_events = events.repartition("component").sortWithinPartitions(
        "component", F.asc_nulls_first("step")
    )
    return sorted_events.mapInArrow(replay_partition, _NAME_CONFLICT_DDL).dropna()


def check_name_conflicts(
    tables: Tables, requests: DataFrame, in_use: ColumnsInUse
) -> DataFrame:
    """Return a ``name_is_taken`` conflict flag for each ``step`` on a table whose unique names are updated."""
    target_tables = list(
        dict.fromkeys(
            t for t, column in in_use.targets if column in t.unique and t != LINES
        )
    )
    if not target_tables:
        return no_rows(requests.sparkSession, _NAME_CONFLICT_DDL)
    unique_columns = {table.name: table.unique for table in target_tables}
    requests = materialize(
        requests.where(F.col("table_name").isin(*unique_columns)).select(
            *("step", *ADDRESS_COLUMNS, "column_to_update", "value"),
            F.xxhash64(*ADDRESS_COLUMNS).alias("node"),
            F.xxhash64("table_name", "column_to_update", "value").alias("linked"),
        )
    )
    renames = requests.where(
        F.col("column_to_update").isin([key[0] for key in unique_columns.values()])
    )
    referenced_nodes = renames.select("linked").union(requests.select("node"))
    rows = union_all(
        _row_nodes(table, tables[table.name], in_use) for table in target_tables
    )
    edges = materialize(
        semi_join(
            rows.unionByName(requests, allowMissingColumns=True),
            referenced_nodes,
            ["linked"],
        )
    )
    rows = edges.where("step IS NULL").drop("linked").distinct()
    events = rows.unionByName(requests.drop("linked"), allowMissingColumns=True)
    events = skew_join(
        events, connected_components(edges, "node", "linked"), ["node"], "left"
    )
    return materialize(
        _replay_components(
            events.withColumn("component", F.coalesce("component", "node")),
            unique_columns,
        )
    )
