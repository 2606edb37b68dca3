"""Table compaction for an incrementally updated warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.merge import union_all
from tillhouse.operators.numbering import sort_into_range_partitions
from tillhouse.schema import TABLES
from tillhouse.sources.warehouse import Warehouse

# Large tables are sorted by the foreign key most often used in lookups. Other tables are sorted by primary key.
STORAGE_ORDER = {
    "customer": ("city_id", "customer_id"),
    "product": ("sub_category_id", "product_id"),
    "order": ("customer_id", "order_id"),
    "order_product": ("order_id", "product_id"),
}


def compact_warehouse(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compact each table into one sorted set of files, and report the key range of each table.

    Compaction merges appends, patches and file copies. Sorting enables data skipping in place of an index: a
    lookup on the first sort column skips files and row groups whose range excludes the value. Streaming state
    and any other table with multiple layers is also compacted, sorted by its first column.
    """
    warehouse = Warehouse(spark, target, source)
    sort_keys = {
        name: STORAGE_ORDER.get(name, (table.key,)) for name, table in TABLES.items()
    }
    default_keys = {
        name: warehouse[name].columns[:1]
        for name in warehouse
        if len(warehouse.layers(name)) > 1
    }
    sorted_dfs = {
        name: sort_into_range_partitions(warehouse[name], by)
        for name, by in (default_keys | sort_keys).items()
    }
    compacted_dfs = warehouse.commit(replace=sorted_dfs)
    return union_all(
        compacted_dfs[name].selectExpr(
            f"'{name}' AS table_name",
            f"'{column}' AS sorted_by",
            "count(*) AS row_count",
            f"string(min({column})) AS first_value",
            f"string(max({column})) AS last_value",
        )
        for name, (column, *_) in sort_keys.items()
    )
