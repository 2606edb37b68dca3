"""Incrementally load feed deliveries into an existing warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.ingest.feed import (
    FEED_TEXT_MAX_LENGTHS,
    STAGING_RULES,
    rejected_records,
    staged_records,
)
from tillhouse.loading.dimensions import (
    add_feed_members,
    add_products,
    extract_feed_names,
)
from tillhouse.loading.draft import Draft
from tillhouse.operators.merge import union_all
from tillhouse.parallel import in_parallel, map_in_parallel
from tillhouse.schema import PRODUCT_ID_FORMAT, TABLES, Table
from tillhouse.sources.inputs import no_rows, read_input
from tillhouse.sources.scratch import checkpoint
from tillhouse.sources.warehouse import Warehouse

FINISHED_DELIVERIES = "finished_deliveries"
MEMBER_LOG_TABLE = "delivered_members"
_MEMBER_LOG_DDL = "table_name string, member_key string, member_name string, parent_id bigint, delivery_no int"


def _log_entries(table: Table, members_df: DataFrame) -> DataFrame:
    parent_key = table.parents[0].key if table.parents else "NULL"
    return members_df.selectExpr(
        f"'{table.name}' AS table_name",
        f"cast({table.key} AS string) AS member_key",
        f"{table.name}_name AS member_name",
        f"cast({parent_key} AS bigint) AS parent_id",
        "delivery_no",
    )


def _rows_to_append(warehouse: Warehouse, feed_df: DataFrame) -> dict[str, DataFrame]:
    """Return the rows that loading the deliveries in order adds to each table, tagged with ``delivery_no``."""
    draft = Draft(warehouse)
    names = extract_feed_names(
        staged_records(feed_df), FEED_TEXT_MAX_LENGTHS, turn="delivery_no"
    )
    in_parallel(
        warehouse.spark,
        lambda: add_feed_members(draft, names, "region"),
        lambda: add_products(draft, names),
    )
    new_members = {
        name: df.withColumnRenamed("turn", "delivery_no")
        for name, df in draft.added.items()
    }
    new_members["product"] = checkpoint(new_members["product"])
    return new_members | {
        MEMBER_LOG_TABLE: union_all(
            _log_entries(TABLES[name], df) for name, df in new_members.items()
        ),
        "rejected_deliveries": rejected_records(
            feed_df, *STAGING_RULES, PRODUCT_ID_FORMAT
        ),
    }


def load_deliveries_incrementally(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    last_delivery: int | None = None,
) -> DataFrame:
    """Load new regions, categories, sub-categories and products from all pending deliveries.

    A dimension member is attributed to the first delivery that contains it, so all deliveries are processed
    together instead of scanning the feed for each. Each is then committed separately with a progress marker,
    so an interrupted run resumes at the first pending delivery and assigns the same ids.

    Returns all dimension members added by deliveries, in this run or earlier ones.
    """
    warehouse = Warehouse(spark, target, source)
    completed = warehouse.marks.get(FINISHED_DELIVERIES, [])
    delivery_col = F.col("delivery_no")
    feed_df = read_input(spark, source, "sales_feed").where(
        ~delivery_col.isin(completed)
    )
    if last_delivery is not None:
        feed_df = feed_df.where(delivery_col <= last_delivery)
    pending = sorted(
        row.delivery_no for row in feed_df.select(delivery_col).distinct().collect()
    )

    if pending:
        new_rows = _rows_to_append(warehouse, feed_df)
        partitions = map_in_parallel(
            spark,
            lambda df: warehouse.split(df, delivery_col, pending),
            new_rows.values(),
        )
        for delivery_no in pending:
            completed = [*completed, delivery_no]
            appends = {
                name: by_delivery[delivery_no]
                for name, by_delivery in zip(new_rows, partitions)
            }
            warehouse.commit(append=appends, marks={FINISHED_DELIVERIES: completed})
    return (
        warehouse[MEMBER_LOG_TABLE]
        if MEMBER_LOG_TABLE in warehouse
        else no_rows(spark, _MEMBER_LOG_DDL)
    )
