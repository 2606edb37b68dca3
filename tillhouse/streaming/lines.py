"""Streaming upserts, aggregations and orphan detection for order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import order_month
from tillhouse.functions.measures import EXACT_MONEY, round_money
from tillhouse.operators.joins import (
    semi_join,
    anti_join,
    salted_join,
    shared_keys,
    filter_to_batch_range,
)
from tillhouse.operators.key_sets import KeySet
from tillhouse.operators.keys import max_key_number
from tillhouse.operators.merge import largest_per_key
from tillhouse.reports.view import view_for_lines
from tillhouse.schema import LINE_PAIR, LINES
from tillhouse.sources.inputs import stream_input
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import TOMBSTONE_COLUMN, Warehouse
from tillhouse.streaming.runner import run_stream
from tillhouse.updates.lines import CHANGE_ORDER, line_changes, validate_intake

APPLIED_INTAKE = "applied_intake"
QUARANTINED_INTAKE = "quarantined_intake"
DASHBOARD_TABLE = "sales_dashboard"
ARRIVED_ORDERS = "arrived_orders"
WAITING_LINES = "waiting_lines"
# Commit metadata key for a warehouse version and the maximum line id at that version.
LAST_LINE_ID = "last_line_id"

_PENDING_LINE_COLUMNS = ["order_product_id", "order_id", "product_id", "sales"]


def _merge_intake(warehouse: Warehouse, intake: DataFrame) -> None:
    """Upsert the rows that are newer than every change already applied to their order/product key."""
    valid_df, rejected_df = validate_intake(warehouse, intake)
    candidates_df = valid_df.drop("batch_id")
    if APPLIED_INTAKE in warehouse:
        applied_df = semi_join(
            filter_to_batch_range(warehouse[APPLIED_INTAKE], valid_df, "order_id"),
            valid_df,
            LINE_PAIR,
        )
        candidates_df = candidates_df.unionByName(applied_df, allowMissingColumns=True)
    # Applied rows are stored without measures, so the filter drops keys whose latest change is already applied.
    latest_df = materialize(
        largest_per_key(candidates_df, LINE_PAIR, CHANGE_ORDER).where(
            "sales IS NOT NULL"
        )
    )
    cached_version, max_id = warehouse.marks.get(LAST_LINE_ID, (None, None))
    if cached_version != warehouse.version:
        max_id = max_key_number(LINES, warehouse[LINES.name])
    _, upserts_df = line_changes(
        latest_df,
        filter_to_batch_range(warehouse[LINES.name], latest_df, "order_id"),
        max_id,
    )
    written = warehouse.stage(
        patch={LINES.name: upserts_df},
        append={
            APPLIED_INTAKE: latest_df.select(*LINE_PAIR, *CHANGE_ORDER),
            QUARANTINED_INTAKE: rejected_df,
        },
    )
    warehouse.marks[LAST_LINE_ID] = warehouse.version + 1, max(
        max_id, max_key_number(LINES, written[LINES.name])
    )


def stream_upsert_lines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert new and corrected lines into the fact table, handling late and duplicate records.

    A micro-batch writes only changed lines, never the whole table. Returns every line with the
    ``intake_id`` last applied to it.
    """
    intake = stream_input(spark, source, "line_intake", files_per_batch)
    warehouse = run_stream(
        "upsert_lines", intake, Warehouse(spark, target, source), _merge_intake, every
    )
    last_applied_df = largest_per_key(
        warehouse[APPLIED_INTAKE], LINE_PAIR, CHANGE_ORDER
    )
    lines = KeySet(warehouse[APPLIED_INTAKE], LINE_PAIR).left_join(
        warehouse[LINES.name], last_applied_df, salted_join
    )
    return lines.select(*LINES.columns, "intake_id")


def _add_to_dashboard(warehouse: Warehouse, lines: DataFrame) -> None:
    group_columns = ["region_name", "category_name", "order_month"]
    batch_metrics_df = view_for_lines(warehouse, lines).select(
        *group_columns[:2],
        order_month(),
        F.expr("1L AS line_count"),
        F.expr("if(profit < 0, 1L, 0L) AS loss_count"),
        "sales",
        "profit",
    )
    totals_df = (
        warehouse.extended(DASHBOARD_TABLE, batch_metrics_df)
        .groupBy(group_columns)
        .agg(
            *(F.sum(column).alias(column) for column in ("line_count", "loss_count")),
            *(
                F.sum(column).cast(EXACT_MONEY).alias(column)
                for column in ("sales", "profit")
            ),
        )
    )
    warehouse.stage(replace={DASHBOARD_TABLE: totals_df})


def stream_sales_dashboard(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally aggregate monthly sales and profit by region and category as order lines arrive.

    The stored sums are unrounded, so the result matches a batch run regardless of micro-batch boundaries.
    """
    lines = stream_input(spark, source, "wh_order_product", files_per_batch).select(
        *LINE_PAIR, "sales", "profit"
    )
    warehouse = run_stream(
        "dashboard", lines, Warehouse(spark, target, source), _add_to_dashboard, every
    )
    rounded_totals = {
        f"total_{column}": round_money(F.col(column)) for column in ("sales", "profit")
    }
    return (
        warehouse[DASHBOARD_TABLE].withColumns(rounded_totals).drop("sales", "profit")
    )


def _match_lines_to_orders(warehouse: Warehouse, arrivals: DataFrame) -> None:
    """Buffer new lines that have no matching order yet, and delete pending lines whose order has arrived."""
    orders_df = arrivals.where("is_order").select("order_id").distinct()
    orders_df = warehouse.stage(
        append={ARRIVED_ORDERS: orders_df.sortWithinPartitions("order_id")}
    )[ARRIVED_ORDERS]
    lines = arrivals.where("NOT is_order").select(_PENDING_LINE_COLUMNS)
    matched_ids_df = shared_keys(
        filter_to_batch_range(warehouse[ARRIVED_ORDERS], lines, "order_id"),
        lines,
        ["order_id"],
    )
    changes_df = anti_join(lines, matched_ids_df, ["order_id"], keyed=True).withColumn(
        TOMBSTONE_COLUMN, F.lit(False)
    )
    if WAITING_LINES in warehouse:
        pending_df = filter_to_batch_range(
            warehouse[WAITING_LINES], orders_df, "order_id"
        )
        changes_df = changes_df.union(
            semi_join(pending_df, orders_df, ["order_id"], keyed=True).withColumn(
                TOMBSTONE_COLUMN, F.lit(True)
            )
        )
    warehouse.stage(patch={WAITING_LINES: changes_df})


def stream_orphan_lines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match a stream of lines against a stream of orders. Returns the lines with no matching order yet."""
    lines = stream_input(spark, source, "wh_order_product", files_per_batch)
    orders_df = stream_input(spark, source, "wh_order", files_per_batch)
    events_df = lines.selectExpr(
        *_PENDING_LINE_COLUMNS, "false AS is_order"
    ).unionByName(
        orders_df.selectExpr("order_id", "true AS is_order"), allowMissingColumns=True
    )
    return run_stream(
        "orphan_lines",
        events_df,
        Warehouse(spark, target, source),
        _match_lines_to_orders,
        every,
    )[WAITING_LINES]
