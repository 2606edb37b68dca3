"""Streaming updates to the product catalogue."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.joins import flag_matches, semi_join
from tillhouse.schema import TABLES
from tillhouse.sources.inputs import stream_input
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import run_stream
from tillhouse.updates.keyed_logs import (
    IS_APPLIED,
    apply_last_writes,
    evaluate_requests,
)
from tillhouse.updates.requests import REQUEST_ORDER_COLUMNS, select_status_columns

PRODUCT = TABLES["product"]
APPLIED_UPDATES = "applied_product_updates"
STATUSES = "product_statuses"

_HISTORY_COLUMNS = [
    "key",
    "column_to_update",
    "value",
    *REQUEST_ORDER_COLUMNS,
    "outcome",
    "matched_rows",
]


def _update_products(warehouse: Warehouse, requests: DataFrame) -> None:
    """Patch the affected products, replaying their history so a late request cannot overwrite a newer one."""
    updatable_columns = ["product_name", "sub_category_id"]
    evaluated_df = evaluate_requests(warehouse, PRODUCT, updatable_columns, requests)
    applied_df = evaluated_df.where(IS_APPLIED).select(_HISTORY_COLUMNS)
    history_df = semi_join(
        warehouse.extended(APPLIED_UPDATES, applied_df), applied_df, ["key"]
    )
    affected_df = semi_join(
        warehouse[PRODUCT.name],
        applied_df.withColumnRenamed("key", PRODUCT.key),
        [PRODUCT.key],
    )
    updated_df = apply_last_writes(
        PRODUCT, affected_df, history_df, updatable_columns
    ).select(PRODUCT.columns)
    warehouse.stage(
        patch={PRODUCT.name: updated_df},
        append={
            APPLIED_UPDATES: applied_df,
            STATUSES: select_status_columns(evaluated_df),
        },
    )


def stream_product_updates(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply incoming updates to product names and sub-categories, recording a status for each request.

    The latest accepted request for a column wins, regardless of arrival order. Returns the catalogue.
    """
    requests = stream_input(spark, source, "update_request", files_per_batch).where(
        "table_name = 'product'"
    )
    warehouse = run_stream(
        "product_updates",
        requests,
        Warehouse(spark, target, source),
        _update_products,
        every,
    )
    applied_df = warehouse[APPLIED_UPDATES].withColumnRenamed("key", PRODUCT.key)
    return flag_matches(
        warehouse[PRODUCT.name], applied_df, [PRODUCT.key], "is_updated"
    )
