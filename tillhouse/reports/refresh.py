"""Incremental refresh of the materialized region report from fact table changes."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import EXACT_MONEY, sum_or_zero, round_money
from tillhouse.operators.joins import salted_join
from tillhouse.operators.key_sets import KeySet
from tillhouse.parallel import in_parallel
from tillhouse.reports.view import order_totals
from tillhouse.schema import LINES
from tillhouse.sources.inputs import read_input
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.updates.lines import (
    REJECTED_INTAKE_TABLE,
    latest_per_pair,
    line_changes,
    validate_intake,
)

REPORT_TABLE = "region_report"
# The warehouse version at which the stored report was last known to be up to date.
REPORT_VERSION = "region_report_version"

_SUM_COLUMNS = ("view_rows", "sales", "profit")


def _region_totals(df: DataFrame) -> DataFrame:
    """Return totals for non-empty regions, left unrounded so that deltas can be applied exactly."""
    return (
        df.groupBy("region_name")
        .agg(
            F.sum("view_rows").alias("view_rows"),
            sum_or_zero("sales").cast(EXACT_MONEY).alias("sales"),
            sum_or_zero("profit").cast(EXACT_MONEY).alias("profit"),
        )
        .where("view_rows > 0")
    )


def refresh_region_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the intake into the order lines and refresh ``region_report`` in the same commit.

    The changed lines' old view rows are subtracted and their new ones added. A full recompute is needed
    only on the first run, or if another job has changed the warehouse since the last refresh.
    Returns each region's totals before and after.
    """
    warehouse = Warehouse(spark, target, source)

    def rebuild_report_if_stale() -> None:
        if warehouse.marks.get(REPORT_VERSION) != warehouse.version:
            report = _region_totals(order_totals(warehouse, salted_join))
            warehouse.commit(
                replace={REPORT_TABLE: report},
                marks={REPORT_VERSION: warehouse.version + 1},
            )

    def find_changes() -> tuple[DataFrame, ...]:
        valid, rejected = validate_intake(
            warehouse, read_input(spark, source, "line_intake")
        )
        return *line_changes(latest_per_pair(valid), warehouse[LINES.name]), rejected

    _, (old_lines, new_lines, rejected) = in_parallel(
        spark, rebuild_report_if_stale, find_changes
    )
    new_lines = warehouse.stage(patch={LINES.name: new_lines})[LINES.name]
    orders = materialize(KeySet(new_lines, ["order_id"]).found(warehouse["order"]))

    def compute_delta(lines: DataFrame, sign: int) -> DataFrame:
        totals = order_totals(
            ChainMap({LINES.name: lines, "order": orders}, warehouse), salted_join
        )
        return totals.select(
            "region_name", *((sign * F.col(name)).alias(name) for name in _SUM_COLUMNS)
        )

    retractions, additions = in_parallel(
        spark, lambda: compute_delta(old_lines, -1), lambda: compute_delta(new_lines, 1)
    )
    old_report = warehouse[REPORT_TABLE]
    committed = warehouse.commit(
        replace={
            REPORT_TABLE: _region_totals(
                old_report.unionByName(retractions).unionByName(additions)
            ),
            REJECTED_INTAKE_TABLE: rejected,
        },
        marks={REPORT_VERSION: warehouse.version + 1},
    )
    old_report = old_report.selectExpr(
        "region_name", "sales AS old_sales", "profit AS old_profit"
    )
    new_report = committed[REPORT_TABLE].selectExpr(
        "region_name", "sales AS total_sales", "profit AS total_profit"
    )
    joined = old_report.join(new_report, "region_name", "full")
    return joined.select(
        "region_name",
        *(round_money(F.zeroifnull(name)).alias(name) for name in joined.columns[1:]),
    )
