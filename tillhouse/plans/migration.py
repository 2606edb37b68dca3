"""Full loads of the denormalised feed into an empty warehouse.

Both loads are deterministic for a given seed and publish in one commit, so an interrupted load can simply be
rerun. Loading into a folder with an existing warehouse adds a version that replaces its tables.

The feed is the source's ``sales_feed``, falling back to its staged CSV records. It is read and validated
once; later steps read the columns they need from the partitions written by that pass.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import AS_OF, SEED
from tillhouse.functions.draws import random_int
from tillhouse.functions.keys import business_key
from tillhouse.functions.measures import with_profit_margin
from tillhouse.functions.rules import (
    violates_any_rule,
    first_violated_rule,
    passes_all_rules,
)
from tillhouse.ingest.csv_lines import CSV_TABLES, STAGED_CSV
from tillhouse.ingest.feed import (
    FEED_TEXT_MAX_LENGTHS,
    IMPORT_RULES,
    LINE_RULES,
    STAGING_RULES,
    log_import,
)
from tillhouse.loading import dimensions, filler
from tillhouse.loading.draft import Draft
from tillhouse.loading.overlay import overlay_first_order
from tillhouse.operators.merge import union_all
from tillhouse.operators.numbering import number_rows
from tillhouse.parallel import in_parallel
from tillhouse.quality.audit import audit
from tillhouse.quality.gate import RuleViolationError, require_valid
from tillhouse.schema import LINES, PRODUCT_ID_FORMAT, SHIP_MODES, TABLES, Rule
from tillhouse.sources import files
from tillhouse.sources.inputs import literal_rows, read_input
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.warehouse import Warehouse

# Maximum age, in days before the run date, of the order and ship dates generated by the direct load.
ORDER_AGE_DAYS = 365
SHIPMENT_AGE_DAYS = 180


class _RoutedFeed(NamedTuple):
    """Records that pass all load rules (``usable``) and records used to populate dimensions (``staged``)."""

    usable: DataFrame
    staged: DataFrame


def _open_feed(
    spark: SparkSession, source: str, target: str | None
) -> tuple[DataFrame, tuple[str, ...]]:
    """Return the feed and, for an in-place load, the CSV tables to preserve when ``target`` is reset."""
    if files.exists(spark, f"{source}/sales_feed.parquet") or STAGED_CSV not in (
        ingested := Warehouse(spark, source)
    ):
        return read_input(spark, source, "sales_feed"), ()
    in_place = target and files.qualify_path(spark, source) == files.qualify_path(
        spark, target
    )
    return ingested[STAGED_CSV], CSV_TABLES if in_place else ()


def _route_feed(warehouse: Warehouse, feed_df: DataFrame, *rules: Rule) -> _RoutedFeed:
    """Stage records that pass the staging rules and ``rules`` in ``loaded_feed``, the rest in ``rejected_feed``."""
    df = feed_df.drop("status", "line_text").withColumn(
        "reject_reason", first_violated_rule(STAGING_RULES + rules)
    )
    reason = F.col("reject_reason")
    route = F.when(reason.isNull(), "usable").when(
        reason.isin(*{r.name for r in STAGING_RULES}), "unfit"
    )
    partitions = warehouse.split(
        df, route.otherwise("named"), ["usable", "named", "unfit"]
    )
    warehouse.stage(
        replace={
            "loaded_feed": partitions["usable"],
            "rejected_feed": partitions["unfit"],
        }
    )
    dimension_only_df = warehouse.stage(append={"rejected_feed": partitions["named"]})[
        "rejected_feed"
    ]
    return _RoutedFeed(
        warehouse["loaded_feed"], warehouse["loaded_feed"].union(dimension_only_df)
    )


def _log_counts(warehouse: Warehouse) -> None:
    invalid_count = F.count_if(violates_any_rule(*IMPORT_RULES))
    quarantined, skipped = (
        warehouse["rejected_feed"]
        .agg(F.count("*") - invalid_count, invalid_count)
        .first()
    )
    log_import(warehouse["loaded_feed"].count() + quarantined, skipped)


def _table_row_counts(warehouse: Warehouse) -> DataFrame:
    ddl = "table_name string, made bigint, stored bigint"
    count_dfs = [
        literal_rows(warehouse.spark, [(name, 0, 0) for name in TABLES], ddl),
        *(
            warehouse[name].selectExpr(
                f"'{name}' AS table_name", "1L AS made", "1L AS stored"
            )
            for name in TABLES
        ),
        warehouse["rejected_lines"].selectExpr(
            f"'{LINES.name}' AS table_name", "1L AS made", "0L AS stored"
        ),
    ]
    return (
        union_all(count_dfs)
        .groupBy("table_name")
        .agg(F.sum("made").alias("made_rows"), F.sum("stored").alias("stored_rows"))
    )


def _abort_on_quarantined_rows(warehouse: Warehouse) -> None:
    """Raise if any feed records or order lines were quarantined. Records that fail import rules are just skipped."""
    record_count = (
        warehouse["rejected_feed"].where(passes_all_rules(*IMPORT_RULES)).count()
    )
    line_count = warehouse["rejected_lines"].count()
    if record_count or line_count:
        raise RuleViolationError(
            f"{record_count} feed records and {line_count} order lines break a rule"
        )


def load_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = AS_OF,
    seed: int = SEED,
    max_customers: int | None = 20,
    ordering_customers: int | None = 5,
    max_orders: int | None = 50,
    strict: bool = False,
    extend: bool = False,
) -> DataFrame:
    """Normalise the feed into twelve tables, with synthetic customers, orders and order lines.

    The limits apply only to synthetic rows; None disables a limit. Rows that violate a rule are written
    to ``rejected_feed`` and ``rejected_lines``; in ``strict`` mode they abort the load instead.
    With ``extend``, the tables in ``target`` are preserved and new keys continue from the existing ones.
    Returns the generated and stored row counts for each table.
    """
    feed_df, feed_tables = _open_feed(spark, source, target)
    warehouse = Warehouse(spark, target)
    if not extend:
        warehouse.start_over(keep=feed_tables)
    draft = Draft(warehouse)

    def add_geography_customers_and_orders(names_df: DataFrame) -> None:
        dimensions.add_geography(draft, names_df)
        filler.add_customers(draft, limit=max_customers)
        filler.add_orders(draft, as_of, seed, ordering_customers, max_orders)

    with scratch_scope(spark):
        routed, _ = in_parallel(
            spark,
            lambda: _route_feed(warehouse, feed_df, PRODUCT_ID_FORMAT),
            lambda: dimensions.add_standard_members(
                spark, draft, ["segment", "ship_mode"]
            ),
        )
        names_df = dimensions.extract_feed_names(routed.staged, FEED_TEXT_MAX_LENGTHS)
        in_parallel(
            spark,
            lambda: add_geography_customers_and_orders(names_df),
            lambda: dimensions.add_products(draft, names_df),
            lambda: _log_counts(warehouse),
        )
        orders_df = warehouse.stage(append=draft.additions())["order"]

        lines_df = filler.generate_synthetic_lines(warehouse, orders_df, seed)
        lines_df = overlay_first_order(
            lines_df, orders_df, warehouse["product"], routed.staged
        )
        partitions = filler.split_invalid_lines(warehouse, lines_df)
        warehouse.stage(
            append={LINES.name: partitions.pop(LINES.name)}, replace=partitions
        )

        if strict:
            _abort_on_quarantined_rows(warehouse)
        in_parallel(spark, lambda: audit(warehouse), lambda: require_valid(warehouse))
    warehouse.commit()
    return _table_row_counts(warehouse)


def _sales_to_orders(
    sales_df: DataFrame, customer_count: int, as_of: date, seed: int
) -> DataFrame:
    """Generate one order for each numbered sale.

    In a new warehouse, ship mode and customer ids are contiguous from 1, so a random integer
    yields a valid foreign key without a join.
    """

    def sample_int(salt: str, low: int, high: int) -> Column:
        return random_int(low, high, seed, salt, LINES.key)

    order_date = F.date_sub(
        F.lit(as_of), sample_int("order_age", 0, ORDER_AGE_DAYS).cast("int")
    )
    ship_date = F.date_sub(
        F.lit(as_of), sample_int("shipment_age", 0, SHIPMENT_AGE_DAYS).cast("int")
    )
    customer_no = sample_int("customer", 1, max(customer_count, 1))
    return sales_df.withColumns(
        {
            "order_id": business_key(
                TABLES["order"].key_prefix, F.col(LINES.key), digits=1
            ),
            "order_date": order_date,
            "ship_date": F.greatest(order_date, ship_date),
            "ship_mode_id": sample_int("ship_mode", 1, len(SHIP_MODES)),
            "customer_id": business_key(TABLES["customer"].key_prefix, customer_no),
        }
    )


def stage_direct_load(
    warehouse: Warehouse, feed_df: DataFrame, as_of: date, seed: int
) -> None:
    """Stage all twelve tables of an empty warehouse, with one order and one order line per valid record."""
    spark, draft = warehouse.spark, Draft(warehouse)

    def add_dimensions(staged_df: DataFrame) -> int:
        names = dimensions.extract_feed_names(staged_df, FEED_TEXT_MAX_LENGTHS)
        in_parallel(
            spark,
            lambda: filler.add_direct_dimensions(draft, names),
            lambda: dimensions.add_products(draft, names),
        )
        return draft["customer"].count()

    with scratch_scope(spark):
        routed, _ = in_parallel(
            spark,
            lambda: _route_feed(warehouse, feed_df, *LINE_RULES),
            lambda: dimensions.add_standard_members(spark, draft, ["ship_mode"]),
        )
        sales_df = routed.usable.selectExpr(
            "product_id", "sales", "cast(quantity AS bigint)", "profit"
        )
        numbered_df, customer_count, _ = in_parallel(
            spark,
            lambda: number_rows(sales_df, sales_df.columns, LINES.key),
            lambda: add_dimensions(routed.staged),
            lambda: _log_counts(warehouse),
        )
        draft.added["order"] = draft.added[LINES.name] = with_profit_margin(
            _sales_to_orders(numbered_df, customer_count, as_of, seed)
        )
        warehouse.stage(append=draft.additions())
        require_valid(warehouse)


def load_warehouse_direct(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = AS_OF,
    seed: int = SEED,
) -> DataFrame:
    """Load each feed record as a single-line order, preserving the feed's actual totals.

    Records that cannot become an order line are written to ``rejected_feed``. Returns the stored lines
    joined to their orders.
    """
    feed_df, feed_tables = _open_feed(spark, source, target)
    warehouse = Warehouse(spark, target).start_over(keep=feed_tables)
    stage_direct_load(warehouse, feed_df, as_of, seed)
    warehouse.commit()
    return warehouse[LINES.name].drop(LINES.key).join(warehouse["order"], "order_id")
