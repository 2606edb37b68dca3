"""Apply logged update requests that target a single table by primary key.

Requests for different keys are independent, so the whole log needs only one join with the table,
regardless of its length.
"""

from collections import ChainMap
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.guarded_writes import fold_guarded_writes
from tillhouse.operators.joins import semi_join, anti_join, skew_join
from tillhouse.operators.sequences import Sequences
from tillhouse.schema import LINES, MEASURES, TABLES, Rule, Table
from tillhouse.sources.inputs import no_rows, read_input
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Tables, Warehouse, read_tables
from tillhouse.updates.requests import (
    REQUEST_ARGUMENTS,
    REQUEST_ORDER_COLUMNS,
    WORST_CASE_AGGREGATES,
    add_rule_violation,
    filter_primary_key_requests,
    check_foreign_keys,
    pair_rule,
    with_outcome,
)

IS_APPLIED = "matched_rows > 0"

_LEDGER_COLUMNS = [
    "request_id",
    "outcome",
    "matched_rows",
    "status",
    "requested_at",
    *REQUEST_ARGUMENTS,
    "key",
]


def _check_in_sequence(requests: DataFrame, table: Table, rule: Rule) -> DataFrame:
    """Flag requests that violate a cross-column rule, given the state after earlier requests."""
    is_eligible = F.expr(
        f"column_to_update IN {rule.columns} AND matched_rows IS NOT NULL "
        "AND argument_fault IS NULL AND rule_fault IS NULL"
    )
    writes = requests.where(is_eligible).withColumns(
        {
            "value": F.col("value").cast(table.types[rule.columns[0]]),
            "sets_first": F.col("column_to_update") == rule.columns[0],
            "vetoed": F.lit(False),
        }
    )
    folded = fold_guarded_writes(writes, ["key"], REQUEST_ORDER_COLUMNS, rule.fault)
    checked = add_rule_violation(folded, F.when(F.col("conflicts"), rule.name))
    skipped = requests.where(~is_eligible).drop("opening")
    return skipped.union(
        checked.withColumn("value", F.col("value").cast("string")).select(
            skipped.columns
        )
    )


def evaluate_requests(
    tables: Tables, table: Table, columns: Sequence[str], log: DataFrame
) -> DataFrame:
    """Evaluate, in order, the requests that update ``columns`` by primary key, and add their outcomes.

    The columns must not be part of a key, because key updates depend on other rows.
    """
    if any(column in key for column in columns for key in table.keys.values()):
        raise ValueError("updates of key columns need a full replay")
    requests = materialize(filter_primary_key_requests(log, table, columns))
    rule = pair_rule(table)
    aggregates = [F.count("*").alias("matched_rows")]
    if rule:
        first, second = (
            WORST_CASE_AGGREGATES[column].format(column) for column in rule.columns
        )
        aggregates.append(
            F.expr(f"struct({first} AS first, {second} AS second) AS opening")
        )
    df = tables[table.name].withColumn("key", F.col(table.key).cast("string"))
    key_stats = semi_join(df, requests, ["key"]).groupBy("key").agg(*aggregates)
    requests = check_foreign_keys(
        requests, tables, [parent for parent in table.parents if parent.key in columns]
    )
    requests = skew_join(requests, key_stats, ["key"], "left")
    if rule:
        requests = _check_in_sequence(materialize(requests), table, rule)
    return materialize(with_outcome(requests))


def apply_last_writes(
    table: Table, df: DataFrame, outcomes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Set each column to its latest applied value, and add applied and refused request counts per key."""
    is_applied = F.expr(IS_APPLIED)
    write = F.struct(*REQUEST_ORDER_COLUMNS, "value")
    per_key = outcomes.groupBy(
        F.col("key").cast(table.types[table.key]).alias(table.key)
    ).agg(
        F.count_if(is_applied).alias("applied_count"),
        F.count_if(F.col("outcome") == "refused").alias("refused_count"),
        *(
            F.max(
                F.when(is_applied & (F.col("column_to_update") == column), write)
            ).alias(f"last_{column}")
            for column in columns
        ),
    )
    new_values = {
        column: F.expr(
            f"if(last_{column} IS NULL, {column}, cast(last_{column}.value AS {table.types[column]}))"
        )
        for column in columns
    }
    counts = [
        F.zeroifnull(name).alias(name) for name in ("applied_count", "refused_count")
    ]
    return (
        skew_join(df, per_key, [table.key], "left")
        .withColumns(new_values)
        .select(*table.columns, *counts)
    )


def _filter_to_requested_keys(
    table: Table, df: DataFrame, requests: DataFrame
) -> DataFrame:
    keys = requests.select(F.col("key").cast(table.types[table.key]).alias(table.key))
    return semi_join(df, keys, [table.key])


def _late_keys(new_requests: DataFrame, processed: DataFrame) -> DataFrame:
    """Return the keys with a late-arriving request, i.e. one that precedes an already processed request."""
    sort_key = F.struct(*REQUEST_ORDER_COLUMNS)
    earliest_new = new_requests.groupBy("key").agg(F.min(sort_key).alias("first"))
    latest_processed = processed.groupBy("key").agg(F.max(sort_key).alias("last"))
    return materialize(
        earliest_new.join(latest_processed, "key").where("first < last").select("key")
    )


def _restore_initial_values(
    table: Table, df: DataFrame, snapshot: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Restore rows from their initial snapshot. IDs may repeat, so match on all columns the log cannot update."""
    join_key = F.struct(
        [column for column in table.given_columns if column not in columns]
    )
    df = df.withColumn("fixed", join_key)
    snapshot = materialize(snapshot.withColumn("fixed", join_key))
    return (
        anti_join(df, snapshot, ["fixed"])
        .unionByName(semi_join(snapshot, df, ["fixed"]))
        .drop("fixed")
    )


def apply_log(
    warehouse: Warehouse, table: Table, columns: Sequence[str], log: DataFrame
) -> DataFrame:
    """Apply the log, committing the updated table together with the request statuses in ``<table>_statuses``.

    Incremental runs over a growing log give the same result as a single full run. New requests are
    applied to the current rows. A key with a late-arriving request is reprocessed from the snapshot
    taken before its first request, stored in ``<table>_openings``. Returns the table with
    ``applied_count`` and ``refused_count`` for the whole log.
    """
    ledger_table = f"{table.name}_statuses"
    snapshot_table = f"{table.name}_openings"
    df = without_snapshot = warehouse[table.name]
    prior_outcomes = no_rows(
        warehouse.spark, "key string, outcome string, matched_rows bigint"
    )
    if ledger_table in warehouse:
        processed = warehouse[ledger_table]
        log = materialize(anti_join(log, processed, ["request_id"], keyed=True))
        late_keys = _late_keys(
            filter_primary_key_requests(log, table, columns), processed
        )
        log = log.unionByName(
            semi_join(processed, late_keys, ["key"], keyed=True).select(log.columns)
        )
        prior_outcomes = anti_join(processed, late_keys, ["key"], keyed=True).select(
            prior_outcomes.columns
        )
        without_snapshot = anti_join(df, warehouse[snapshot_table], [table.key])
        df = _restore_initial_values(
            table,
            df,
            _filter_to_requested_keys(table, warehouse[snapshot_table], late_keys),
            columns,
        )
    outcomes = evaluate_requests(
        ChainMap({table.name: df}, warehouse), table, columns, log
    )
    all_outcomes = outcomes.unionByName(prior_outcomes, allowMissingColumns=True)
    return warehouse.commit(
        replace={table.name: apply_last_writes(table, df, all_outcomes, columns)},
        patch={ledger_table: outcomes.select(_LEDGER_COLUMNS)},
        append={
            snapshot_table: _filter_to_requested_keys(table, without_snapshot, outcomes)
        },
    )[table.name]


def update_customers_from_log(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply customer name, segment and city updates, rejecting those that violate a rule."""
    log = read_input(spark, source, "update_request")
    columns = ["customer_name", "segment_id", "city_id"]
    return apply_log(Warehouse(spark, target, source), TABLES["customer"], columns, log)


def update_order_dates_from_log(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply order and ship date updates in sequence, rejecting any that put the ship date before the order date."""
    log = read_input(spark, source, "update_request")
    return apply_log(
        Warehouse(spark, target, source),
        TABLES["order"],
        ["order_date", "ship_date"],
        log,
    )


def update_line_measures_from_log(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply quantity, sales and profit corrections in sequence, and recompute the profit margin."""
    log = read_input(spark, source, "update_request")
    return apply_log(Warehouse(spark, target, source), LINES, MEASURES, log)


def product_name_history(spark: SparkSession, source: str) -> DataFrame:
    """Build an SCD Type 2 history of product names from the renames in the log."""
    products = read_tables(spark, source)["product"]
    renames = (
        filter_primary_key_requests(
            read_input(spark, source, "update_request"),
            TABLES["product"],
            ["product_name"],
        )
        .where("rule_fault IS NULL")
        .selectExpr(
            "key AS product_id", "value AS product_name", *REQUEST_ORDER_COLUMNS
        )
    )
    # Initial names have a null timestamp, so they sort before every rename.
    initial_names = products.groupBy("product_id").agg(
        F.min("product_name").alias("product_name")
    )
    names = initial_names.unionByName(
        semi_join(renames, products, ["product_id"]), allowMissingColumns=True
    )
    versions = (
        Sequences.of(materialize(names), ["product_id"], REQUEST_ORDER_COLUMNS)
        .with_previous("previous_name", F.col("product_name"))
        .where("(product_name = previous_name) IS NOT TRUE")
        .with_sum_so_far("earlier_versions", F.lit(1))
        .with_next("valid_to", F.col("requested_at"))
    )
    return versions.rows.selectExpr(
        "product_id",
        "cast(earlier_versions + 1 AS int) AS version_no",
        "product_name",
        "requested_at AS valid_from",
        "valid_to",
    )
