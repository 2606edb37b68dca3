"""Append rows to any table with ``INSERT`` semantics: apply defaults, generate keys and validate every rule.

Each incoming row gets the first ``outcome`` that applies to it:

- ``broken``: it violates a row-level rule;
- ``unknown_parent``: a foreign key matches neither an existing id nor the incoming id of an appended row;
- ``duplicate``: it shares a primary or unique key with an existing row, or with a remaining row that sorts before it;
- ``appended``.

Identity ids are regenerated in the order of the incoming ids, and appended foreign keys are remapped to match.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import AS_OF
from tillhouse.functions.keys import id_sort_keys
from tillhouse.functions.rules import first_violated_rule
from tillhouse.functions.text import row_to_string_array
from tillhouse.operators.joins import skew_join
from tillhouse.operators.key_sets import KeySet
from tillhouse.operators.keys import apply_defaults, assign_keys
from tillhouse.operators.merge import find_new_rows, union_all
from tillhouse.operators.numbering import Order
from tillhouse.parallel import map_in_parallel
from tillhouse.quality.gate import RuleViolationError
from tillhouse.schema import TABLES, Table, tables_by_dependency_level
from tillhouse.sources.inputs import read_later_state
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.warehouse import Tables, Warehouse

# The table of per-row outcomes written by ``append_batch``, and the warehouse mark that lists its completed batches.
OUTCOMES_TABLE = "append_outcomes"
APPENDED_BATCHES = "appended_batches"


def _check_rules_and_foreign_keys(
    table: Table, df: DataFrame, existing: Tables, appended: Tables
) -> DataFrame:
    """Add a ``reject_reason`` for rule and foreign key violations, and the resolved ``new_<key>`` of each parent.

    Only distinct foreign keys are looked up in a parent table. Rows are then joined to just the keys missing from it,
    so most rows are never shuffled.
    """

    def resolve_missing_keys(parent: Table) -> tuple[DataFrame, KeySet]:
        join_key = [parent.key]
        new_key = f"new_{parent.key}"
        missing_keys = find_new_rows(
            df.select(join_key).distinct(), existing[parent.name], join_key
        )
        if parent.name in appended:
            key_mapping = (
                appended[parent.name]
                .select("offered_key", parent.key)
                .toDF(parent.key, new_key)
            )
            missing_keys = skew_join(missing_keys, key_mapping, join_key, "left")
        else:
            missing_keys = missing_keys.withColumn(
                new_key, F.lit(None).cast(parent.types[parent.key])
            )
        missing_keys = materialize(missing_keys.withColumn("is_unstored", F.lit(True)))
        return missing_keys, KeySet(missing_keys, join_key)

    columns = set(df.columns)
    flagged = df
    reasons = [
        first_violated_rule(
            rule for rule in table.rules if columns.issuperset(rule.columns)
        )
    ]
    parent_lookups = map_in_parallel(
        df.sparkSession, resolve_missing_keys, table.parents
    )
    for parent, (missing_keys, key_set) in zip(table.parents, parent_lookups):
        new_key = f"new_{parent.key}"
        flagged = key_set.left_join(flagged, missing_keys)
        flagged = flagged.withColumn(
            new_key, F.expr(f"if(is_unstored, {new_key}, {parent.key})")
        ).drop("is_unstored")
        reasons.append(F.when(F.isnull(new_key), f"unknown_{parent.name}"))
    return flagged.withColumn("reject_reason", F.coalesce(*reasons))


def _validate_rows(
    table: Table, df: DataFrame, existing: Tables, appended: Tables
) -> DataFrame:
    """Add each row's first ``reject_reason``. Rejected rows are excluded from subsequent key checks."""
    checked = _check_rules_and_foreign_keys(table, df, existing, appended)
    rejected = []
    for rule, key in table.keys.items():
        if set(key) <= set(df.columns):
            conflicting_keys = materialize(
                KeySet(df, key).found(existing[table.name].select(*key))
            )
            reason = F.coalesce("reject_reason", F.when(F.col("is_taken"), rule))
            flagged = (
                KeySet(conflicting_keys, key)
                .flag(checked, "is_taken")
                .withColumn("reject_reason", reason)
            )
            flagged = materialize(flagged.drop("is_taken"))
            rejected.append(flagged.where("reject_reason IS NOT NULL"))
            df = checked = flagged.where("reject_reason IS NULL")
    return union_all([materialize(_reject_duplicate_keys(table, checked)), *rejected])


def _reject_duplicate_keys(table: Table, checked: DataFrame) -> DataFrame:
    """Reject valid rows that share a key with a valid row that sorts earlier. Among identical rows, one is kept."""
    keys = {
        rule: key
        for rule, key in table.keys.items()
        if set(key) <= set(checked.columns)
    }
    if not keys:
        return checked
    input_columns = [
        column for column in table.given_columns if column in checked.columns
    ]
    sort_key = F.struct(
        *(
            part
            for column in input_columns
            for part in (F.isnull(column), F.col(column))
        ),
        "row_no",
    )
    df = numbered = materialize(
        checked.withColumn("row_no", F.monotonically_increasing_id())
    )
    reasons = [F.col("reject_reason")]
    for rule, key in keys.items():
        grouped = numbered.where("reject_reason IS NULL").groupBy(*key)
        first_rows = grouped.agg(
            F.min_by("row_no", sort_key).alias(rule), F.count("*").alias("rivals")
        ).where("rivals > 1")
        df = skew_join(df, first_rows.drop("rivals"), key, "left")
        reasons.append(F.when(F.col(rule) != F.col("row_no"), rule))
    return df.withColumn("reject_reason", F.coalesce(*reasons)).select(checked.columns)


def _split_accepted_rejected(
    table: Table,
    df: DataFrame,
    existing: Tables,
    appended: Tables,
    order_by: Order,
    as_of: date | None,
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted rows with their final keys and ``offered_key``, and the rejected rows with their input keys."""
    df = apply_defaults(table, df, as_of or date.today())
    if table.key not in df.columns and not (table.has_identity or table.key_prefix):
        raise ValueError(f"{table.key} has no default")
    input_columns = [column for column in table.given_columns if column in df.columns]
    df = df.select(
        [F.col(column).cast(table.types[column]) for column in input_columns]
    )
    incoming_key = (
        F.col(table.key)
        if table.key in input_columns
        else F.lit(None).cast(table.types[table.key])
    )
    checked = _validate_rows(table, df, existing, appended).withColumn(
        "offered_key", incoming_key
    )

    accepted = checked.where("reject_reason IS NULL").withColumns(
        {p.key: F.col(f"new_{p.key}") for p in table.parents}
    )
    accepted = accepted.select(*input_columns, "offered_key")
    if table.has_identity or table.key not in input_columns:
        order_by = order_by or ["offered_key", *table.given_columns[1:]]
        accepted = assign_keys(
            table, accepted.drop(table.key), existing[table.name], order_by
        )
    reason = F.col("reject_reason")
    outcome = F.when(reason.isin(*table.keys), "duplicate").when(
        reason.startswith("unknown_"), "unknown_parent"
    )
    rejected = checked.where(reason.isNotNull()).withColumn(
        "outcome", outcome.otherwise("broken")
    )
    rejected = rejected.select(
        F.col("offered_key").alias(table.key),
        *table.given_columns[1:],
        "outcome",
        reason,
    )
    return accepted.select(*table.given_columns, "offered_key"), rejected


def _stage_rows(
    warehouse: Warehouse,
    incoming: Tables,
    sort_orders: Mapping[str, Order],
    as_of: date | None,
    strict: bool,
) -> tuple[Tables, Tables]:
    """Stage accepted rows, parent tables first, and rejected rows as ``rejected_<table>``. Return both as written."""
    appended, rejected = {}, {}

    def validate_table(table: Table) -> None:
        name = table.name
        appended[name], rejected[name] = _split_accepted_rejected(
            table, incoming[name], warehouse, appended, sort_orders.get(name, ()), as_of
        )

    if unknown_tables := incoming.keys() - TABLES.keys():
        raise KeyError(f"There are no tables {sorted(unknown_tables)}")
    with scratch_scope(warehouse.spark):
        for level in tables_by_dependency_level():
            map_in_parallel(
                warehouse.spark,
                validate_table,
                [table for table in level if table.name in incoming],
            )
        if strict and (
            failed_tables := [name for name in incoming if not rejected[name].isEmpty()]
        ):
            raise RuleViolationError(
                f"Rows for {', '.join(failed_tables)} break a rule"
            )
        written = warehouse.stage(
            append=appended | {f"rejected_{name}": df for name, df in rejected.items()}
        )
    return {name: written[name] for name in incoming}, {
        name: written[f"rejected_{name}"] for name in incoming
    }


def append_rows(
    warehouse: Warehouse,
    table_name: str,
    df: DataFrame,
    order_by: Order = (),
    as_of: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append rows to one table without rewriting existing files, and return the appended rows.

    Omitted ids are generated in ``order_by`` order, and an omitted order date defaults to ``as_of`` or today. Rejected
    rows are appended to ``rejected_<table>`` with their outcome and ``reject_reason``; in ``strict`` mode they raise
    ``RuleViolationError`` instead.
    """
    appended, _ = _stage_rows(
        warehouse, {table_name: df}, {table_name: order_by}, as_of, strict
    )
    warehouse.commit()
    return appended[table_name].select(TABLES[table_name].columns)


def _content_batch_id(incoming: Tables) -> str:
    hashes = union_all(
        incoming[name].selectExpr(f"xxhash64('{name}', to_json(struct(*))) AS hash")
        for name in incoming
    )
    row_count, checksum = hashes.selectExpr(
        "count(*)", "sum(cast(hash AS decimal(38,0)))"
    ).first()
    return f"rows-{row_count}-{checksum}"


def append_batch(
    warehouse: Warehouse,
    incoming: Tables,
    batch_id: str | None = None,
    as_of: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append to several tables in one commit, as in ``append_rows``, and return the outcome of every incoming row.

    Appends are idempotent per ``batch_id``, so a restart adds no duplicates. The id defaults to a hash of the content.
    """
    batch_id = batch_id or _content_batch_id(incoming)
    completed_batches = warehouse.marks.get(APPENDED_BATCHES, [])
    if batch_id not in completed_batches:
        appended, rejected = _stage_rows(warehouse, incoming, {}, as_of, strict)
        outcomes = union_all(
            _build_outcomes(TABLES[name], appended[name], rejected[name])
            for name in incoming
        )
        batch_outcomes = outcomes.withColumn("batch", F.lit(batch_id))
        warehouse.commit(
            append={OUTCOMES_TABLE: batch_outcomes},
            marks={APPENDED_BATCHES: [*completed_batches, batch_id]},
        )
    return warehouse[OUTCOMES_TABLE].where(F.col("batch") == batch_id).drop("batch")


def _build_outcomes(
    table: Table, appended: DataFrame, rejected: DataFrame
) -> DataFrame:
    appended_outcomes = appended.select(
        "offered_key",
        F.lit("appended").alias("outcome"),
        row_to_string_array(table).alias("texts"),
    )
    outcomes = appended_outcomes.union(
        rejected.select(table.key, "outcome", F.lit(None))
    )
    return outcomes.selectExpr(
        f"'{table.name}' AS table_name",
        "string(offered_key)",
        "outcome",
        "texts AS stored_values",
    )


def append_rows_checked(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Validate and append the rows of the source's later snapshots, and return the outcome of each row."""
    return append_batch(
        Warehouse(spark, target, source), read_later_state(spark, source), strict=strict
    )


def append_orders_with_defaults(
    spark: SparkSession, source: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Append a copy of every unshipped order, with a new id and the run date as its order date."""
    warehouse = Warehouse(spark, target, source)
    unshipped_orders = (
        warehouse["order"]
        .where("ship_date IS NULL")
        .select("ship_mode_id", "customer_id")
    )
    return append_rows(
        warehouse,
        "order",
        unshipped_orders,
        [*id_sort_keys("customer_id"), "ship_mode_id"],
        as_of,
    )
