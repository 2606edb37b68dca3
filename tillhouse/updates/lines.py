"""Load new and corrected order lines into the fact table.

Intake rows are validated and deduplicated by (order, product) pair before being merged into the fact table.
Invalid rows are written to ``rejected_intake``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import id_sort_keys
from tillhouse.operators.claims import losing_claimants
from tillhouse.operators.joins import (
    flag_matches,
    semi_join,
    anti_join,
    salted_join,
    shared_keys,
    skew_join,
)
from tillhouse.operators.key_sets import KeySet
from tillhouse.operators.keys import assign_keys
from tillhouse.operators.merge import (
    find_new_rows,
    largest_per_key,
    smallest_per_key,
    update_from,
)
from tillhouse.quality.screening import validate_batch
from tillhouse.schema import LINE_PAIR, LINES, MEASURES
from tillhouse.sources.inputs import read_input
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Tables, Warehouse

REJECTED_INTAKE_TABLE = "rejected_intake"
BATCH_LEDGER_TABLE = "batch_outcomes"
CHANGE_ORDER = ("changed_at", "intake_id")


def validate_intake(tables: Tables, intake: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the intake into valid and rejected rows. IDs must already exist, so length checks are skipped."""
    return validate_batch(tables, LINES, intake, waived=["length"])


def latest_per_pair(valid_rows: DataFrame) -> DataFrame:
    return materialize(
        largest_per_key(valid_rows.drop("batch_id"), LINE_PAIR, CHANGE_ORDER)
    )


def assign_line_ids(new_rows: DataFrame, existing: DataFrame | int) -> DataFrame:
    return assign_keys(
        LINES, new_rows, existing, [*id_sort_keys("order_id"), "product_id"]
    )


def new_lines(deduplicated: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the rows whose (order, product) pair is new, with the next available line IDs."""
    return assign_line_ids(find_new_rows(deduplicated, existing, LINE_PAIR), existing)


def line_changes(
    deduplicated: DataFrame, existing: DataFrame, last_id: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return before and after images of the lines affected by an upsert. The after image includes inserts."""
    incoming = deduplicated.select(*LINE_PAIR, F.struct(*MEASURES).alias("new"))
    candidates = KeySet(deduplicated, LINE_PAIR).candidates(
        existing.select(LINES.given_columns)
    )
    matched = materialize(salted_join(candidates, incoming, LINE_PAIR))
    before = matched.select(LINES.given_columns)
    updated = matched.select(LINES.key, *LINE_PAIR, "new.*")
    inserted = assign_line_ids(
        find_new_rows(deduplicated, before, LINE_PAIR),
        existing if last_id is None else last_id,
    )
    return before, updated.unionByName(inserted.select(LINES.given_columns))


def insert_lines_if_absent(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Insert the first valid row for each new (order, product) pair. Returns the inserted lines."""
    warehouse = Warehouse(spark, target, source)
    valid_rows, rejected_rows = validate_intake(
        warehouse, read_input(spark, source, "line_intake")
    )
    deduplicated = smallest_per_key(
        valid_rows.drop("batch_id", "changed_at"), LINE_PAIR, ["intake_id"]
    )
    inserted = new_lines(materialize(deduplicated), warehouse[LINES.name])
    written = warehouse.commit(
        append={LINES.name: inserted}, replace={REJECTED_INTAKE_TABLE: rejected_rows}
    )
    return written[LINES.name].select(*LINES.columns, "intake_id")


def update_lines_from_intake(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update existing lines with their latest correction. Returns their old and new measures."""
    warehouse = Warehouse(spark, target, source)
    valid_rows, rejected_rows = validate_intake(
        warehouse, read_input(spark, source, "line_intake")
    )
    old_columns = {f"old_{measure}": measure for measure in MEASURES}
    existing = warehouse[LINES.name].withColumns(
        {old: F.col(measure) for old, measure in old_columns.items()}
    )
    lines = update_from(
        existing,
        latest_per_pair(valid_rows).drop("changed_at"),
        LINE_PAIR,
        MEASURES,
        "is_updated",
    )
    old_values = [
        F.when(F.col("is_updated"), F.col(old)).alias(old) for old in old_columns
    ]
    lines = lines.select(*LINES.columns, "intake_id", *old_values)
    written = warehouse.commit(
        replace={LINES.name: lines, REJECTED_INTAKE_TABLE: rejected_rows}
    )
    updated = written[LINES.name].where("intake_id IS NOT NULL")
    return updated.select(
        LINES.key, "intake_id", *old_columns, *MEASURES, "profit_margin"
    )


def upsert_order_lines(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert new and corrected lines in one commit. Returns every line with its ``merge_action``."""
    warehouse = Warehouse(spark, target, source)
    valid_rows, rejected_rows = validate_intake(
        warehouse, read_input(spark, source, "line_intake")
    )
    existing = warehouse[LINES.name]
    deduplicated = latest_per_pair(valid_rows).drop(*CHANGE_ORDER)
    merged = update_from(
        existing, deduplicated, LINE_PAIR, MEASURES, "is_updated"
    ).selectExpr(
        *LINES.given_columns, "if(is_updated, 'updated', 'kept') AS merge_action"
    )
    merged = warehouse.stage(
        replace={LINES.name: merged, REJECTED_INTAKE_TABLE: rejected_rows}
    )[LINES.name]
    # Rows that updated no line are inserts, so a second join with the full fact table is not needed.
    new_rows = anti_join(
        deduplicated, merged.where("merge_action = 'updated'"), LINE_PAIR
    )
    inserted = assign_line_ids(new_rows, existing).withColumn(
        "merge_action", F.lit("inserted")
    )
    inserted = warehouse.commit(append={LINES.name: inserted})[LINES.name]
    return merged.unionByName(inserted).select(*LINES.columns, "merge_action")


def _batch_outcomes(
    valid_rows: DataFrame, rejected_rows: DataFrame, existing: DataFrame
) -> DataFrame:
    """Validate each batch independently, then resolve key conflicts between valid batches in batch order."""
    all_rows = valid_rows.unionByName(rejected_rows, allowMissingColumns=True)
    existing_pairs = shared_keys(existing, valid_rows, LINE_PAIR)
    pairs = (
        all_rows.select(
            "batch_id",
            "intake_id",
            *LINE_PAIR,
            F.isnotnull("reject_reason").alias("is_bad"),
        )
        .distinct()
        .groupBy("batch_id", *LINE_PAIR)
        .agg(F.count("*").alias("rows"), F.max("is_bad").alias("is_bad"))
    )
    failure_reason = (
        F.when(F.max("is_bad"), "bad_row")
        .when(F.max("rows") > 1, "repeated_pair")
        .when(F.max("is_stored"), "stored_pair")
    )
    batches = materialize(
        flag_matches(pairs, existing_pairs, LINE_PAIR, "is_stored")
        .groupBy("batch_id")
        .agg(failure_reason.alias("fault"), F.sum("rows").alias("row_count"))
    )
    candidate_pairs = semi_join(
        valid_rows.select("batch_id", *LINE_PAIR),
        batches.where("fault IS NULL"),
        ["batch_id"],
    )
    conflicting_batches = losing_claimants(
        candidate_pairs.distinct(), "batch_id", LINE_PAIR
    )
    return flag_matches(
        batches, conflicting_batches, ["batch_id"], "has_lost"
    ).selectExpr(
        "batch_id",
        "coalesce(fault, if(has_lost, 'earlier_batch', 'committed')) AS outcome",
        "row_count",
        "if(outcome = 'committed', row_count, 0) AS inserted_rows",
    )


def append_batches_atomically(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Insert each batch of lines atomically. Any violation rolls back the whole batch.

    Outcomes are committed to ``batch_outcomes`` together with the lines, and recorded batches are never
    reprocessed. All rows of a failed batch are written to ``rolled_back_intake``. Returns all outcomes.
    """
    warehouse = Warehouse(spark, target, source)
    intake = read_input(spark, source, "line_intake")
    existing = warehouse[LINES.name]
    if BATCH_LEDGER_TABLE in warehouse:
        intake = skew_join(
            intake, warehouse[BATCH_LEDGER_TABLE], ["batch_id"], "left_anti"
        )
    outcomes = materialize(
        _batch_outcomes(*validate_intake(warehouse, intake), existing)
    )
    rows_with_outcome = skew_join(
        intake.distinct(), outcomes.select("batch_id", "outcome"), ["batch_id"]
    )
    committed = rows_with_outcome.where("outcome = 'committed'").select(
        *LINE_PAIR, *MEASURES
    )
    warehouse.commit(
        append={
            LINES.name: assign_line_ids(committed, existing),
            "rolled_back_intake": rows_with_outcome.where("outcome <> 'committed'"),
            BATCH_LEDGER_TABLE: outcomes,
        }
    )
    return warehouse[BATCH_LEDGER_TABLE]
