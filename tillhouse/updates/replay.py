"""Replay a full update log with exactly the same result as sequential execution.

A request's *step* is its position in time order. It depends on earlier steps in three ways: they determine
which rows it matches (``replay_rows``), the value of the other column in a cross-column rule or composite key
(``guarded_writes``), and which key values exist (``replay_keys``). Instead of running requests sequentially,
the replay iterates to a fixed point. Each iteration validates all requests in parallel, each against the
history that the previous iteration computed for the preceding steps.

The earliest incorrect step always sees a correct history, so the iteration converges, and only to the
sequential result. The iteration count depends on the longest chain of cross-row dependencies between
requests, not on the length of the log. Conflicting renames form the longest chains, so they are resolved
up front (``replay_names``). Each iteration recomputes only the cohorts whose requests or ``vetoed`` flags changed.

Only requests that update a column read by some check take part in the iteration. For the rest, match counts
and the latest value per row are computed without joining each request to its rows. During iteration, requests
are validated against each cohort's worst-case values, and only the final writes are applied to individual rows.
Key updates are the exception: they must be checked against each distinct row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.guarded_writes import fold_guarded_writes
from tillhouse.operators.intervals import interval_join
from tillhouse.operators.joins import semi_join, anti_join, skew_join
from tillhouse.operators.merge import union_all
from tillhouse.operators.numbering import number_rows
from tillhouse.parallel import in_parallel
from tillhouse.schema import LINES, MARGIN_OVERFLOW, TABLES, Table
from tillhouse.sources.inputs import literal_rows, no_rows, read_input
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.warehouse import Tables, Warehouse
from tillhouse.updates.addressing import (
    ADDRESS_COLUMNS,
    IS_RUNNABLE,
    REQUEST_TYPE_COLUMNS,
    ColumnsInUse,
)
from tillhouse.updates.replay_keys import KeyChecker, keys_involved
from tillhouse.updates.replay_names import check_name_conflicts
from tillhouse.updates.replay_rows import (
    END_OF_LOG,
    MutableRows,
    get_changed_cohorts,
    get_latest_unread_writes,
    find_mutable_rows,
    count_matched_rows,
    build_initial_intervals,
    apply_writes_to_intervals,
    apply_updates,
)
from tillhouse.updates.requests import (
    REQUEST_ORDER_COLUMNS,
    add_rule_violation,
    check_foreign_keys,
    pair_rule,
    parse_requests,
    select_status_columns,
    with_outcome,
)

LEDGER_TABLE = "replay_statuses"
# Watermark that stores the timestamp and ID of the last replayed request.
REPLAYED_UNTIL = "replayed_until"


class LateRequestError(ValueError):
    """Raised when a new request precedes an already replayed request and could change its outcome."""


def _targets_affecting_keys(in_use: ColumnsInUse) -> set[tuple[Table, str]]:
    """Return the targets that involve a key or can transitively change which rows a key update matches."""
    targets = {target for target in in_use.targets if any(keys_involved(*target))}
    while True:
        dependencies = {
            (table, key_column)
            for table, key_column, column in in_use.shapes
            if (table, column) in targets
        }
        if (LINES, "profit_margin") in dependencies:
            dependencies |= {(LINES, column) for column in MARGIN_OVERFLOW.columns}
        if dependencies <= targets:
            return targets
        targets |= dependencies


def _describe_request_types(spark: SparkSession, in_use: ColumnsInUse) -> DataFrame:
    """Build a lookup table of schema metadata for each request type.

    Each row gives the column pair used in the fold, whether any check reads the target column, the key
    constraint (if any) that a multi-row match always violates, and whether rows may need individual tracking.
    """
    rows = []
    key_targets = _targets_affecting_keys(in_use)
    for table, key_column, column in in_use.shapes:
        rule = pair_rule(table)
        rule = rule if rule and column in rule.columns else None
        pair = (
            rule.columns
            if rule
            else table.unique if column in table.unique else (column,)
        )
        has_keys = any(keys_involved(table, column))
        is_read = bool(rule) or has_keys or (table, column) in in_use.keys
        one_row_rules = (
            name
            for name, key in table.keys.items()
            if column in key and set(key) <= {column, key_column}
        )
        metadata = (
            pair[0],
            pair[-1],
            rule and rule.name,
            has_keys,
            is_read,
            next(one_row_rules, None),
        )
        rows.append(
            (table.name, key_column, column, *metadata, (table, column) in key_targets)
        )
    return literal_rows(
        spark,
        rows,
        "table_name string, primary_key_column string, column_to_update string, first_column string, "
        "second_column string, pair_rule string, has_keys boolean, is_read boolean, one_row_rule string, "
        "needs_members boolean",
    )


def _is_stale_write_sql(first: str, second: str, prefix: str = "") -> str:
    """Build a SQL predicate for writes that look up rows by the pair's other column, which no longer matches.

    Such a match can only come from a stale interval. Counting its conflict would affect all rows at the address.
    """
    return f"({prefix}other_cell IS NOT NULL AND NOT {prefix}other_cell <=> if({prefix}sets_first, {second}, {first}))"


def _conflict_sql() -> str:
    """Combine all cross-column rules into one SQL predicate on string values that also rejects stale writes."""
    cases = []
    for table in TABLES.values():
        if rule := pair_rule(table):
            casts = {
                c: f"cast({{{i}}} AS {table.types[c]})"
                for i, c in enumerate(rule.columns)
            }
            cases.append(f"WHEN '{rule.columns[0]}' THEN {rule.broken(**casts)}")
    return f"CASE first_column {' '.join(cases)} END OR " + _is_stale_write_sql(
        "{0}", "{1}", "write."
    )


def _multi_row_addresses(intervals: DataFrame) -> DataFrame:
    """Return the addresses where multiple rows remain for the entire log."""
    full_span = intervals.where(f"since = 0 AND until = {END_OF_LOG}")
    return (
        full_span.groupBy(ADDRESS_COLUMNS)
        .agg(F.sum("copies").alias("copies"))
        .where("copies > 1")
        .select(ADDRESS_COLUMNS)
    )


def _drop_ambiguous_requests(requests: DataFrame, intervals: DataFrame) -> DataFrame:
    """Drop requests that must match a single row but whose address always matches several.

    These requests always fail, so joining them to every row of a hot key would be wasted work.
    """
    ambiguous_addresses = _multi_row_addresses(intervals)
    single_row_requests = anti_join(
        requests.where("one_row_rule IS NOT NULL"),
        ambiguous_addresses,
        ADDRESS_COLUMNS,
        keyed=True,
    )
    return requests.where("one_row_rule IS NULL").union(single_row_requests)


def _build_match_candidates(mutable_rows: MutableRows) -> DataFrame:
    """Return the match candidates: cohort members for ``has_keys`` requests, and whole cohorts otherwise."""
    cohorts = mutable_rows.cohorts.selectExpr(
        "row_id", "false AS has_keys", "row_id AS subject_id", "copies", "cells"
    )
    return cohorts.union(
        mutable_rows.members.selectExpr(
            "row_id", "true", "member_id", "copies", "cells"
        )
    )


def _build_matched_writes(
    requests: DataFrame,
    intervals: DataFrame,
    mutable_rows: MutableRows,
    step_results: DataFrame,
    last_step: int,
) -> DataFrame:
    """Build one write per request and matched candidate, in the schema ``fold_guarded_writes`` expects.

    Key updates are marked ``vetoed`` until an iteration validates them. Most invalid key updates
    already fail against the initial rows, so they never affect later steps.
    """
    requests = _drop_ambiguous_requests(requests, intervals).join(
        step_results.select("step", "vetoed"), "step", "left"
    )
    matched = interval_join(requests, intervals, ADDRESS_COLUMNS, "step", last_step)
    matched = matched.withColumnRenamed("copies", "cohort_copies")
    return skew_join(
        matched, _build_match_candidates(mutable_rows), ["row_id", "has_keys"]
    ).selectExpr(
        *(
            "subject_id",
            "first_column",
            "step",
            "table_name",
            "column_to_update",
            "value",
            "copies",
            "pair_rule",
        ),
        *("row_id", "cohort_copies"),
        "column_to_update = first_column AS sets_first",
        "coalesce(name_is_taken, vetoed, has_keys) AS vetoed",
        """if(
            pair_rule IS NOT NULL AND primary_key_column = if(sets_first, second_column, first_column), key, NULL
        ) AS other_cell""",
        "struct(cells[first_column] AS first, cells[second_column] AS second) AS opening",
    )


def _evaluate_steps(attempts: DataFrame, key_violations: DataFrame) -> DataFrame:
    """Return each step's violation (``fault``) and whether to mark it ``vetoed`` for the next fold.

    A conflict in all of a step's rows needs no flag, because the fold detects it sooner on its own.
    """
    attempts = attempts.where(
        f"NOT {_is_stale_write_sql('after.first', 'after.second')}"
    )
    conflicts = attempts.groupBy("step", "pair_rule").agg(
        F.max("conflicts").alias("in_some"), F.min("conflicts").alias("in_all")
    )
    key_violations = key_violations.groupBy("step").agg(
        F.min("key_fault").alias("key_fault")
    )
    return conflicts.join(key_violations, "step", "left").selectExpr(
        "step",
        "coalesce(key_fault, if(in_some, pair_rule, NULL)) AS fault",
        "key_fault IS NOT NULL OR (in_some AND NOT in_all) AS vetoed",
    )


def _symmetric_difference(
    left: DataFrame, right: DataFrame, columns: list[str]
) -> DataFrame:
    """Return the values of ``columns`` found in exactly one input. Both inputs must be unique on ``columns``."""
    return (
        left.select(columns)
        .union(right.select(columns))
        .groupBy(columns)
        .count()
        .where("count = 1")
    )


def _filter_to_cohorts(df: DataFrame, cohorts: DataFrame | None) -> DataFrame:
    """Filter to the given cohorts, or return all rows if ``cohorts`` is None."""
    return df if cohorts is None else semi_join(df, cohorts, ["row_id"], keyed=True)


def _replace_cohort_rows(
    df: DataFrame | None, cohorts: DataFrame | None, new_rows: DataFrame
) -> DataFrame:
    """Replace the rows of the given cohorts (all rows if None) with ``new_rows``, flagged with ``is_new``."""
    new_rows = new_rows.withColumn("is_new", F.lit(True))
    if cohorts is not None:
        new_rows = new_rows.unionByName(
            anti_join(df, cohorts, ["row_id"], keyed=True).withColumn(
                "is_new", F.lit(False)
            )
        )
    return materialize(new_rows)


def _iterate_to_fixed_point(
    tables: Tables, requests: DataFrame, mutable_rows: MutableRows, in_use: ColumnsInUse
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Iterate until convergence. Returns the step results, writes and validity intervals.

    A cohort is *dirty* if it was just folded, if the result of one of its steps changed, or if other rows at
    its address determine whether a request is dropped as ambiguous. Only dirty cohorts are matched again, and only
    the *stale* ones among them, whose matches changed, are folded again.
    """
    spark = requests.sparkSession
    checker = KeyChecker(spark, tables, in_use.targets)
    step_results = no_rows(spark, "step bigint, fault string, vetoed boolean")
    intervals = new_intervals = initial_intervals = materialize(
        build_initial_intervals(mutable_rows, in_use)
    )
    ambiguous_addresses = materialize(
        _multi_row_addresses(
            semi_join(
                initial_intervals,
                requests.where("one_row_rule IS NOT NULL"),
                ADDRESS_COLUMNS,
            )
        )
    )
    last_step = requests.agg(F.max("step")).first()[0] or 0
    requests = requests.join(
        check_name_conflicts(tables, requests, in_use), "step", "left"
    )
    attempts = writes = dirty_cohorts = stale_cohorts = None
    while True:
        matches = materialize(
            _build_matched_writes(
                requests, new_intervals, mutable_rows, step_results, last_step
            )
        )
        if attempts is not None:
            changed_matches = _symmetric_difference(
                matches,
                _filter_to_cohorts(attempts, dirty_cohorts),
                ["row_id", "step", "subject_id", "vetoed"],
            )
            stale_cohorts = materialize(changed_matches.select("row_id").distinct())
            if stale_cohorts.isEmpty():
                return step_results, writes, intervals
        folded = fold_guarded_writes(
            _filter_to_cohorts(matches, stale_cohorts),
            ["subject_id", "first_column"],
            ["step"],
            _conflict_sql(),
        )
        attempts = _replace_cohort_rows(attempts, stale_cohorts, folded)
        previous_results = step_results
        step_results = materialize(_evaluate_steps(attempts, checker.faults(attempts)))
        if stale_cohorts is not None:
            changed_attempts = semi_join(
                attempts,
                _symmetric_difference(
                    step_results, previous_results, step_results.columns
                ),
                ["step"],
                keyed=True,
            )
            dirty_sources = (
                stale_cohorts,
                changed_attempts,
                semi_join(intervals, ambiguous_addresses, ADDRESS_COLUMNS, keyed=True),
            )
            dirty_cohorts = materialize(
                union_all(df.select("row_id") for df in dirty_sources).distinct()
            )
        cohort_writes = attempts.where(
            "subject_id = row_id AND NOT conflicts"
        ).withColumn("copies", F.col("cohort_copies"))
        writes = anti_join(
            cohort_writes, step_results.where("fault IS NOT NULL"), ["step"], keyed=True
        )
        updated_intervals = _replace_cohort_rows(
            intervals,
            dirty_cohorts,
            apply_writes_to_intervals(
                _filter_to_cohorts(initial_intervals, dirty_cohorts),
                _filter_to_cohorts(writes, dirty_cohorts),
                in_use,
            ),
        )
        intervals = updated_intervals.drop("is_new")
        new_intervals = updated_intervals.where("is_new").drop("is_new")


def replay(tables: Tables, log: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Replay a log in time order. Returns the updated target tables and a status per request."""
    spark = log.sparkSession
    parsed = number_rows(parse_requests(log), REQUEST_ORDER_COLUMNS, "step")
    in_use = ColumnsInUse.of(parsed.where(IS_RUNNABLE))
    requests = check_foreign_keys(
        parsed, tables, [parent for parent in in_use.parents if parent.has_identity]
    )
    requests = materialize(
        skew_join(
            requests,
            _describe_request_types(spark, in_use),
            REQUEST_TYPE_COLUMNS,
            "left",
        )
    )
    runnable_requests = requests.where(IS_RUNNABLE)
    eligible_requests = runnable_requests.where("rule_fault IS NULL")
    mutable_rows = find_mutable_rows(tables, runnable_requests, in_use)

    step_results, writes, intervals = _iterate_to_fixed_point(
        tables, eligible_requests.where("is_read"), mutable_rows, in_use
    )
    match_counts, unread_writes = in_parallel(
        spark,
        lambda: count_matched_rows(runnable_requests, intervals),
        lambda: get_latest_unread_writes(
            eligible_requests.where("NOT is_read"), intervals
        ),
    )
    changed_cohorts = materialize(
        get_changed_cohorts(mutable_rows, writes, unread_writes)
    )
    target_tables = dict.fromkeys(table for table, _ in in_use.targets)
    updated_tables = {
        table.name: apply_updates(table, mutable_rows, changed_cohorts)
        for table in target_tables
    }

    checked = requests.join(step_results, "step", "left").join(
        match_counts, "step", "left"
    )
    checked = add_rule_violation(
        checked, F.expr("coalesce(if(matched_rows > 1, one_row_rule, NULL), fault)")
    )
    return updated_tables, select_status_columns(with_outcome(checked))


def _log_bounds(log: DataFrame) -> list[list]:
    """Return the log's first and last [timestamp, request ID] in watermark format, or [] for an empty log."""
    bounds = log.agg(
        F.min(F.struct(*REQUEST_ORDER_COLUMNS)), F.max(F.struct(*REQUEST_ORDER_COLUMNS))
    ).first()
    return [
        [bound.requested_at.isoformat(timespec="microseconds"), bound.request_id]
        for bound in bounds
        if bound
    ]


def replay_update_log(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay every request across all tables, including key updates and lookups by non-unique keys.

    Tables and statuses are committed together, and requests that already have a status are skipped.
    If a new request precedes one of those, the job raises ``LateRequestError`` and changes
    nothing. Returns the outcome, matched row count and status message of every request.
    """
    warehouse = Warehouse(spark, target, source)
    log = read_input(spark, source, "update_request")
    if LEDGER_TABLE in warehouse:
        log = anti_join(log, warehouse[LEDGER_TABLE], ["request_id"], keyed=True)
    positions = [
        *filter(None, [warehouse.marks.get(REPLAYED_UNTIL)]),
        *_log_bounds(log),
    ]
    if positions != sorted(positions):
        raise LateRequestError(
            f"Request {positions[1][1]} of {positions[1][0]} comes before request {positions[0][1]}, which has been replayed. "
            "Replay the whole log into a new target."
        )
    with scratch_scope(spark):
        updated_tables, new_statuses = replay(warehouse, log)
        watermarks = {REPLAYED_UNTIL: max(positions, default=None)}
        warehouse.commit(
            replace=updated_tables,
            append={LEDGER_TABLE: new_statuses},
            marks=watermarks,
        )
    return warehouse[LEDGER_TABLE]
