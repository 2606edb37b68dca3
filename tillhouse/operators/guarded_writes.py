"""Apply ordered writes to two cells that share a constraint, such as an order's two dates.

Whether a write is accepted depends on which earlier writes were, so each key requires a fold. Small
keys are folded in one pass. Large keys are split into chunks and folded in parallel from estimated
initial states. Each chunk's initial state is then updated from the preceding chunks' writes until
the states converge. Every iteration corrects at least one more chunk, and two or three usually
suffice because a few accepted writes overwrite the initial state.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.sequences import Sequences
from tillhouse.sources.scratch import materialize

FOLD_CHUNK_ROWS = 512

_CELLS = ("first", "second")


def _cells_after_write(state: str, write: str) -> list[str]:
    """Return SQL expressions for both cell values after applying a write."""
    return [
        f"if({write}.sets_first, {write}.value, {state}.first)",
        f"if({write}.sets_first, {state}.second, {write}.value)",
    ]


def _running_cell_states(conflict_sql: str) -> Column:
    """Return the state before each write in a chunk and after the last, flagging the cells written so far."""
    current_state = "element_at(states, -1)"
    first, second = _cells_after_write(current_state, "write")
    return F.expr(f"""aggregate(
            writes,
            array(struct(opening.first, opening.second, false AS wrote_first, false AS wrote_second)),
            (states, write) -> array_append(states, CASE
                WHEN write.vetoed OR {conflict_sql.format(first, second)} THEN {current_state}
                ELSE struct(
                    {first} AS first,
                    {second} AS second,
                    {current_state}.wrote_first OR write.sets_first AS wrote_first,
                    {current_state}.wrote_second OR NOT write.sets_first AS wrote_second)
            END))""")


def _propagate_initial_states(
    chunks: DataFrame, key: Sequence[str], conflict_sql: str
) -> DataFrame:
    """Compute each chunk's initial state by fixed-point iteration, starting from its key's stored values."""
    chunk_key = [*key, "chunk"]
    preceding_chunks = (
        Window.partitionBy(*key)
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def get_initial_value(cell: str) -> Column:
        last_written = F.last(
            F.when(F.col(f"closing.wrote_{cell}"), F.col("closing")), True
        ).over(preceding_chunks)
        return (
            F.when(last_written.isNull(), F.col("stored")[cell])
            .otherwise(last_written[cell])
            .alias(cell)
        )

    base_chunks = chunks.withColumnRenamed("opening", "stored")
    initial_states = chunks.select(*chunk_key, "opening")
    while True:
        final_state = F.element_at(_running_cell_states(conflict_sql), -1).alias(
            "closing"
        )
        folded = base_chunks.join(initial_states, chunk_key).select(
            *chunk_key, "stored", "opening", final_state
        )
        updated_states = folded.select(
            *chunk_key,
            F.col("opening").alias("guess"),
            F.struct(*map(get_initial_value, _CELLS)).alias("opening"),
        )
        initial_states = materialize(updated_states)
        if initial_states.where("opening <> guess").isEmpty():
            return base_chunks.join(initial_states, chunk_key).select(chunks.columns)


def fold_guarded_writes(
    writes: DataFrame, key: Sequence[str], order: Sequence[str], conflict_sql: str
) -> DataFrame:
    """Apply each key's writes in ``order``, skipping those that would make its cells conflict.

    Each write has an ``opening`` struct with the key's stored ``first`` and ``second`` values, a new
    ``value``, ``sets_first`` to select the target cell, and ``vetoed`` to reject it unconditionally.
    ``conflict_sql`` is a SQL predicate with a placeholder for each cell, and may reference key columns.

    Returns the writes with the cell values ``before`` each write, the values ``after`` it assuming
    it is accepted, and a ``conflicts`` flag.
    """
    fields = [
        *order,
        *(c for c in writes.columns if c not in (*key, *order, "opening")),
    ]
    sequences = Sequences.of(writes, key, order, FOLD_CHUNK_ROWS)
    chunks = sequences.rows.groupBy(*key, "chunk", "opening").agg(
        F.sort_array(F.collect_list(F.struct(fields))).alias("writes")
    )
    if sequences.has_cuts:
        chunks = materialize(chunks)
        hot_key_chunks = _propagate_initial_states(
            chunks.where("chunk > 0"), key, conflict_sql
        )
        chunks = chunks.where("chunk = 0").unionByName(hot_key_chunks)

    write_states = chunks.withColumn(
        "states", _running_cell_states(conflict_sql)
    ).selectExpr(*key, "inline(arrays_zip(writes, states)) AS (write, state)")
    first, second = _cells_after_write("state", "write")
    return write_states.where("write IS NOT NULL").selectExpr(
        *key,
        "write.*",
        "struct(state.first, state.second) AS before",
        f"struct({first} AS first, {second} AS second) AS after",
        f"({conflict_sql.format(first, second)}) IS TRUE AS conflicts",
    )
