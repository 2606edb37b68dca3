"""Bulk-synchronous best-fit bin packing of chunks into fixed-capacity sequences.

Each chunk longer than half the capacity starts its own sequence, since no two such chunks fit together. A sequence's
remaining capacity is its gap. The following steps then repeat until no chunks are pending.

1. Add empty sequences, using a lower bound on the number that the pending chunks need.
2. Range-sort gaps and chunks together by descending size. A chunk's best fit is the nearest preceding gap. When
   chunks compete for a gap, the higher rank takes priority, so gaps and chunks match like parentheses, and a matched
   pair has the same depth in the running total of gaps minus chunks.
3. Partition the rows by that depth. This co-locates each chunk with its matched gap and distributes rows of the same
   size evenly across tasks, however skewed the sizes are.
4. Scan each task's rows in rank order, updating a gap after each assignment so that it can hold many small chunks
   in one iteration. A chunk that fits no gap stays pending until the next iteration.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tokens import SEQUENCE_TOKENS
from tillhouse.llm.workers import columns_except, ship_library
from tillhouse.operators.numbering import rank_with_running_total
from tillhouse.sources.scratch import materialize

SWEEP_ROWS = 20_000

# Gaps and chunks share one state schema. ``id`` is the chunk ID for a chunk and the sequence ID for a gap.
_GAP, _WAITING, _PLACED = 0, 1, 2
_STATE_SCHEMA = "kind bigint, id bigint, size bigint, sequence_id bigint, offset bigint"


def _to_state_rows(
    df: DataFrame, kind: str | int, id_expr: str, size: str | int
) -> DataFrame:
    return df.selectExpr(
        f"bigint({kind}) AS kind", f"{id_expr} AS id", f"bigint({size}) AS size"
    )


def _assign_best_fit(capacity: int, rows: pa.Table) -> pa.Table:
    """Assign each chunk, in rank order, to the smallest gap that fits it."""
    gap_sizes: list[int] = []
    sequences_by_gap: dict[int, list[int]] = defaultdict(list)
    result = []

    def add_gap(sequence_id: int, gap: int) -> None:
        if gap and not sequences_by_gap[gap]:
            insort(gap_sizes, gap)
        sequences_by_gap[gap].append(sequence_id)

    ranked = rows.sort_by("rank")
    for kind, row_id, size in zip(
        *(ranked[name].to_numpy().tolist() for name in ("kind", "id", "size"))
    ):
        if kind == _GAP:
            add_gap(row_id, size)
        elif (index := bisect_left(gap_sizes, size)) == len(gap_sizes):
            result.append((_WAITING, row_id, size, 0, 0))
        else:
            gap = gap_sizes[index]
            sequence_id = sequences_by_gap[gap].pop()
            if not sequences_by_gap[gap]:
                del gap_sizes[index]
            result.append((_PLACED, row_id, size, sequence_id, capacity - gap))
            add_gap(sequence_id, gap - size)
    result += [
        (_GAP, sequence_id, gap, 0, 0)
        for gap in gap_sizes
        for sequence_id in sequences_by_gap[gap]
    ]
    return pa.table(
        list(np.array(result, np.int64).T),
        names=["kind", "id", "size", "sequence_id", "offset"],
    )


def _min_new_sequences(
    gap_counts: np.ndarray, chunk_counts: np.ndarray, capacity: int
) -> int:
    """Return a lower bound on the new sequences needed, given size histograms of gaps and pending chunks.

    Chunks of size >= n fit only gaps of size >= n, which bounds both the tokens and the chunks those gaps can hold.
    """
    sizes = np.arange(capacity + 1)
    excess_tokens = np.cumsum(((chunk_counts - gap_counts) * sizes)[::-1]).max()
    cum_chunks, cum_gaps = (
        np.cumsum(counts[::-1])[::-1] for counts in (chunk_counts, gap_counts)
    )
    count_bounds = [
        (cum_chunks[n] - cum_gaps[n::n].sum()) / (capacity // n)
        for n in np.flatnonzero(chunk_counts)
    ]
    return math.ceil(max(0, excess_tokens / capacity, *count_bounds))


def _place_pieces(state: DataFrame, capacity: int, sweep_rows: int) -> DataFrame:
    """Iterate until every chunk is placed. Only counts by size are collected to the driver."""
    spark = state.sparkSession
    placements = [
        state.selectExpr("id", "id AS sequence_id", "size AS offset").limit(0)
    ]
    n_created = 0
    while True:
        counts = np.zeros((2, capacity + 1), np.int64)
        for kind, size, count in state.groupBy("kind", "size").count().collect():
            counts[kind, size] = count
        if not counts[_WAITING].any():
            return reduce(DataFrame.union, placements)
        n_new = _min_new_sequences(counts[_GAP], counts[_WAITING], capacity)
        new_gaps = _to_state_rows(
            spark.range(n_created, n_created + n_new, 1, n_new // sweep_rows + 1),
            _GAP,
            "2 * id + 1",
            capacity,
        )
        n_created += n_new
        min_size = int(np.flatnonzero(counts[_WAITING])[0])
        events = (
            state.where(F.col("size") >= min_size)
            .union(new_gaps)
            .withColumn("step", 1 - 2 * F.col("kind"))
        )
        ranked = rank_with_running_total(
            events, [F.desc("size"), "kind", "id"], "step", "rank", "open_gaps"
        )
        n_buckets = math.ceil((counts[:, min_size:].sum() + n_new) / sweep_rows)
        bucketed = ranked.select(
            F.pmod(F.col("open_gaps") + F.col("kind"), n_buckets).alias("lane"),
            "rank",
            *state.columns,
        )
        updated = materialize(
            bucketed.groupBy("lane").applyInArrow(
                lambda rows: _assign_best_fit(capacity, rows), _STATE_SCHEMA
            )
        )
        placements.append(
            updated.where(F.col("kind") == _PLACED).select(
                "id", "sequence_id", "offset"
            )
        )
        state = updated.where(F.col("kind") != _PLACED).select(state.columns)


def pack(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, sweep_rows: int = SWEEP_ROWS
) -> DataFrame:
    """Pack rows by ``length``, adding ``sequence_id`` and ``offset``. Chunks in a sequence are contiguous from 0.

    ``sweep_rows`` is the approximate number of rows per task. The iterations shuffle only IDs and sizes. Other columns
    are shuffled once, and only for chunks of at most half the capacity.

    Duplicate rows and rows of equal length are packed as separate chunks. Rows whose length is null, below 1 or above
    ``capacity`` are kept with a null ``sequence_id`` and ``offset``. Empty input produces empty output, and existing
    output columns are overwritten.
    """
    ship_library(chunks.sparkSession)
    length = F.col("length").cast("bigint")
    indexed = materialize(
        chunks.select(
            F.struct(*columns_except(chunks, ["sequence_id", "offset"])).alias("row"),
            (2 * F.monotonically_increasing_id()).alias("id"),
            F.when(length.between(1, capacity), length).alias("size"),
        )
    )
    is_small = f"size <= {capacity // 2}"
    large_or_invalid = indexed.where(f"NOT {is_small} OR size IS NULL")
    state = _to_state_rows(
        indexed.where(F.col("size") < capacity),
        is_small,
        "id",
        f"if({is_small}, size, {capacity} - size)",
    )
    packed_small = indexed.where(is_small).join(
        _place_pieces(state, capacity, sweep_rows), "id"
    )
    preassigned = large_or_invalid.selectExpr(
        "row",
        "if(size > 0, id, NULL) AS sequence_id",
        "if(size > 0, 0L, NULL) AS offset",
    )
    return preassigned.union(packed_small.select(preassigned.columns)).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated token ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            chunks["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )
