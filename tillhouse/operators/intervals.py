"""Point-in-interval range joins that avoid a per-key cross join.

Each interval is decomposed into aligned segment tree cells, at most two per power-of-two width. A point falls in
exactly one cell of each width, so an equi-join on cells returns each matching pair once, with no false positives.
Joining on cells also distributes a hot key across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join

_CELL = ["_level", "_cell"]


def _covering_cells(max_point: int) -> Column:
    """Return the cells covering the interval ``(since, _end]``. The full range needs only the root cell."""

    def cell_sql(level: str | int, index: str | int) -> str:
        return f"named_struct('_level', {level}, '_cell', bigint({index}))"

    def siblings_sql(bound: str, side: int) -> str:
        """Build SQL for the siblings of cells on ``side``, from ``bound`` up to the bounds' lowest common ancestor."""
        predicate = (
            f"shiftright(since ^ _end, n + 1) > 0 AND getbit({bound}, n) = {side}"
        )
        return f"transform(filter(sequence(0, {root_level}), n -> {predicate}), n -> {cell_sql('n', f'shiftright({bound}, n) ^ 1')})"

    root_level = max_point.bit_length()
    cover_sql = f"concat({siblings_sql('since', 0)}, {siblings_sql('_end', 1)}, array({cell_sql(0, '_end')}))"
    return F.expr(
        f"if(since = 0 AND _end = {max_point}, array({cell_sql(root_level, 0)}), {cover_sql})"
    )


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    on: Sequence[str],
    point_col: str,
    max_point: int,
) -> DataFrame:
    """Inner join on equal keys and ``since < point_col <= until``, where all three columns are bigint.

    Points must be between 1 and ``max_point`` inclusive, and ``since`` must be non-negative.
    """
    clipped = intervals.withColumn("_end", F.least("until", F.lit(max_point))).where(
        "since < _end"
    )
    cells = clipped.select(*intervals.columns, F.inline(_covering_cells(max_point)))
    levels = cells.groupBy(*on).agg(F.collect_set("_level").alias("_levels"))
    probes = skew_join(points, levels, on).select(
        *points.columns, F.explode("_levels").alias("_level")
    )
    probes = probes.withColumn("_cell", F.expr(f"shiftright({point_col}, _level)"))
    return skew_join(probes, cells, [*on, *_CELL]).drop(*_CELL)
