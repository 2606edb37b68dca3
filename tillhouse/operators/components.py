"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge
count never grows, and the number of iterations is polylogarithmic in the size of a component.
Each step is a per-node minimum and a join, so no task collects the neighbours of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's lowest neighbour, if it has a lower one."""
    lowest_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    return skew_join(edges, lowest_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low", "moved OR lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its lowest neighbour."""
    relinked_edges = skew_join(edges, _lowest_neighbours(edges), ["high"]).selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low", "low <> lowest AS moved"
    )
    return relinked_edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` in an edge list to its ``component``, identified by the component's smallest node.

    The smallest node of each component is omitted from the result.
    """
    edges = df.where(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    while True:
        edges = materialize(_large_star(_small_star(edges)))
        if edges.where("moved").isEmpty():
            return edges.selectExpr("high AS node", "low AS component")
