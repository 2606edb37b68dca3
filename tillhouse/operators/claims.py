"""First-come, first-served allocation, where each claimant gets all of its resources or none.

A claimant loses if an earlier winning claimant has claimed one of its resources. Claimants at the head of
all their queues win immediately and everyone queued behind them loses, which eliminates most long queues.
The remaining claims form independent connected components, which are resolved in parallel. Order matters
within a component, so a chain of overlapping claimants is inherently sequential.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import anti_join, skew_join
from tillhouse.sources.scratch import materialize


def _contested_claim_queues(claims: DataFrame) -> DataFrame:
    """Return claims on resources with multiple claimants, adding each resource's first claimant as ``head``."""
    queue_heads = claims.groupBy("resource").agg(
        F.min("claimant").alias("head"), F.count("*").alias("length")
    )
    return skew_join(
        claims, queue_heads.where("length > 1").drop("length"), ["resource"]
    )


def _claimants_blocked_by_winners(queues: DataFrame) -> DataFrame:
    waiting_claims = queues.where("claimant <> head")
    return anti_join(
        waiting_claims, waiting_claims.selectExpr("claimant AS head"), ["head"]
    ).select("claimant")


def _resolve_component_claims(queues: DataFrame) -> DataFrame:
    """Find losers by streaming claims in order. A task stores only its current component's allocated resources."""

    def find_losers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = (None, None)
        allocated = set()
        requested = []
        has_lost = False
        for batch in batches:
            loser_mask = []
            for component, claimant, resource in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                if (component, claimant) != current_key:
                    if component != current_key[0]:
                        allocated.clear()
                    elif not has_lost:
                        allocated.update(requested)
                    current_key = (component, claimant)
                    requested = []
                    has_lost = False
                requested.append(resource)
                loser_mask.append(resource in allocated and not has_lost)
                has_lost |= loser_mask[-1]
            yield batch.select(["claimant"]).filter(pa.array(loser_mask, pa.bool_()))

    components = connected_components(queues, "claimant", "head").withColumnRenamed(
        "node", "claimant"
    )
    claims = skew_join(queues, components, ["claimant"], "left").select(
        F.coalesce("component", "claimant").alias("component"),
        "claimant",
        F.to_json("resource").alias("resource"),
    )
    sorted_claims = claims.repartition("component").sortWithinPartitions(
        "component", "claimant"
    )
    return sorted_claims.mapInArrow(
        find_losers, claims.select("claimant").schema.toNullable()
    )


def losing_claimants(
    claims: DataFrame, claimant_col: str, resource_cols: Sequence[str]
) -> DataFrame:
    """Return the losing claimants. ``claims`` must have one row per claimant and resource."""
    claims = claims.select(
        F.col(claimant_col).alias("claimant"),
        F.struct(*resource_cols).alias("resource"),
    )
    queues = materialize(_contested_claim_queues(claims))
    losers = materialize(_claimants_blocked_by_winners(queues).distinct())
    contested = materialize(
        _contested_claim_queues(
            anti_join(queues.drop("head"), losers, ["claimant"], keyed=True)
        )
    )
    return losers.union(_resolve_component_claims(contested)).withColumnRenamed(
        "claimant", claimant_col
    )
