"""Weighted source mixing using a multivariate hypergeometric splitting tree.

Each source's documents are concatenated in random order and repeated as needed to reach its target. The document that
would exceed the target is replaced with shorter ones, and the sequence is split into blocks of roughly equal size.

The exact block quotas are then split along a binary tree over the output shards: each node samples the blocks for its
left subtree without replacement. This is equivalent to a global shuffle of the blocks (Sanders et al., "Efficient
Random Sampling", 2018) but requires no communication between shards. Each shard gets a disjoint range of slots per
source, maps them to blocks with a permutation, and shuffles its rows locally.
"""

import math
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.words import hash_tuples, concat_ranges, word_count
from tillhouse.llm.workers import columns_except, ship_library
from tillhouse.operators.numbering import rank_with_running_total
from tillhouse.parallel import task_count
from tillhouse.sources.inputs import literal_rows
from tillhouse.sources.scratch import materialize

Source = str | None

MAX_EPOCHS = 3
MAX_SOURCES = 100_000
BLOCK_WORDS = 2_048
SHARD_WORDS = 2_000_000

# NumPy's sampler requires a population below one billion, so the block size grows to stay within this limit.
_MAX_BLOCKS = 500_000_000


def collect_source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    """Return the total ``size`` per ``source``, with sources sorted by code point and nulls last.

    Mixes are configured per source, so a ``ValueError`` is raised if there are more than ``MAX_SOURCES``.
    """
    totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"))
        .orderBy(F.asc_nulls_last("source"))
    )
    sizes = dict(totals.limit(MAX_SOURCES + 1).collect())
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"A mix may have {MAX_SOURCES} sources; group them more coarsely"
        )
    return sizes


def allocate_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: int,
    max_epochs: int = MAX_EPOCHS,
) -> dict[Source, float]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size and redistributing excess."""
    shares = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, 0.0)
    budget = Fraction(total)
    weight_sum = sum(shares.values())
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        target = min(budget * shares[source] / weight_sum, max_epochs * sizes[source])
        targets[source], budget, weight_sum = (
            float(target),
            budget - target,
            weight_sum - shares[source],
        )
    return targets


def shard_slots(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the splitting tree to ``shard`` and return its slot offset and slot count for each source."""
    offsets = np.zeros_like(quotas)
    low = 0
    high = n_shards
    while high - low > 1:
        middle = (low + high) // 2
        sample_size = int(quotas.sum()) * (middle - low) // (high - low)
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, sample_size)
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            offsets = offsets + left_quotas
            quotas = quotas - left_quotas
            low = middle
    return offsets, quotas


def permute(slots: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Apply a keyed permutation of ``range(size)`` to each slot, using a Feistel network with cycle walking."""
    values = slots.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    radix = np.ceil(np.sqrt(sizes)).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        left, right = np.divmod(values[pending], radix[pending])
        for round_index in range(4):
            round_hash = (
                hash_tuples(
                    [keys[pending], np.uint64(round_index), right], len(pending)
                )
                % radix[pending]
            )
            left, right = right, (left + round_hash) % radix[pending]
        values[pending] = left * radix[pending] + right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, n_shards: int, seed: int
) -> DataFrame:
    """Return the ``shard`` assigned to each ``block`` of each source."""

    def sample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets, counts = shard_slots(quotas, n_shards, shard, seed)
            sources = np.repeat(np.arange(len(quotas)), counts)
            keys = hash_tuples([np.uint64(seed), sources.view(np.uint64)], len(sources))
            blocks = permute(concat_ranges(offsets, counts), quotas[sources], keys)
            yield pa.record_batch(
                [sources, blocks, np.full(len(blocks), shard)],
                ["source_no", "block", "shard"],
            )

    ship_library(spark)
    shard_ids = spark.range(0, n_shards, 1, min(n_shards, task_count(spark)))
    return shard_ids.mapInArrow(
        sample_blocks, "source_no bigint, block bigint, shard bigint"
    )


def _select_top_up_rows(base_plan: DataFrame, max_epochs: int) -> DataFrame:
    """Select extra samples to fill each source's gap to its target; return their midpoints (``middles``) by ``rank``.

    Documents that fit within the gap are preferred, with ties broken by fewest times sampled, then by smallest size.
    """
    gaps = base_plan.groupBy("source_no").agg(
        F.expr("max(target) - sum(takes * size) AS gap")
    )
    eligible = base_plan.join(F.broadcast(gaps), "source_no").where(
        f"takes < {max_epochs} AND size > 0 AND size < 2 * gap"
    )
    epochs = f"explode(sequence(takes, {max_epochs - 1})) AS epoch"
    candidates = eligible.selectExpr(
        "source_no", "rank", "size", "target", "gap", epochs
    )
    sort_keys = ["source_no", F.expr("size > gap"), "epoch", "size", "rank"]
    ranked = rank_with_running_total(candidates, sort_keys, "size", "turn", "end")
    starts = ranked.groupBy("source_no").agg(F.expr("min(end - size) AS start"))
    with_excess = ranked.join(F.broadcast(starts), "source_no").withColumn(
        "over", F.expr("end - start - size / 2 - gap")
    )
    return materialize(
        with_excess.where("over < 0")
        .groupBy("rank")
        .agg(F.expr("collect_list(target + over) AS middles"))
    )


def plan_mix(
    doc_sizes: DataFrame,
    weights: Mapping[Source, float],
    total: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    seed: int = 0,
) -> DataFrame:
    """Plan which ``measure_documents`` rows to sample for a mix of ``total`` words (default: the corpus size).

    Each row gets a unique ``rank``, its ``source_size`` and its source's ``target``. A row appears once each time it
    is sampled, with a ``shard`` and a random sort ``position`` within it. Unsampled rows appear once with a null shard.
    Documents are never split. Each source is within half a document of its target, or within half a short document if
    it has enough short ones.
    """
    spark = doc_sizes.sparkSession
    sizes = collect_source_sizes(doc_sizes)
    targets = allocate_targets(
        sizes, weights, sum(sizes.values()) if total is None else total, max_epochs
    )
    block_words = max(block_words, math.ceil(sum(targets.values()) / _MAX_BLOCKS))
    quotas = np.array(
        [math.ceil(target / block_words) for target in targets.values()], np.int64
    )
    n_shards = max(1, math.ceil(sum(targets.values()) / shard_words))
    sources = literal_rows(
        spark,
        list(
            zip(
                sizes,
                range(len(sizes)),
                sizes.values(),
                targets.values(),
                accumulate(sizes.values(), initial=0),
            )
        ),
        "name string, source_no bigint, source_size bigint, target double, source_start bigint",
    )
    enriched = doc_sizes.join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
    ).drop("name")
    sort_keys = ["source_no", F.xxhash64("key", F.lit(seed)), "key"]
    ranked = rank_with_running_total(enriched, sort_keys, "size", "rank", "end")
    sample_count = "if(size > 0, floor((target - (end - source_start)) / source_size) + 1, 0) AS takes"
    base_plan = materialize(ranked.selectExpr("*", sample_count))
    midpoints = "transform(array_repeat(end - source_start - size / 2, int(takes)), (at, n) -> at + n * source_size)"
    with_top_ups = base_plan.join(
        _select_top_up_rows(base_plan, max_epochs), "rank", "left"
    )
    samples = with_top_ups.selectExpr(
        "*", f"explode_outer(concat({midpoints}, coalesce(middles, array()))) AS middle"
    )
    with_blocks = samples.withColumn(
        "block", F.coalesce(F.floor(F.col("middle") / block_words), -F.col("rank"))
    )
    with_shards = with_blocks.join(
        materialize(_assign_blocks_to_shards(spark, quotas, n_shards, seed)),
        ["source_no", "block"],
        "left",
    )
    position = F.xxhash64("source_no", "middle", F.lit(seed)).alias("position")
    return with_shards.select(
        *doc_sizes.columns, "rank", "source_size", "target", "shard", position
    )


def _with_row_key(docs: DataFrame) -> DataFrame:
    row = F.struct(*columns_except(docs, ["shard", "position"]))
    return docs.select(row.alias("row"), F.unhex(F.md5(F.to_json(row))).alias("key"))


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return a narrow planning table of each row's ``doc_id``, ``source``, ``size`` in words and digest (``key``)."""
    source = F.col("row.source").cast("string").alias("source")
    return materialize(
        _with_row_key(docs).select(
            "row.doc_id", source, word_count("row.text").alias("size"), "key"
        )
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the rows sampled by ``plan``, including repeats, one partition per ``shard`` sorted by ``position``."""
    samples = plan.where("shard IS NOT NULL").select("key", "shard", "position")
    # Aggregate by shard so that a heavily duplicated key contributes only a few rows to the join.
    aggregated = materialize(
        samples.groupBy("key", "shard").agg(
            F.collect_list("position").alias("positions")
        )
    )
    n_shards = 1 + (aggregated.agg(F.max("shard")).first()[0] or 0)
    sampled_docs = aggregated.join(_with_row_key(docs).dropDuplicates(["key"]), "key")
    sharded = sampled_docs.repartitionById(n_shards, F.col("shard").cast("int"))
    mixed = sharded.select("row.*", "shard", F.explode("positions").alias("position"))
    return mixed.sortWithinPartitions("shard", "position")


def mix(docs: DataFrame, weights: Mapping[Source, float], **options) -> DataFrame:
    """Mix rows of ``doc_id``, ``text`` and ``source`` according to ``weights``, passing ``options`` to ``plan_mix``.

    The result depends only on the rows and the seed, not on row order or partitioning. Null is a valid source, and
    sources without a weight are excluded. Null or empty texts have no words and are never sampled; long texts are
    never split. Duplicate rows are treated as separate documents. Empty input produces empty output. Other columns
    are preserved unless they are named ``shard`` or ``position``.
    """
    return apply_mix(docs, plan_mix(measure_documents(docs), weights, **options))
