"""Jaccard similarity self-join on word shingles, using MinHash LSH with exact verification.

1. Identical texts are deduplicated into a single node, regardless of the number of copies.
2. Band hashes are shuffled to find buckets with multiple nodes. Each bucket is identified by its minimum node id, the
   anchor. Near duplicates usually share an anchor in all bands, so a text is shuffled once or twice, not once per band.
3. Texts are first compared only with their anchors. This takes linear time and yields *groups* (the ``circle`` column)
   whose members need no pairwise comparison. Deduplication only requires a group to be connected. Link counting
   requires a clique, which the triangle inequality guarantees within half the distance threshold of one anchor.
4. Each anchor's nodes are partitioned into blocks of bounded size. Every pair of blocks forms a tile, unless both
   belong to the anchor's largest group. A task verifies a tile's candidate pairs against their full shingle sets. To
   avoid double counting, a pair is counted only in its first matching band.
5. Tiles emit per-node link counts and a spanning forest, never pairs. The connected components are the clusters.

Row counts and memory therefore stay bounded for a large cluster of near duplicates, and the cost is the cluster size
times the number of its texts outside its largest group.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.minhash import Banding, shingle_hashes
from tillhouse.llm.workers import annotate, columns_except, text_or_empty
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize

_MAX_MATRIX_CELLS = 1 << 22
_LINKS_SCHEMA = "node bigint, links bigint, root bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria for a link, target ``recall`` for pairs at the threshold, and block size limits."""

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    block_texts: int = 512
    block_shingles: int = 500_000


def _text_digest() -> Column:
    return F.unhex(F.md5(text_or_empty())).alias("digest")


def _compute_signatures(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    banding = Banding.for_recall(rule.threshold, rule.recall)

    def compute_band_hashes(texts: pa.Array) -> list:
        hashes, counts = shingle_hashes(texts, rule.shingle_words)
        return [counts, list(banding.band_hashes(hashes, counts))]

    texts = docs.select("doc_id", "text", _text_digest())
    return annotate(
        texts,
        compute_band_hashes,
        "shingles bigint, bands array<bigint>",
        chunk_bytes=1 << 19,
    ).drop("text")


def _nodes(signed: DataFrame) -> DataFrame:
    deduplicated = signed.groupBy("digest", "shingles", "bands").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
    )
    return materialize(deduplicated.withColumn("node", F.monotonically_increasing_id()))


def _assign_anchors(nodes: DataFrame) -> DataFrame:
    """Return one row per node and anchor, with a bitmask of the bands in which they share a bucket."""
    entries = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    buckets = entries.groupBy("band", "bucket").agg(
        F.min("node").alias("anchor"), F.count("*").alias("members")
    )
    shared = materialize(buckets.where("members > 1").drop("members"))
    mask = F.expr("bit_or(shiftleft(1L, band))").alias("anchored")
    return materialize(
        entries.join(shared, ["band", "bucket"])
        .groupBy("node", "anchor")
        .agg(mask)
        .join(nodes, "node")
    )


def _get_candidate_texts(docs: DataFrame, visits: DataFrame) -> DataFrame:
    texts = docs.select(_text_digest(), text_or_empty().alias("text")).dropDuplicates(
        ["digest"]
    )
    return materialize(texts.join(visits.select("digest").distinct(), "digest"))


def _tiles(visits: DataFrame, texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Replicate each node-anchor row, with its text, to every tile (``low``, ``high``) that includes its ``block``.

    Rows flagged ``open`` go into separate blocks, which pair with all blocks. Other blocks pair only with open ones.
    """

    def count_blocks(condition: Column) -> Column:
        count = F.count_if(condition)
        shingles = F.sum(F.when(condition, F.col("shingles")))
        return F.least(
            F.ceil(
                F.greatest(count / rule.block_texts, shingles / rule.block_shingles)
            ),
            count,
        )

    counts = [
        count_blocks(F.col("open")).alias("open_blocks"),
        count_blocks(~F.col("open")).alias("other_blocks"),
    ]
    anchors = (
        visits.groupBy("anchor")
        .agg(*counts, F.count_if("open").alias("open_texts"))
        .where("open_texts > 0")
    )
    with_blocks = skew_join(visits, anchors, ["anchor"]).selectExpr(
        "*",
        "if(open, pmod(xxhash64(node), open_blocks), open_blocks + pmod(xxhash64(node), other_blocks)) AS block",
        "open_blocks + if(open, other_blocks, 0) AS partners",
    )
    paired = with_blocks.join(texts, "digest").selectExpr(
        "*", "explode(sequence(0, partners - 1)) AS partner"
    )
    tile_key = [
        "anchor",
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
    ]
    with_pairs = paired.where("partner <> block OR open_texts > 1")
    return with_pairs.select(
        *tile_key, "block", "node", "circle", "copies", "anchored", "bands", "text"
    )


def _candidate_mask(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of the tile's cross-group pairs whose first matching band is in one of this anchor's buckets."""
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    anchor_bits = tile["anchored"].to_numpy()[left, None]
    groups = tile["circle"].to_numpy()
    mask = np.zeros((len(left), len(right)), bool)
    for band in reversed(range(bands.shape[1])):
        np.copyto(
            mask,
            anchor_bits >> band & 1 == 1,
            where=bands[left, band, None] == bands[right, band],
        )
    return mask & (groups[left, None] != groups[right])


def _jaccard(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, shingle_words: int
) -> np.ndarray:
    """Compute exact Jaccard similarities for all left-right pairs from the incidence matrix of shared shingles."""
    hashes, counts = shingle_hashes(texts, shingle_words)
    entries = pd.factorize(hashes)[0] * len(texts) + np.repeat(
        np.arange(len(texts)), counts
    )
    shingles, text_ids = np.divmod(np.sort(pd.unique(entries)), len(texts))
    sizes = np.bincount(text_ids)
    is_shared = np.bincount(shingles) > 1
    text_ids = text_ids[is_shared[shingles]]
    columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
    intersection = np.zeros((len(left), len(right)))
    width = _MAX_MATRIX_CELLS // len(texts)
    for start in range(0, is_shared.sum(), width):
        chunk = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros((len(texts), columns[chunk][-1] - start + 1), np.float32)
        incidence[text_ids[chunk], columns[chunk] - start] = 1
        intersection += incidence[left] @ incidence[right].T
    return intersection / (sizes[left, None] + sizes[right] - intersection)


def _connected_components(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of ``size`` rows with the minimum row index in its connected component."""
    roots = np.arange(size)
    while (unmerged := roots[src] != roots[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _verify_tile(tile: pa.Table, rule: SimilarityConfig) -> pa.Table:
    """Return the linked document count and component root of each linked node within a tile."""
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == tile[side][0].as_py())
        for side in ("low", "high")
    )
    linked = _candidate_mask(tile, left, right)
    if tile["low"][0] == tile["high"][0]:
        linked = np.triu(linked, 1)
    if linked.any():
        linked &= (
            _jaccard(tile["text"].combine_chunks(), left, right, rule.shingle_words)
            >= rule.threshold
        )
    rows, columns = np.nonzero(linked)
    src = left[rows]
    dst = right[columns]
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    links = (
        np.bincount(src, copies[dst], len(tile))
        + np.bincount(dst, copies[src], len(tile))
    ).astype(np.int64)
    roots = nodes[_connected_components(len(tile), src, dst)]
    return pa.table(
        {"node": nodes[links > 0], "links": links[links > 0], "root": roots[links > 0]}
    )


def _find_nodes_near_anchor(tile: pa.Table, rule: SimilarityConfig) -> pa.Table:
    """Return the tile's nodes within half the Jaccard distance threshold of its anchor, including the anchor."""
    anchor = np.flatnonzero(tile["node"].to_numpy() == tile["anchor"].to_numpy())
    (similarity,) = _jaccard(
        tile["text"].combine_chunks(), anchor, np.arange(len(tile)), rule.shingle_words
    )
    return tile.select(["node", "copies", "anchor"]).filter(
        similarity > (1 + rule.threshold) / 2
    )


def _apply_per_tile(
    tiles: DataFrame,
    compare: Callable[..., pa.Table],
    rule: SimilarityConfig,
    schema: str,
) -> DataFrame:
    return materialize(
        tiles.groupBy("anchor", "low", "high").applyInArrow(
            lambda tile: compare(tile, rule), schema
        )
    )


def _build_anchor_tiles(
    visits: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Build tiles that pair each node only with its anchors."""
    return _tiles(
        visits.selectExpr("*", "node AS circle", "node = anchor AS open"), texts, rule
    )


def _find_cross_group_links(
    groups: DataFrame, visits: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Verify all candidate pairs that span two groups. A ``node`` with no ``circle`` forms a singleton group."""
    with_groups = visits.join(groups, "node", "left").withColumn(
        "circle", F.coalesce("circle", "node")
    )
    group_sizes = with_groups.groupBy("anchor", "circle").count()
    largest = group_sizes.groupBy("anchor").agg(
        F.max(F.struct("count", "circle")).alias("largest")
    )
    flagged = skew_join(with_groups, largest, ["anchor"]).selectExpr(
        *with_groups.columns, "circle <> largest.circle AS open"
    )
    return _apply_per_tile(
        _tiles(materialize(flagged), texts, rule), _verify_tile, rule, _LINKS_SCHEMA
    )


def _count_all_links(
    visits: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Count all links. A node near several anchors is grouped with the anchor that has the most nearby nodes."""
    tiles = _build_anchor_tiles(visits, texts, rule)
    neighbors = _apply_per_tile(
        tiles,
        _find_nodes_near_anchor,
        rule,
        "node bigint, copies bigint, anchor bigint",
    )
    candidates = skew_join(neighbors, neighbors.groupBy("anchor").count(), ["anchor"])
    best_anchor = F.max(F.struct("count", "anchor"))["anchor"]
    members = materialize(
        candidates.groupBy("node", "copies").agg(best_anchor.alias("circle"))
    )
    totals = members.groupBy("circle").agg(F.sum("copies").alias("total"))
    in_group = skew_join(members, totals, ["circle"]).selectExpr(
        "node", "total - copies AS links", "circle AS root"
    )
    cross_group = _find_cross_group_links(
        members.select("node", "circle"), visits, texts, rule
    )
    return materialize(in_group.where("links > 0")).union(cross_group)


def _find_spanning_links(
    visits: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Find a subset of links that preserves the connected components of the full similarity graph."""
    anchor_links = _apply_per_tile(
        _build_anchor_tiles(visits, texts, rule), _verify_tile, rule, _LINKS_SCHEMA
    )
    groups = connected_components(anchor_links, "node", "root").toDF("node", "circle")
    return anchor_links.union(_find_cross_group_links(groups, visits, texts, rule))


def _assign_clusters(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``digest``, ``class_id``, ``n_links`` and ``leads`` (is canonical) for each duplicated or linked text."""
    precedence = F.struct(F.isnull("first_id").alias("unnamed"), "first_id", "digest")
    members = materialize(
        nodes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .where("links IS NOT NULL OR copies > 1")
        .join(connected_components(links, "node", "root"), "node", "left")
        .select(
            "digest",
            precedence.alias("precedence"),
            F.coalesce("component", "node").alias("component"),
            F.expr("coalesce(links, 0) + copies - 1 AS n_links"),
        )
    )
    canonical_members = members.groupBy("component").agg(
        F.min("precedence").alias("leader")
    )
    clusters = skew_join(members, canonical_members, ["component"])
    is_canonical = "digest = leader.digest AS leads"
    return materialize(
        clusters.selectExpr(
            "digest", "leader.first_id AS class_id", "n_links", is_canonical
        )
    )


def jaccard_join(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, cluster id (``class_id``) and number of linked rows (``n_links``) for each row of ``docs``.

    A cluster contains all directly or transitively linked rows and is identified by its minimum ``doc_id``. Full texts
    are compared, ignoring case and whitespace differences. Null text is treated as empty, and all texts with no words
    are duplicates of each other. Repeated rows also count as duplicates, and rows with a null id are processed
    normally. Other columns are dropped. Empty input produces empty output.
    """
    signatures = materialize(_compute_signatures(docs, rule))
    nodes = _nodes(signatures)
    node_anchors = _assign_anchors(nodes)
    links = _count_all_links(
        node_anchors, _get_candidate_texts(docs, node_anchors), rule
    )
    clusters = signatures.select("doc_id", "digest").join(
        _assign_clusters(nodes, links), "digest", "left"
    )
    return clusters.selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each ``jaccard_join`` cluster, preserving all columns.

    Ties on id are broken by a hash of the row content.
    """
    nodes = _nodes(_compute_signatures(docs, rule))
    node_anchors = _assign_anchors(nodes)
    duplicates = _assign_clusters(
        nodes,
        _find_spanning_links(
            node_anchors, _get_candidate_texts(docs, node_anchors), rule
        ),
    ).where("NOT leads")
    precedence = F.struct(
        F.isnull("doc_id"),
        "doc_id",
        F.xxhash64(F.to_json(F.struct(*columns_except(docs, ["text"])))),
    )
    rows = docs.select(
        _text_digest(),
        precedence.alias("precedence"),
        F.struct(*columns_except(docs)).alias("row"),
    )
    deduplicated = rows.groupBy("digest").agg(
        F.min_by("row", "precedence").alias("row")
    )
    return (
        deduplicated.join(duplicates, "digest", "left")
        .where("leads IS NULL")
        .select("row.*")
    )
