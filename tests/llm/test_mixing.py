from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillhouse.llm.jobs import source_mix
from tillhouse.llm.mixing import mix, permute, shard_slots, allocate_targets

WEIGHTS = {"hot": 1, "rare": 2, None: 1}
ROWS = [
    (n, generate_text(n, 10 + n % 7), "en", ["hot", "hot", "hot", None][n % 4], 0)
    for n in range(800)
]
ROWS += [(1_000 + n, generate_text(n, 10), "en", "rare", 0) for n in range(50)] + [
    (2_000, "left out", "en", "other", 0)
]


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    targets = allocate_targets(
        {"a": 10, "b": 110, "c": 880, "d": 0}, {"a": 2, "b": 1, "c": 1, "d": 1}, 1_000
    )
    assert targets == {"a": 30, "b": 330, "c": 640, "d": 0}


def test_slots_are_partitioned_evenly_across_shards():
    quotas = np.array([500, 0, 3, 120])
    offsets, counts = map(
        np.array, zip(*(shard_slots(quotas, 7, shard, seed=1) for shard in range(7)))
    )
    assert (offsets == np.cumsum(counts, axis=0) - counts).all() and (
        counts.sum(axis=0) == quotas
    ).all()
    assert set(counts.sum(axis=1)) == {89}


def test_source_slot_count_per_shard_is_hypergeometric():
    draws = [shard_slots(np.array([30, 70]), 5, 3, seed)[1][0] for seed in range(2_000)]
    assert np.mean(draws) == pytest.approx(20 * 0.3, rel=0.03)
    assert np.var(draws) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.1)


@pytest.mark.parametrize("size", [1, 2, 17, 1_000])
def test_slots_map_to_blocks_one_to_one(size):
    blocks = permute(np.arange(size), np.full(size, size), np.full(size, 7, np.uint64))
    assert sorted(blocks) == list(range(size))


def test_mix_meets_targets_with_balanced_shards_regardless_of_partitioning(
    spark, many_partitions
):
    docs = table(spark, ROWS)
    options = {"block_words": 20, "shard_words": 2_000}
    rows = mix(docs, WEIGHTS, **options).collect()
    assert set(rows) == set(mix(docs.repartition(5), WEIGHTS, **options).collect())

    total_words = sum(len(row[1].split()) for row in ROWS)
    words_by_source = Counter()
    words_by_shard = Counter()
    for row in rows:
        words_by_source[row.source] += len(row.text.split())
        words_by_shard[row.shard] += len(row.text.split())
    uncapped_target = (total_words - 1_500) / 2
    assert dict(words_by_source) == pytest.approx(
        {"rare": 1_500, "hot": uncapped_target, None: uncapped_target}, abs=8
    )
    assert list(words_by_shard.values()) == pytest.approx(
        [total_words / 6] * 6, rel=0.1
    )
    for source, repeats in {"hot": {1}, None: {1, 2}, "rare": {3}}.items():
        assert (
            set(Counter(row.doc_id for row in rows if row.source == source).values())
            == repeats
        )
    first_shard = [row for row in rows if row.shard == 0]
    assert first_shard == sorted(first_shard, key=lambda row: row.position)
    assert {row.source for row in first_shard[:40]} == set(WEIGHTS)


@pytest.mark.parametrize("seed", range(2))
def test_selects_short_documents_when_long_document_would_exceed_target(
    spark, many_partitions, seed
):
    sizes = [4_000] * 5 + [20 + n % 30 for n in range(40)]
    docs = table(
        spark,
        [
            (n, generate_text(n, size), "en", source, 0)
            for source in "ab"
            for n, size in enumerate(sizes)
        ],
    )
    rows = mix(docs, {"a": 1, "b": 5}, total=12_000, seed=seed).collect()
    words_by_source = {
        source: sum(len(row.text.split()) for row in rows if row.source == source)
        for source in "ab"
    }
    assert words_by_source == pytest.approx({"a": 2_000, "b": 10_000}, abs=25)
    assert max(Counter((row.source, row.doc_id) for row in rows).values()) <= 3


def test_non_blank_edge_case_rows_are_sampled_at_most_three_times(odd, nothing):
    weights = dict.fromkeys(["a", "b", "é", None], 1)
    rows = mix(
        with_conflicting_columns(odd, "shard", "target", "block"), weights, total=10**9
    ).collect()
    assert Counter(tuple(row)[:5] for row in rows) == Counter(EDGE_CASE_ROWS[3:] * 3)
    assert all(row.target == row["a.b"] == "mine" and row.shard == 0 for row in rows)
    assert mix(nothing, weights).count() == 0


def test_report_includes_each_input_row_once(spark, odd, tmp_path):
    odd.write.parquet(str(tmp_path / "documents.parquet"))
    rows = (
        source_mix(spark, str(tmp_path))
        .select("doc_id", "size", "source_size", "target", "taken")
        .collect()
    )
    remaining_words = 200_070 + 187 - 3 * 187
    assert Counter(map(tuple, rows)) == Counter(
        [
            (1, 0, 180, 540, 0),
            (2, 0, 1, 3, 0),
            (3, 0, 1, 3, 0),
            (7, 1, 1, 3, 3),
            (7, 6, 6, 18, 18),
        ]
        + [(6, 90, 180, 540, 270)] * 2
        + [
            (5, 200_000, 200_070, remaining_words, 200_000),
            (
                None,
                70,
                200_070,
                remaining_words,
                next(r.taken for r in rows if r.size == 70),
            ),
        ]
    )
