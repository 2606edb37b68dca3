import random
import re
from collections import Counter
from itertools import accumulate, product
from math import log2

import pytest
from pyspark.sql import functions as F

from tests.support.compare import row_multiset, get_physical_plan
from tillhouse.operators import claims, ranges
from tillhouse.operators.components import connected_components
from tillhouse.operators.intervals import interval_join
from tillhouse.operators.joins import (
    flag_matches,
    semi_join,
    anti_join,
    make_salted_join,
    salted_join,
)
from tillhouse.operators.merge import update_from
from tillhouse.operators.numbering import number_rows, rank_with_running_total
from tillhouse.operators.sampling import collect_distinct_sample, sample_distinct
from tillhouse.operators.sequences import Sequences
from tillhouse.sources.inputs import literal_rows


def test_row_numbering_is_gapless_and_spreads_ties_across_partitions(
    spark, many_partitions
):
    df = spark.range(0, 8000, numPartitions=16).selectExpr(
        "if(id % 4 = 0, id, 4001) AS value"
    )
    numbered = (
        number_rows(df, [F.desc("value")], "n", start=5)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )

    sorted_rows = sorted(numbered, key=lambda row: row.n)
    assert [row.n for row in sorted_rows] == list(range(5, 8005))
    assert [row.value for row in sorted_rows] == sorted(
        (row.value for row in df.collect()), reverse=True
    )
    assert max(row_multiset((row.task,) for row in numbered).values()) < 2000


def test_running_total_accumulates_across_range_partitions(spark, many_partitions):
    df = spark.range(200).selectExpr(
        "id", "if(id % 7 = 0, NULL, cast(id / 8 - 9 AS decimal(10,4))) AS value"
    )
    ranked = (
        rank_with_running_total(df, ["id"], "value", "rank", "total")
        .orderBy("rank")
        .collect()
    )
    assert [row.total for row in ranked] == list(
        accumulate(row.value or 0 for row in df.collect())
    )


def test_existence_joins_ignore_duplicate_keys_and_never_match_nulls(spark):
    left_df = literal_rows(
        spark, [("a", 1), ("a", 1), ("b", 2), ("c", None)], "name string, key int"
    )
    right_df = literal_rows(spark, [(1,), (1,), (None,)], "key int")
    assert row_multiset(semi_join(left_df, right_df, ["key"])) == row_multiset(
        [("a", 1)] * 2
    )
    assert row_multiset(anti_join(left_df, right_df, ["key"])) == row_multiset(
        [("b", 2), ("c", None)]
    )
    assert row_multiset(
        flag_matches(left_df, right_df, ["key"], "found").select("found")
    ) == row_multiset([(True,), (False,)] * 2)


def test_keys_of_different_types_match_by_value(spark):
    int_df = literal_rows(spark, [(1,), (2,)], "key int")
    bigint_df = literal_rows(spark, [(2,), (2**40,)], "key bigint")
    assert (
        semi_join(int_df, bigint_df, ["key"]).collect()
        == semi_join(bigint_df, int_df, ["key"]).collect()
        == [(2,)]
    )
    assert anti_join(
        int_df, bigint_df.selectExpr("cast(key AS decimal(20,2))"), ["key"]
    ).collect() == [(1,)]


def test_parent_keys_are_shuffled_once(spark, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    child_df, parent_df = (
        spark.range(size).selectExpr("id % 7 AS key") for size in (50, 9)
    )
    assert (
        len(
            re.findall(
                r"\) Exchange",
                get_physical_plan(anti_join(child_df, parent_df, ["key"], keyed=True)),
            )
        )
        == 2
    )


@pytest.mark.parametrize("last", [1, 16, 21])
def test_interval_join_matches_brute_force_for_all_intervals(spark, last):
    points = [
        *(("a", step) for step in range(1, last + 1)),
        ("a", 1),
        ("b", 1),
        (None, 1),
    ]
    bounds = [*product(range(last + 2), [*range(last + 2), 2**63 - 1])]
    joined_df = interval_join(
        literal_rows(spark, points, "key string, step bigint"),
        literal_rows(
            spark,
            [("a", *pair) for pair in bounds],
            "key string, since bigint, until bigint",
        ),
        ["key"],
        "step",
        last,
    )
    pairs = [(*point, *pair) for point, pair in product(points, bounds)]
    assert row_multiset(joined_df) == row_multiset(
        row for row in pairs if row[0] == "a" and row[2] < row[1] <= row[3]
    )


def test_update_from_copies_nulls_and_inserts_nothing(spark):
    target_df = literal_rows(spark, [(1, "old"), (2, "old")], "key int, value string")
    updates_df = literal_rows(spark, [(1, None), (3, "new")], "key int, value string")
    assert row_multiset(
        update_from(target_df, updates_df, ["key"], ["value"], "hit")
    ) == row_multiset([(1, None, True), (2, "old", False)])


def test_sampling_depends_on_seed_but_not_on_partitioning_or_duplicates(spark):
    df = spark.range(100)
    sampled_ids = collect_distinct_sample(df, "id", 3, seed=1)
    repartitioned_df = df.union(df.where("id < 50")).repartition(7)
    assert row_multiset(
        sample_distinct(repartitioned_df, "id", 3, seed=1)
    ) == row_multiset(zip(sampled_ids, [1, 2, 3]))
    assert collect_distinct_sample(df, "id", 3, seed=2) != sampled_ids
    assert sorted(collect_distinct_sample(spark.range(2), "id", 3, seed=1)) == [0, 1]


def test_sequences_match_native_window_functions(spark, many_partitions):
    df = spark.range(300).selectExpr(
        "if(id % 3 = 0, id % 60, 0) AS key", "id", "if(id % 40 < 5, id, NULL) AS value"
    )
    sequences = Sequences.of(df, ["key"], ["id"], chunk_rows=10)
    value = F.col("value")
    result = (
        sequences.with_previous("previous", value)
        .with_next("next", value)
        .with_sum_so_far("total", value)
    )

    preceding = "OVER (PARTITION BY key ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    following = "OVER (PARTITION BY key ORDER BY id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"
    expected_df = df.selectExpr(
        "id",
        f"last(value, true) {preceding}",
        f"first(value, true) {following}",
        f"coalesce(sum(value) {preceding}, 0)",
    )
    assert row_multiset(
        result.rows.select("id", "previous", "next", "total")
    ) == row_multiset(expected_df)
    assert max(row_multiset(sequences.rows.select("key", "chunk")).values()) <= 10


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(3).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, spoke) for spoke in range(100, 199)),
        (500, 500),
    ]
    components_df = connected_components(
        literal_rows(spark, edges, "a int, b int"), "a", "b"
    )
    assert row_multiset(components_df) == row_multiset(
        [
            *((node, 0) for node in range(1, 60)),
            *((node, 100) for node in range(101, 200)),
        ]
    )


def test_long_conflict_chains_resolve_in_logarithmic_passes(
    spark, set_conf, written_rows
):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    claimants = [*range(400), *range(1000, 1050)]
    chains = [
        (claimant, resource)
        for claimant in claimants
        for resource in (claimant, claimant + 1)
    ]
    rejected_df = claims.losing_claimants(
        literal_rows(spark, chains, "who bigint, what int"), "who", ["what"]
    )
    assert row_multiset(rejected_df) == row_multiset(
        (claimant,) for claimant in claimants if claimant % 2
    )
    assert len(written_rows) <= 2 * log2(400)


def test_explode_count_spans_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranges, "BLOCK_ROWS", 4)
    counts = [0, 1, 4, 5, 12]
    exploded_df = ranges.explode_count(
        literal_rows(spark, [(n,) for n in counts], "n bigint"), "n", "i"
    )
    assert row_multiset(exploded_df) == row_multiset(
        (n, i) for n in counts for i in range(n)
    )


@pytest.mark.parametrize("chained", [False, True])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(
    spark, many_partitions, set_conf, chained
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    left_df = spark.range(0, 3000, numPartitions=2).selectExpr(
        "id", "int(if(id % 2 = 0, 0, nullif(id, 1))) AS k"
    )
    right_df = spark.range(0, 3000, 3).selectExpr("id AS k", "-id AS v")
    joined_df = (make_salted_join(left_df, ["k"]) if chained else salted_join)(
        left_df, right_df, ["k"], "left"
    )
    rows = joined_df.select(
        "k", "id", "v", F.spark_partition_id().alias("task")
    ).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        map(tuple, left_df.join(right_df, "k", "left").collect())
    )
    assert max(Counter(row.task for row in rows).values()) < 1200
