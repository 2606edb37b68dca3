"""Tests for physical plan properties that determine whether jobs scale to large datasets."""

import re

import pytest

from tests.support.compare import row_multiset, get_physical_plan
from tillhouse.operators.joins import salted_join, shared_keys, skew_join
from tillhouse.reports.ad_hoc import query_warehouse
from tillhouse.reports.approximate import sample_order_lines
from tillhouse.reports.products import best_and_worst_products
from tillhouse.reports.profitability import sales_by_region
from tillhouse.reports.trends import daily_sales_calendar
from tillhouse.reports.view import sales_analytics
from tillhouse.sources.inputs import read_input


@pytest.fixture
def nothing_is_small(set_conf):
    """Disable auto-broadcast and lower the AQE size thresholds so Spark treats test tables as large."""
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


def test_reports_use_predicate_pushdown_and_column_pruning(spark, sample):
    plan = get_physical_plan(sales_by_region(spark, sample))
    assert "GreaterThan(sales,0.0000)" in plan
    assert not re.search(
        "ReadSchema: .*(quantity|order_date|customer_name|product_name)", plan
    )
    assert "GreaterThanOrEqual(order_date,2023-12-25)" in get_physical_plan(
        daily_sales_calendar(spark, sample)
    )


def test_view_does_not_force_broadcast_or_global_sort(spark, sample, nothing_is_small):
    assert not re.search(
        "Broadcast|rangepartitioning", get_physical_plan(sales_analytics(spark, sample))
    )


def test_aggregate_over_registered_view_skips_global_sort(spark, sample):
    report_df = query_warehouse(
        spark,
        sample,
        "SELECT region_name, sum(sales) FROM sales_analytics GROUP BY ALL",
    )
    assert "rangepartitioning" not in get_physical_plan(report_df)


def test_skew_join_splits_hot_key_between_two_aggregations(spark, nothing_is_small):
    facts_df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "if(id % 4 > 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    counts_df = facts_df.groupBy("key").count()
    result_df = (
        skew_join(facts_df, counts_df, ["key"]).groupBy("key").max("value", "count")
    )
    assert len(result_df.collect()) == 50_000
    assert "skew=true" in get_physical_plan(result_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_identical_rows_without_changing_result(
    spark, set_conf, how
):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    left_df = spark.range(0, 4_000, numPartitions=8).selectExpr(
        "if(id % 4 > 0, 1, nullif(id, 0)) AS key"
    )
    right_df = (
        spark.range(1_000)
        .selectExpr("int(id % 500) AS key", "id")
        .where("key <> 1" if "anti" in how else "true")
    )
    rows = (
        salted_join(left_df, right_df, ["key"], how)
        .selectExpr("*", "spark_partition_id()")
        .collect()
    )
    assert row_multiset(row[:-1] for row in rows) == row_multiset(
        left_df.join(right_df, "key", how)
    )
    assert max(row_multiset(row[-1:] for row in rows).values()) < len(rows) / 2


def test_small_batch_filters_table_with_broadcast_semi_join_before_shuffle(
    spark, sample
):
    lines_df, intake_df = (
        read_input(spark, sample, dataset)
        for dataset in ("wh_order_product", "line_intake")
    )
    plan_tree = get_physical_plan(
        shared_keys(lines_df, intake_df, ["order_id"])
    ).partition("\n\n")[0]
    assert re.search(
        r"BroadcastHashJoin LeftSemi.*\n\s*:- Filter.*\n.*Scan parquet", plan_tree
    )


def test_rankings_apply_partial_limit_before_shuffle(spark, sample):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_physical_plan(best_and_worst_products(spark, sample)),
    )


def test_sampling_does_not_shuffle(spark, sample):
    assert "Exchange" not in get_physical_plan(sample_order_lines(spark, sample))
