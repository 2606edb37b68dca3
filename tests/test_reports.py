"""Tests for report behavior the SQL cross-checks cannot cover: sort order, output files and approximation error."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal
from math import sqrt
from pathlib import Path

import pyarrow.parquet as pq

from tests.support.compare import row_multiset, sql
from tests.support.shops import HOSE, LAMP, timestamp_at, read_dataset, make_valid_shop
from tillhouse.reports import approximate
from tillhouse.reports.ad_hoc import query_warehouse
from tillhouse.reports.profitability import category_margin, sales_by_region
from tillhouse.reports.refresh import refresh_region_report
from tillhouse.reports.view import export_sorted_sales, sales_analytics
from tillhouse.sources.warehouse import Warehouse
from tillhouse.updates.single import update_column


def view_position(row) -> tuple:
    order_date = row["order_date"]
    return (
        order_date is not None,
        order_date and -order_date.toordinal(),
        row["region_name"],
        row["category_name"],
    )


def test_reports_are_sorted_descending(spark, sample):
    for report, column in (
        (sales_by_region, "total_sales"),
        (category_margin, "profit_margin"),
    ):
        values = [row[column] for row in report(spark, sample).collect()]
        assert len(values) > 1 and values == sorted(values, reverse=True)


def test_registered_view_and_exported_files_are_sorted(
    spark, source, target, many_partitions
):
    sales_analytics(spark, source)
    view_rows = spark.sql("SELECT * FROM sales_analytics").collect()
    assert list(map(view_position, view_rows)) == sorted(map(view_position, view_rows))

    index_df = export_sorted_sales(spark, source, target)
    exported = [
        row
        for file in sorted(Path(target).glob("*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
    assert row_multiset(index_df) == row_multiset(
        [row[column] for column in index_df.columns] for row in exported
    )
    assert [row.pop("row_position") for row in exported] == list(
        range(1, len(view_rows) + 1)
    )
    assert list(map(view_position, exported)) == list(map(view_position, view_rows))
    assert row_multiset(exported) == row_multiset(view_rows)


def test_ad_hoc_sql_can_query_warehouse_tables(spark, make_source):
    query = "SELECT order_id FROM retail_order WHERE ship_date IS NULL"
    assert query_warehouse(spark, make_source(), query).collect() == [("ORD-000002",)]


def test_report_refresh_reflects_line_intake_and_updates_from_other_jobs(
    spark, make_source, target
):
    zero_sales_update = (1, 1, timestamp_at(0), "ORD-000002", HOSE, 1, "0", "0")
    source = make_source(
        line_intake=[
            zero_sales_update,
            (2, 1, timestamp_at(0), "ORD-000001", LAMP, 1, "10", "4"),
        ]
    )

    def refresh():
        return row_multiset(
            refresh_region_report(spark, source, target).select(
                "region_name", "old_sales", "total_sales"
            )
        )

    assert refresh() == row_multiset([("North", 150, 160), ("South", 300, 0)])
    assert refresh() == row_multiset([("North", 160, 160)])
    update_column(
        Warehouse(spark, target), "region", "region_id", "1", "region_name", "Arctic"
    )
    assert refresh() == row_multiset([("Arctic", 160, 160)])
    assert sales_by_region(spark, target).collect() == [
        ("Arctic", 160, Decimal("0.01"))
    ]


def test_approx_distinct_buyers_are_within_five_percent(spark, sample):
    exact = sql(
        sample,
        """SELECT region_name, category_name, count(*), count(DISTINCT customer_id), count(DISTINCT order_id)
           FROM view_rows GROUP BY CUBE (region_name, category_name)""",
    )
    estimates = {
        row[:2]: row
        for row in approximate.approx_distinct_buyers(spark, sample).collect()
    }
    assert row_multiset(row[:3] for row in estimates.values()) == row_multiset(
        row[:3] for row in exact
    )
    for row in exact:
        assert all(
            abs(estimates[row[:2]][i] - row[i]) <= max(3, 0.05 * row[i]) for i in (3, 4)
        )


def test_approx_margin_quantiles_are_observed_values_within_rank_tolerance(
    spark, sample
):
    groups = sql(
        sample,
        """SELECT category_name, sub_category_name, list_sort(list(margin_percent))
           FROM view_rows WHERE profit IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in approximate.approx_margin_quantiles(spark, sample).collect()
    }
    assert len(estimates) == len(groups)
    for *group_key, margins in groups:
        count, *quantiles = estimates[tuple(group_key)]
        assert count == len(margins) and quantiles == sorted(quantiles)
        for probability, margin in zip((0.05, 0.5, 0.95), quantiles):
            assert margin in margins
            assert bisect_left(margins, margin) <= (probability + 0.005) * count + 1
            assert bisect_right(margins, margin) >= (probability - 0.005) * count - 1


def test_detects_hot_products_when_cardinality_exceeds_sketch_capacity(
    spark, make_source
):
    ids = [f"rare-{n}" for n in range(60_000)] + [None, " "]
    for product_id, step in (("hot", 10), ("warm", 171), ("tepid", 283)):
        ids[1:60_000:step] = [product_id] * len(ids[1:60_000:step])
    source = make_source(
        sales_feed=[
            (None, product_id, *[None] * 6, 1, timestamp_at(0)) for product_id in ids
        ]
    )
    hot_products = approximate.approx_hot_feed_products(spark, source).collect()
    assert sorted(row.product_id for row in hot_products) == ["hot", "warm"]
    assert all(
        row.total_rows == 60_000
        and abs(row.approx_rows - ids.count(row.product_id)) <= 60
        for row in hot_products
    )


def test_estimated_sales_are_within_error_bounds(spark, sample):
    estimates = {
        row.region_name: row
        for row in approximate.estimate_region_sales(spark, sample).collect()
    }
    exact = sql(
        sample,
        "SELECT region_name, count(*), sum(sales), sum(sales::DOUBLE ** 2) FROM view_rows GROUP BY ALL",
    )
    for region, count, sales, sum_of_squares in exact:
        estimate = estimates.pop(region)
        assert abs(estimate.sampled_rows - 0.2 * count) <= 2 * sqrt(count)
        assert abs(estimate.estimated_sales - sales) <= 10 * sqrt(sum_of_squares)
    assert all(row[1:] == (0, 0, 0) for row in estimates.values())


def test_duplicate_lines_are_sampled_independently(spark, make_source):
    source = make_source(
        wh_product=[(HOSE, "Hose", 1)] * 50,
        wh_customer=make_valid_shop()["wh_customer"] * 50,
        wh_order_product=[(1, "ORD-000001", HOSE, 1, "0.3333", "0")],
    )
    (north,) = (
        approximate.estimate_region_sales(spark, source)
        .where("region_name = 'North'")
        .collect()
    )
    assert abs(north.sampled_rows - 500) <= 100
    assert north.estimated_sales == 5 * north.sampled_rows * Decimal("0.3333")
    assert abs(north.standard_error - sqrt(20 * north.sampled_rows) * 0.3333) < 1e-9


def test_sampling_returns_about_twenty_percent_of_lines_unchanged(spark, sample):
    lines = row_multiset(read_dataset(sample, "wh_order_product"))
    sampled_lines = row_multiset(approximate.sample_order_lines(spark, sample))
    ((product_id, line_count),) = Counter(line[2] for line in lines).most_common(1)
    assert sampled_lines <= lines
    assert abs(len(sampled_lines) - 0.2 * len(lines)) <= 2 * sqrt(len(lines))
    assert abs(
        sum(line[2] == product_id for line in sampled_lines) - 0.2 * line_count
    ) <= 2 * sqrt(line_count)
    assert (
        row_multiset(approximate.sample_order_lines(spark, sample, seed=1))
        != sampled_lines
    )


def test_random_pick_returns_all_products_when_fewer_than_requested(spark, make_source):
    source = make_source(
        wh_product=[(HOSE, "Hose", 1), (HOSE, "Pipe", 1), ("bad", None, None)]
    )
    row_numbers, product_ids = zip(
        *sorted(approximate.pick_random_products(spark, source).collect())
    )
    assert (row_numbers, set(product_ids)) == ((1, 2), {HOSE, "bad"})
