"""Tests for streaming jobs, using randomly ordered input split across two files with a crash in between."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import row_multiset, connect, sql
from tests.support.shops import HOSE, add_file, timestamp_at, awkward_shop, write_source
from tillhouse.crosscheck import sql_for
from tillhouse.plans.maintenance import compact_warehouse
from tillhouse.sources.inputs import stream_input
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.feed import stream_feed_import, stream_new_products
from tillhouse.streaming.lines import (
    stream_orphan_lines,
    stream_sales_dashboard,
    stream_upsert_lines,
)
from tillhouse.streaming.products import stream_product_updates
from tillhouse.streaming.runner import run_stream
from tillhouse.updates.lines import upsert_order_lines


@pytest.fixture
def run_in_halves(spark, tmp_path, target, monkeypatch):
    """Return a runner that crashes a job just after it commits the first half, so Spark replays it on restart."""

    def run(job, *datasets):
        shop = awkward_shop(request_count=1500)
        second_half = {}
        for dataset in datasets:
            random.Random(5).shuffle(shop[dataset])
            shop[dataset], second_half[dataset] = (
                shop[dataset][::2],
                shop[dataset][1::2],
            )
        source = write_source(tmp_path / "source", shop)
        original_commit = Warehouse.commit

        def commit_and_crash(warehouse, **changes):
            original_commit(warehouse, **changes)
            raise InterruptedError("crash made up for the test")

        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="made up"
        ):
            patched.setattr(Warehouse, "commit", commit_and_crash)
            job(spark, source, target)
        for dataset, rows in second_half.items():
            add_file(source, dataset, rows)
        return source, job(spark, source, target).collect(), Warehouse(spark, target)

    return run


def batch_result(source, job):
    return row_multiset(connect(source).execute(sql_for(job)).fetchall())


def test_feed_import_writes_each_record_exactly_once(run_in_halves):
    source, summary, warehouse = run_in_halves(stream_feed_import, "sales_feed")
    assert row_multiset(summary) == batch_result(source, stream_feed_import)
    for table, predicate in (
        ("staged_feed", "IS NULL"),
        ("quarantined_feed", "IS NOT NULL"),
    ):
        assert row_multiset(warehouse[table].drop("is_valid")) == row_multiset(
            sql(source, f"FROM checked_feed WHERE reject_reason {predicate}")
        )


def test_new_products_are_inserted_once_and_never_updated(run_in_halves):
    source, products, warehouse = run_in_halves(stream_new_products, "sales_feed")
    candidates = sql(
        source,
        """SELECT product_id, product_name, category, sub_category FROM staged
           WHERE well_formed AND product_id NOT IN (SELECT product_id FROM wh_product)""",
    )
    assert sorted(row.product_id for row in products) == sorted(
        {row[0] for row in candidates}
    )
    assert (
        row_multiset(warehouse.at_version(1)["new_products"])
        <= row_multiset(products)
        <= row_multiset(candidates)
    )


def test_streaming_upsert_matches_batch_merge_and_preserves_ids(run_in_halves):
    source, lines, warehouse = run_in_halves(stream_upsert_lines, "line_intake")
    expected = list(batch_result(source, upsert_order_lines))
    latest_intake_ids = {
        row[:2]: row[2]
        for row in sql(
            source, "SELECT order_id, product_id, intake_id FROM latest_intake"
        )
    }

    assert row_multiset(line[1:-1] for line in lines) == row_multiset(
        line[1:-1] for line in expected
    )
    assert all(line.intake_id == latest_intake_ids.get(line[1:3]) for line in lines)
    assert sorted(line[0] for line in lines) == sorted(line[0] for line in expected)
    for version in (0, 1):
        snapshot_lines = warehouse.at_version(version)["order_product"].collect()
        assert row_multiset(line[:3] for line in snapshot_lines) <= row_multiset(
            line[:3] for line in lines
        )


def test_streaming_dashboard_matches_batch_report(run_in_halves):
    source, dashboard, _ = run_in_halves(stream_sales_dashboard, "wh_order_product")
    assert row_multiset(dashboard) == batch_result(source, stream_sales_dashboard)


def test_orphan_lines_are_resolved_when_their_order_arrives(run_in_halves):
    source, orphans, warehouse = run_in_halves(
        stream_orphan_lines, "wh_order_product", "wh_order"
    )
    assert row_multiset(orphans) == batch_result(source, stream_orphan_lines)
    assert row_multiset(warehouse.at_version(1)["waiting_lines"]) - row_multiset(
        orphans
    )


def test_late_product_updates_do_not_overwrite_newer_ones(run_in_halves):
    source, products, warehouse = run_in_halves(
        stream_product_updates, "update_request"
    )
    expected_request_ids = sql(
        source,
        """SELECT request_id FROM keyed_requests
           WHERE table_name = 'product' AND column_to_update IN ('product_name', 'sub_category_id')""",
    )
    assert row_multiset(products) == batch_result(source, stream_product_updates)
    assert row_multiset(
        warehouse["product_statuses"].select("request_id")
    ) == row_multiset(expected_request_ids)


def test_upsert_ignores_stale_update_in_later_file(spark, make_source):
    source = make_source(
        line_intake=[(1, 1, timestamp_at(9), "ORD-000001", HOSE, 9, "90", "9")]
    )
    add_file(
        source,
        "line_intake",
        [(2, 2, timestamp_at(1), "ORD-000001", HOSE, 8, "80", "8")],
    )
    lines_df = stream_upsert_lines(spark, source, files_per_batch=1)
    assert lines_df.where("order_product_id = 1").select(
        "quantity", "intake_id"
    ).collect() == [(9, 1)]


def test_micro_batches_write_incrementally_and_compaction_merges_layers(
    spark, make_source, target, written_rows
):
    source = make_source(
        wh_order=[(f"ORD-{n}", "2024-01-01", None, 1, "CUST-000001") for n in range(15)]
    )
    for start_id in (0, 5, 10):
        add_file(
            source,
            "line_intake",
            [
                (n, 1, timestamp_at(n), f"ORD-{n}", HOSE, 1, "1", "0")
                for n in range(start_id, start_id + 5)
            ],
        )
    lines = row_multiset(stream_upsert_lines(spark, source, target, files_per_batch=1))
    assert sorted(line[0] for line in lines) == list(range(1, 19))
    assert sorted(
        row_count
        for name, row_count in written_rows
        if name.startswith("order_product-")
    ) == [0, 5, 5, 5]

    compact_warehouse(spark, source, target)
    warehouse = Warehouse(spark, target)
    assert {len(warehouse.layers(name)) for name in warehouse} == {1}
    assert row_multiset(stream_upsert_lines(spark, source, target)) == lines


def test_pending_orphan_lines_are_not_rewritten(
    spark, make_source, target, written_rows
):
    source = make_source()
    for start_id in (10, 20, 30):
        add_file(
            source,
            "wh_order_product",
            [(n, f"ORD-{n}", HOSE, 1, "1", "0") for n in range(start_id, start_id + 5)],
        )
    assert stream_orphan_lines(spark, source, target, files_per_batch=1).count() == 15
    assert (
        max(
            row_count
            for name, row_count in written_rows
            if name.startswith("waiting_lines-")
        )
        == 5
    )


def test_stream_can_start_with_empty_source_directory(spark, tmp_path, target):
    (tmp_path / "sales_feed.parquet").mkdir()
    assert stream_feed_import(spark, str(tmp_path), target).isEmpty()
    add_file(
        tmp_path,
        "sales_feed",
        [("North", HOSE, "Garden", "Hoses", "Hose", "2", 1, "0", 1, timestamp_at(0))],
    )
    assert stream_feed_import(spark, str(tmp_path), target).collect() == [
        (timestamp_at(0).date(), 1, 0, 2)
    ]


def test_micro_batch_is_retried_after_concurrent_commit(spark, make_source, target):
    source, attempts = make_source(), []

    def copy_feed(warehouse, batch_df):
        if not attempts:
            warehouse.latest().commit(marks={"other_job": True})
        attempts.append(warehouse.stage(append={"copy": batch_df}))

    final_warehouse = run_stream(
        "copy",
        stream_input(spark, source, "sales_feed"),
        Warehouse(spark, target),
        copy_feed,
    )
    assert (
        len(attempts),
        final_warehouse["copy"].count(),
        final_warehouse.marks["other_job"],
    ) == (2, 5, True)


def test_stream_reprocesses_all_files_after_warehouse_reset(spark, make_source, target):
    source = make_source()
    summary = stream_feed_import(spark, source, target).collect()
    Warehouse(spark, target).start_over().commit()
    assert "staged_feed" not in Warehouse(spark, target)
    assert stream_feed_import(spark, source, target).collect() == summary
