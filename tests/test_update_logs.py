"""Tests that bulk updates match applying the same requests sequentially."""

import random
from collections import Counter
from contextlib import suppress
from datetime import date, timedelta

import pytest

from tests.support.compare import row_multiset, connect
from tests.support.plain import ReferenceWarehouse, convert, read_sorted_requests
from tests.support.shops import (
    HOSE,
    LAMP,
    RAKE,
    add_file,
    timestamp_at,
    awkward_shop,
    make_update_requests,
    make_valid_shop,
    write_source,
)
from tillhouse.crosscheck import sql_for
from tillhouse.operators import guarded_writes, sequences
from tillhouse.sources.warehouse import Warehouse
from tillhouse.updates.dry_run import update_request_outcomes
from tillhouse.updates.keyed_logs import (
    product_name_history,
    update_customers_from_log,
    update_line_measures_from_log,
    update_order_dates_from_log,
)
from tillhouse.updates.replay import LateRequestError, replay_update_log

KEYED_JOBS = [
    (update_customers_from_log, "customer", ("customer_name", "segment_id", "city_id")),
    (update_order_dates_from_log, "order", ("order_date", "ship_date")),
    (update_line_measures_from_log, "order_product", ("quantity", "sales", "profit")),
]


@pytest.fixture
def short_chunks(monkeypatch, many_partitions):
    """Reduce chunk sizes so a key with a few dozen requests is treated as a hot key."""
    monkeypatch.setattr(guarded_writes, "FOLD_CHUNK_ROWS", 8)
    monkeypatch.setattr(sequences, "WINDOW_CHUNK_ROWS", 3)


def assert_keyed_job_is_sequential(spark, source, target, job, table, columns):
    reference = ReferenceWarehouse(source)
    key_column = f"{table}_id"
    outcomes, counts = [], Counter()
    for request in read_sorted_requests(source):
        uses_primary_key = (request["table_name"], request["primary_key_column"]) == (
            table,
            key_column,
        )
        if uses_primary_key and request["column_to_update"] in columns:
            outcome, matched_rows = reference.update(request)
            outcomes.append((request["request_id"], outcome, matched_rows))
            with suppress(ValueError):
                counts[
                    convert(request["primary_key_value"], key_column),
                    outcome == "refused",
                ] += 1
    expected = [
        (*row.values(), counts[row[key_column], False], counts[row[key_column], True])
        for row in reference.tables[table]
    ]

    assert row_multiset(job(spark, source, target)) == row_multiset(expected)
    warehouse = Warehouse(spark, target)
    assert row_multiset(warehouse[table]) == row_multiset(reference.tables[table])
    assert row_multiset(
        warehouse[f"{table}_statuses"].select("request_id", "outcome", "matched_rows")
    ) == row_multiset(outcomes)


def assert_replay_is_sequential(spark, source, target):
    reference = ReferenceWarehouse(source)
    expected = [
        (request["request_id"], *reference.update(request))
        for request in read_sorted_requests(source)
    ]

    assert row_multiset(
        replay_update_log(spark, source, target).drop("status")
    ) == row_multiset(expected)
    warehouse = Warehouse(spark, target)
    for table, rows in reference.tables.items():
        assert row_multiset(warehouse[table]) == row_multiset(rows), table
    return [outcome for _, outcome, _ in expected]


@pytest.mark.parametrize(("job", "table", "columns"), KEYED_JOBS)
def test_keyed_log_matches_sequential_updates(
    spark, source, target, job, table, columns
):
    assert_keyed_job_is_sequential(spark, source, target, job, table, columns)


def test_chunked_fold_of_hot_order_key_matches_sequential_updates(
    spark, make_source, target, short_chunks
):
    rng = random.Random(1)
    dates = [str(date(2024, 1, 1) + timedelta(days=n)) for n in range(30)] + [None]
    columns = rng.choices(["order_date", "ship_date"], k=150)
    requests = [
        ("order", "order_id", "ORD-000001", column, rng.choice(dates))
        for column in columns
    ]
    requests.append(("order", "order_id", "ORD-000002", "ship_date", "2024-02-02"))
    assert_keyed_job_is_sequential(
        spark,
        make_source(update_request=make_update_requests(*requests)),
        target,
        *KEYED_JOBS[1],
    )


def test_incremental_runs_apply_each_request_once(spark, make_source, target):
    source = make_source(
        update_request=make_update_requests(
            ("customer", "customer_id", "CUST-000001", "customer_name", "Al")
        )
    )
    update_customers_from_log(spark, source, target)
    add_file(
        source,
        "update_request",
        [
            (
                2,
                timestamp_at(2),
                "customer",
                "customer_id",
                "CUST-000002",
                "city_id",
                "1",
            )
        ],
    )

    customers_df = update_customers_from_log(spark, source, target)

    expected = [("Al", 1, 1), ("Bo", 1, 1), ("Cy", 3, 0)]
    assert row_multiset(
        customers_df.select("customer_name", "city_id", "applied_count")
    ) == row_multiset(expected)
    assert Warehouse(spark, target)["customer_statuses"].count() == 2


@pytest.mark.parametrize(("job", "table", "columns"), KEYED_JOBS)
def test_incremental_runs_with_late_requests_match_single_run(
    spark, tmp_path, target, job, table, columns
):
    shop = awkward_shop(request_count=1500)
    requests = shop["update_request"]
    source = write_source(tmp_path / "source", shop | {"update_request": requests[::2]})
    job(spark, source, target)
    add_file(source, "update_request", requests[1::2])
    assert_keyed_job_is_sequential(spark, source, target, job, table, columns)


def test_late_request_can_invalidate_newer_update_for_all_rows_with_same_key(
    spark, make_source, target
):
    orders = [
        ("ORD-1", "2024-01-01", ship_date, 1, "CUST-000001")
        for ship_date in ("2024-01-20", "2024-01-25")
    ]
    row_selector = ("order", "order_id", "ORD-1")
    source = make_source(
        wh_order=orders,
        update_request=[(1, timestamp_at(9), *row_selector, "ship_date", "2024-01-05")],
    )
    update_order_dates_from_log(spark, source, target)
    add_file(
        source,
        "update_request",
        [(2, timestamp_at(1), *row_selector, "order_date", "2024-01-10")],
    )
    assert_keyed_job_is_sequential(spark, source, target, *KEYED_JOBS[1])


def test_hot_product_name_history_is_correct_across_chunk_boundaries(
    spark, make_source, short_chunks
):
    names = ["Hose"] * 7 + random.Random(2).choices(
        ["Hose", "Pipe", "Pipe", "Pipe", "Tube", " "], k=60
    )
    source = make_source(
        update_request=make_update_requests(
            *(("product", "product_id", HOSE, "product_name", n) for n in names)
        )
    )
    expected = connect(source).execute(sql_for(product_name_history)).fetchall()
    assert row_multiset(product_name_history(spark, source)) == row_multiset(expected)


def test_dry_run_evaluates_each_request_independently(spark, source):
    reference = ReferenceWarehouse(source)
    expected = [
        (request["request_id"], *reference.update(request, apply=False))
        for request in read_sorted_requests(source)
    ]
    assert row_multiset(update_request_outcomes(spark, source)) == row_multiset(
        expected
    )


def test_replay_matches_sequential_updates(spark, source, target):
    assert_replay_is_sequential(spark, source, target)


def test_replay_tracks_key_changes(spark, make_source, target):
    new_product_id = "LIG-TO-00000009"
    outcome_by_request = {
        (
            "order_product",
            "order_product_id",
            "1",
            "product_id",
            new_product_id,
        ): "refused",
        ("product", "product_id", LAMP, "product_id", new_product_id): "one_row",
        ("product", "product_id", LAMP, "product_name", "Gone"): "no_rows",
        ("order_product", "product_id", RAKE, "product_id", new_product_id): "one_row",
        ("product", "product_id", new_product_id, "product_id", LAMP): "refused",
        ("product", "product_id", RAKE, "product_id", LAMP): "one_row",
        ("order_product", "product_id", HOSE, "profit", "3"): "many_rows",
        ("order_product", "profit_margin", "1", "quantity", "9"): "one_row",
        ("order_product", "order_id", "ORD-000001", "product_id", LAMP): "refused",
        ("order_product", "order_product_id", "2", "order_id", "ORD-000002"): "one_row",
        (
            "order_product",
            "order_id",
            "ORD-000001",
            "product_id",
            new_product_id,
        ): "one_row",
    }
    assert assert_replay_is_sequential(
        spark,
        make_source(update_request=make_update_requests(*outcome_by_request)),
        target,
    ) == list(outcome_by_request.values())


def test_replay_avoids_join_fanout_on_hot_key_and_rejects_late_requests(
    spark, make_source, target, written_rows
):
    dates = [str(date(2024, 1, 1) + timedelta(days=n)) for n in range(100)]
    orders = [(f"ORD-{n}", dates[n % 50], None, 1, "CUST-000001") for n in range(1_000)]
    requests = [
        ("order", "customer_id", "CUST-000001", "ship_date", ship_date)
        for ship_date in random.Random(6).sample(dates, 100)
    ]
    source = make_source(
        wh_order=orders, update_request=make_update_requests(*requests)
    )
    assert set(assert_replay_is_sequential(spark, source, target)) == {
        "refused",
        "many_rows",
    }
    assert max(row_count for _, row_count in written_rows) <= len(orders) + len(
        requests
    )

    add_file(source, "update_request", [(101, timestamp_at(0), *requests[0])])
    with pytest.raises(LateRequestError, match="Request 101"):
        replay_update_log(spark, source, target)
    assert Warehouse(spark, target).version == 1


def test_dry_run_validates_hot_key_changes_from_smaller_join_side(
    spark, make_source, written_rows
):
    products = [(f"NEW-ID-{n:08d}", "New", 1) for n in range(200)]
    lines = [(n, f"ORD-{n}", HOSE, 1, "1", "0") for n in range(2_000)]
    lines += [
        (2_000, "ORD-7", products[0][0], 1, "1", "0"),
        (2_001, "elsewhere", products[1][0], 1, "1", "0"),
    ]
    requests = [
        ("order_product", "product_id", HOSE, "product_id", key)
        for key in [*(row[0] for row in products), HOSE]
    ]
    source = make_source(
        wh_product=make_valid_shop()["wh_product"] + products,
        wh_order_product=lines,
        update_request=make_update_requests(*requests),
    )
    expected = [(1, "refused", None), *((n, "many_rows", 2_000) for n in range(2, 202))]
    assert row_multiset(update_request_outcomes(spark, source)) == row_multiset(
        expected
    )
    assert max(row_count for _, row_count in written_rows) <= len(lines) + len(requests)


def test_conflicting_rename_chain_does_not_require_one_pass_per_request(
    spark, make_source, target, written_rows
):
    name_swaps = [
        ("1", "Spare"),
        ("2", "North"),
        ("1", "South"),
        ("2", "Spare"),
        ("1", "North"),
        ("2", "South"),
    ]
    requests = [
        ("region", "region_id", key, "region_name", name)
        for key, name in name_swaps * 10
    ]
    rng = random.Random(3)
    requests.insert(1, ("region", "region_name", "Spare", "region_name", "Elsewhere"))
    for _ in range(150):
        change = rng.choice(
            [
                ("city_name", rng.choice(["Ayr", "Bray", "Cove"])),
                ("state_id", rng.choice("12")),
            ]
        )
        requests.append(("city", "city_id", rng.choice("12"), *change))
    source = make_source(update_request=make_update_requests(*requests))
    assert set(assert_replay_is_sequential(spark, source, target)) == {
        "refused",
        "one_row",
    }
    assert len(written_rows) < 60


def test_replay_matches_orders_on_updated_order_dates(spark, make_source, target):
    dates = [f"2024-01-0{n}" for n in range(1, 6)]
    rng = random.Random(4)
    requests = []
    orders = [(f"ORD-{n}", dates[n % 3], None, 1, "CUST-000001") for n in range(12)]
    for _ in range(10):
        requests.append(
            (
                "order",
                "order_id",
                f"ORD-{rng.randrange(4)}",
                "order_date",
                rng.choice(dates),
            )
        )
        requests.append(
            ("order", "order_date", rng.choice(dates), "ship_date", rng.choice(dates))
        )
    source = make_source(
        wh_order=orders, update_request=make_update_requests(*requests)
    )
    assert {"refused", "one_row", "many_rows"} <= set(
        assert_replay_is_sequential(spark, source, target)
    )
