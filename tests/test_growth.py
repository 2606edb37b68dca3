"""Total and per-task shuffle row counts of jobs when no table is small enough to broadcast."""

import pytest

from tests.support.compare import row_multiset
from tests.support.events import shuffle_reads
from tests.support.shops import timestamp_at, make_valid_shop, write_source
from tillhouse.jobs import JOBS
from tillhouse.loading.append import append_batch
from tillhouse.operators import key_sets, sizing
from tillhouse.sources.inputs import read_later_state
from tillhouse.sources.warehouse import Warehouse

LINE_COUNT = 20_000
ORDER_COUNT = 1_000
CUSTOMER_COUNT = 20


def product_id(number: int) -> str:
    return f"GAR-HO-{number:08d}"


@pytest.fixture(scope="module")
def busy_shop(tmp_path_factory) -> str:
    """Synthetic sales with a hot product, a hot order, some duplicate, null and orphan IDs, and a few later changes."""
    shop = make_valid_shop()
    customers = [
        (f"CUST-{n}", f"Buyer {n}", 1, 1 + n % 3) for n in range(CUSTOMER_COUNT)
    ]
    products = [
        (product_id(n), f"Item {n}", 9 if n == 8 else 1 + n % 3)
        for n in [*range(150), 5]
    ]
    orders = [
        (f"ORD-{n}", "2023-05-01", None, 1, f"CUST-{n % CUSTOMER_COUNT}")
        for n in range(ORDER_COUNT)
    ]
    orders.append(("ORD-3", "2023-06-01", None, 1, "CUST-4"))
    lines = []
    for n in range(LINE_COUNT):
        order, position = divmod(n, LINE_COUNT // ORDER_COUNT)
        product = product_id(position and position + order % CUSTOMER_COUNT)
        lines.append(
            (
                n,
                f"ORD-{min(order, 970)}",
                {7: None, 9: product_id(999)}.get(n, product),
                1,
                1 + n % 7,
                "0.5",
            )
        )
    later_lines = [(*line[:5], "0.25") if line[0] == 41 else line for line in lines[1:]]
    later_lines.append((LINE_COUNT + 5, "ORD-1", product_id(100), 1, "2", "1"))
    hierarchy = [(*row, *[None] * 9) for row in shop["wh_lookup"]]
    hierarchy += [
        ("sub_category", None, None, *row, *[None] * 6)
        for row in shop["wh_sub_category"]
    ]
    hierarchy += [("state", *[None] * 5, *row, None, None) for row in shop["wh_state"]]
    hierarchy += [
        ("city", *[None] * 5, state, None, None, None, key, name)
        for key, name, state in shop["wh_city"]
    ]
    master = [("customer", *row, None, None, None) for row in customers]
    master += [("product", *[None] * 4, *row) for row in products]
    shop |= {
        "wh_customer": customers,
        "wh_product": products,
        "wh_order": orders,
        "wh_order_product": lines,
    }
    shop |= {"later_hierarchy": hierarchy, "later_master": master}
    shop |= {"later_order": orders, "later_order_product": later_lines}
    shop["line_intake"] = [
        (n, 1, timestamp_at(n), f"ORD-{n}", product_id(n % 2 * 120), 2, "9", "3")
        for n in range(30)
    ]
    return write_source(tmp_path_factory.mktemp("source"), shop)


@pytest.fixture
def run_as_large(spark, busy_shop, set_conf, monkeypatch, tmp_path):
    """Assert a job's output is unchanged with lowered size thresholds. Return it and per-task shuffle row counts."""

    def run(
        job: str, ignored_columns: tuple[str, ...] = ()
    ) -> tuple[list[tuple], list[int]]:
        expected = row_multiset(JOBS[job](spark, busy_shop).drop(*ignored_columns))
        set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        monkeypatch.setattr(sizing, "ROWS_PER_TASK", 500)
        monkeypatch.setattr(key_sets, "FEW_KEYS", 0)
        with shuffle_reads(spark, tmp_path) as reads:
            rows = row_multiset(JOBS[job](spark, busy_shop).drop(*ignored_columns))
        assert rows == expected
        return list(rows.elements()), reads

    return run


@pytest.mark.parametrize(
    ("key", "max_blocks"), [("id", 2**18), ("id * 5000", 2), ("string(id)", 2)]
)
def test_key_set_matches_join_semantics_even_with_full_bitmap(
    spark, monkeypatch, key, max_blocks
):
    monkeypatch.setattr(key_sets, "FEW_KEYS", 0)
    monkeypatch.setattr(key_sets, "MAX_BLOCKS", max_blocks)
    df = spark.range(-1_500, 1_500).selectExpr("id", f"if(id = 3, NULL, {key}) AS key")
    key_set = key_sets.KeySet(df.union(df).where("id % 3 = 0"), ["key"])
    expected = {n: n % 3 == 0 and n != 3 for n in range(-1_500, 1_500)}
    assert row_multiset(key_set.flag(df, "is_found").drop("key")) == row_multiset(
        expected.items()
    )
    combined_df = (
        key_set.found(df)
        .selectExpr("id", "true")
        .union(key_set.missing(df).selectExpr("id", "false"))
    )
    assert row_multiset(combined_df) == row_multiset(expected.items())


def test_view_refresh_avoids_full_shuffle(
    spark, busy_shop, target, set_conf, monkeypatch, tmp_path
):
    with monkeypatch.context() as patched:
        patched.setattr(
            "tillhouse.reports.stored_view.refresh_view", lambda store, later: None
        )
        JOBS["maintain_sales_view"](spark, busy_shop, target)
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(key_sets, "FEW_KEYS", -1)
    with shuffle_reads(spark, tmp_path) as reads:
        states = dict(
            JOBS["maintain_sales_view"](spark, busy_shop, target)[
                "order_product_id", "line_state"
            ].collect()
        )
    assert {line: state for line, state in states.items() if state != "kept"} == {
        41: "changed",
        LINE_COUNT + 5: "entered",
    }
    assert 0 not in states and 1 in states
    assert 0 < sum(reads) < LINE_COUNT


def test_streaming_upsert_does_not_shuffle_unchanged_lines(run_as_large):
    lines, reads = run_as_large("stream_upsert_lines")
    assert len(lines) == LINE_COUNT + 15
    assert sum(reads) < LINE_COUNT / 2


def test_incoming_lines_are_not_shuffled_per_rule(
    spark, busy_shop, target, set_conf, monkeypatch, tmp_path
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(key_sets, "FEW_KEYS", -1)
    batch = {"order_product": read_later_state(spark, busy_shop)["order_product"]}
    with shuffle_reads(spark, tmp_path) as reads:
        outcomes = row_multiset(
            append_batch(Warehouse(spark, target, busy_shop), batch).select("outcome")
        )
    assert outcomes == {
        ("appended",): 1,
        ("broken",): 1,
        ("unknown_parent",): 1,
        ("duplicate",): LINE_COUNT - 3,
    }
    assert 0 < sum(reads) < LINE_COUNT / 2


def test_region_report_limits_lines_per_task(run_as_large):
    rows, reads = run_as_large("sales_by_region")
    assert {row[0] for row in rows} == {"North", "South"}
    assert max(reads) < LINE_COUNT / 8


def test_customer_clustering_limits_lines_per_task(run_as_large):
    rows, reads = run_as_large("cluster_customers", ignored_columns=("cluster_no",))
    assert len(rows) == CUSTOMER_COUNT
    assert max(reads) < LINE_COUNT / 8


def test_quality_gate_limits_keys_per_task(run_as_large):
    rows, reads = run_as_large("publish_if_valid")
    assert ("order_product", "foreign_key", 1) in rows
    assert max(reads) < LINE_COUNT / 8


def test_recommendations_limit_lines_per_task(run_as_large):
    rows, reads = run_as_large("recommend_products")
    # With the hot order, CUST-10 has bought every product that was sold, which leaves none to recommend.
    assert row_multiset(row[:1] for row in rows) == {
        (f"CUST-{n}",): 10 for n in range(CUSTOMER_COUNT) if n != 10
    }
    assert max(reads) < LINE_COUNT / 8


def test_drilldown_limits_lines_per_task(run_as_large):
    rows, reads = run_as_large("geography_drilldown")
    assert sorted(row[0] for row in rows) == [1, 2, 2, 3, 3, 3]
    assert max(reads) < LINE_COUNT / 8


def test_storing_and_refreshing_region_report_shuffles_lines_once(run_as_large):
    rows, reads = run_as_large("refresh_region_report")
    assert all(new_sales > old_sales for _, old_sales, _, new_sales, _ in rows)
    assert sum(reads) < 2 * LINE_COUNT


def test_unique_key_check_limits_keys_per_task(run_as_large):
    rows, reads = run_as_large("check_unique_keys")
    assert ("order", "primary_key", "ORD-3", "", 2) in rows
    assert max(reads) < LINE_COUNT / 8


def test_customer_clustering_limits_orders_per_task(
    spark, make_source, monkeypatch, tmp_path
):
    # Synthetic single-line orders. One customer has half of them, and one order is duplicated.
    order_count = 12_000
    orders = [
        (f"ORD-{n}", "2024-12-01", None, 1, f"CUST-{n % 2 and n % 400}")
        for n in range(order_count)
    ]
    source = make_source(
        wh_customer=[(f"CUST-{n}", f"Buyer {n}", 1, 1) for n in range(400)],
        wh_product=[(product_id(0), "Item", 1)],
        wh_order=[
            *orders,
            ("ORD-1", "2024-12-30", None, 1, "CUST-1"),
            ("ORD-3", None, None, 1, "CUST-2"),
        ],
        wh_order_product=[
            (n, f"ORD-{n}", product_id(0), 1, 2, "0.5") for n in range(order_count)
        ],
    )
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 500)
    with shuffle_reads(spark, tmp_path) as reads:
        rows = JOBS["cluster_customers"](spark, source).collect()
    expected = {f"CUST-{n}": (30, 30, 60) for n in range(3, 400, 2)}
    assert {row[0]: row[1:4] for row in rows} == expected | {
        "CUST-0": (30, 6_000, 12_000),
        "CUST-1": (1, 30, 62),
    }
    assert len(rows) == 201
    assert max(reads) < order_count / 8
