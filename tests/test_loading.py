"""Tests for load steps: idempotency, rejected rows and random data generation."""

from collections import Counter
from datetime import date, timedelta
from math import sqrt
from statistics import fmean

from tests.support import plain
from tests.support.compare import row_multiset
from tests.support.shops import timestamp_at, read_dataset, make_valid_shop
from tillhouse.loading.append import append_orders_with_defaults, append_rows
from tillhouse.loading.dimensions import (
    load_products,
    load_states_and_cities,
    seed_lookups,
)
from tillhouse.loading.filler import (
    generate_customers,
    generate_order_lines,
    generate_orders,
)
from tillhouse.sources.inputs import literal_rows
from tillhouse.sources.warehouse import Warehouse


def test_dimension_loads_are_idempotent(spark, make_source, target):
    malformed = (
        "South",
        "bad",
        "Garden",
        "Hoses",
        "Hose",
        "1",
        1,
        "0",
        1,
        timestamp_at(9),
    )
    source = make_source(sales_feed=[*make_valid_shop()["sales_feed"], malformed])

    def load_and_count_inserts():
        return (
            seed_lookups(spark, source, target).where("is_new").count(),
            load_products(spark, source, target).where("is_new").count(),
            load_states_and_cities(spark, source, target).count(),
        )

    assert load_and_count_inserts() == (5, 2, 6)
    assert load_and_count_inserts() == (0, 0, 0)
    rejected_df = Warehouse(spark, target)["rejected_products"]
    assert rejected_df.select("product_id", "reject_reason").collect() == [
        ("bad", "id_format")
    ]


def test_append_preserves_existing_orders_and_rejects_invalid_ones(
    spark, make_source, target
):
    orders = make_valid_shop()["wh_order"] + [
        ("ORD-7", None, None, None, "CUST-000001"),
        ("x", None, None, 1, "nobody"),
    ]
    source = make_source(wh_order=orders)
    appended = append_orders_with_defaults(spark, source, target).collect()

    assert appended == [("ORD-000008", date(2024, 12, 31), None, 2, "CUST-000002")]
    warehouse = Warehouse(spark, target)
    assert row_multiset(warehouse["order"]) == row_multiset(
        read_dataset(source, "wh_order") + appended
    )
    assert row_multiset(
        warehouse["rejected_order"].select("reject_reason")
    ) == row_multiset([("not_null",), ("unknown_customer",)])


def test_explicit_null_is_not_replaced_by_default(spark, make_source, target):
    warehouse = Warehouse(spark, target, make_source())
    batch_df = literal_rows(
        spark,
        [(None, 1, "CUST-000001")],
        "order_date date, ship_mode_id bigint, customer_id string",
    )
    assert append_rows(warehouse, "order", batch_df, ["customer_id"]).isEmpty()


def test_customers_with_overlong_names_do_not_consume_ids(spark, make_source, target):
    source = make_source(wh_city=[(1, "c" * 90, 1), (2, "Bray", 2)])
    assert row_multiset(
        generate_customers(spark, source, target).select("customer_id", "customer_name")
    ) == row_multiset(
        [
            ("CUST-000004", "Customer from Bray - Consumer"),
            ("CUST-000005", "Customer from Bray - Trade"),
        ]
    )
    warehouse = Warehouse(spark, target)
    assert (warehouse["customer"].count(), warehouse["rejected_customer"].count()) == (
        5,
        2,
    )


def test_generated_orders_sample_20_percent_of_customer_weekdays_with_sequential_ids(
    spark, data_dir, set_conf
):
    source = str(data_dir / "sf0.001")
    orders = generate_orders(spark, source).collect()

    orders.sort(
        key=lambda order: (order.order_date, len(order.customer_id), order.customer_id)
    )
    assert [order.order_id for order in orders] == [
        f"ORD-{n:06d}" for n in range(1, len(orders) + 1)
    ]
    assert len({(order.order_date, order.customer_id) for order in orders}) == len(
        orders
    )
    assert {(order.ship_date - order.order_date).days for order in orders} == {
        1,
        2,
        3,
        4,
        5,
    }
    assert len({order.ship_mode_id for order in orders}) == 1

    customer_count = len(
        {row["customer_id"] for row in read_dataset(source, "wh_customer")}
    )
    weekdays = [
        day
        for n in range(367)
        if (day := date(2023, 12, 31) + timedelta(n)).weekday() < 5
    ]
    orders_per_day = Counter(order.order_date for order in orders)
    assert set(orders_per_day) == set(weekdays)
    assert all(
        abs(count - 0.2 * customer_count) <= 2 * sqrt(customer_count)
        for count in orders_per_day.values()
    )
    assert abs(len(orders) - 0.2 * customer_count * len(weekdays)) <= 2 * sqrt(
        customer_count * len(weekdays)
    )

    set_conf(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert row_multiset(generate_orders(spark, source)) == row_multiset(orders)
    assert row_multiset(generate_orders(spark, source, seed=1)) != row_multiset(orders)


def test_generated_lines_have_three_products_per_order(spark, sample, target, set_conf):
    lines = sorted(generate_order_lines(spark, sample, target).collect())

    order_ids = sorted(
        {row["order_id"] for row in read_dataset(sample, "wh_order")},
        key=lambda key: (len(key), key),
    )
    products = sorted({line.product_id for line in lines})
    pairs = [
        (order_id, product_id) for order_id in order_ids for product_id in products
    ]
    assert len(products) == 3
    assert [line[:3] for line in lines] == [
        (n, *pair) for n, pair in enumerate(pairs, 1)
    ]
    for measure, low, high, mean, stddev in (
        ("quantity", 1, 4, 2.2, 1.17),
        ("sales", 0, 1000, 500, 288.7),
        ("profit", -50, 150, 50, 57.8),
    ):
        values = [line[measure] for line in lines]
        assert (
            low <= min(values)
            and max(values) <= high
            and all(value * 100 % 1 == 0 for value in values)
        )
        assert abs(fmean(values) - mean) <= 5 * stddev / sqrt(len(values))
    assert all(line.asDict() == plain.with_margin(line.asDict()) for line in lines)
    valid_lines = [line for line in lines if line.profit_margin is not None]
    assert len(valid_lines) < len(lines) and row_multiset(
        Warehouse(spark, target)["order_product"]
    ) == row_multiset(valid_lines)

    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert sorted(generate_order_lines(spark, sample).collect()) == lines
