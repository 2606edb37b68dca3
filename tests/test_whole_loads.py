import logging
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import plain
from tests.support.compare import row_multiset, sql
from tests.support.shops import timestamp_at, make_valid_shop
from tillhouse.plans.deliveries import load_deliveries_incrementally
from tillhouse.plans.migration import load_warehouse, load_warehouse_direct
from tillhouse.quality.gate import RuleViolationError
from tillhouse.schema import TABLES
from tillhouse.sources.scratch import shared_folder
from tillhouse.sources.warehouse import Warehouse


def test_full_load_populates_all_tables_and_strict_failure_does_not_commit(
    spark, make_source, target, caplog
):
    feed = make_valid_shop()["sales_feed"]
    invalid = (None, *feed[0][1:])
    malformed = (feed[0][0], "bad", *feed[0][2:])
    source = make_source(sales_feed=[*feed, invalid, malformed])
    with caplog.at_level(logging.INFO, "tillhouse"):
        row_counts = {
            row.table_name: row
            for row in load_warehouse(spark, source, target).collect()
        }
    warehouse = Warehouse(spark, target)
    tables = {name: sorted(warehouse[name].collect()) for name in TABLES}

    assert [row_counts[name].made_rows for name in TABLES] == [
        2,
        1,
        3,
        3,
        4,
        5,
        2,
        2,
        6,
        5,
        50,
        150,
    ]
    assert all(
        row_counts[name].stored_rows == len(rows) for name, rows in tables.items()
    )
    assert "6 records accepted, 1 skipped" in caplog.text
    assert tables["state"] == [(1, "South State", 1, 1), (2, "West State", 1, 2)]
    assert tables["customer"][0] == (
        "CUST-000001",
        "Customer from South State City - Consumer",
        1,
        1,
    )
    assert {order.customer_id for order in tables["order"]} == {
        f"CUST-00000{n}" for n in range(1, 6)
    }
    sales_by_product = {record[1]: float(record[5]) for record in feed}
    order_lines = [
        line for line in tables["order_product"] if line.order_id == "ORD-000001"
    ]
    assert len(order_lines) == 3 and all(
        float(line.sales) == sales_by_product[line.product_id] for line in order_lines
    )
    assert row_multiset(
        warehouse["rejected_feed"].select("reject_reason")
    ) == row_multiset([("missing_text",), ("id_format",)])
    assert not list(Path(urlparse(shared_folder(spark)).path).glob("staging-*"))

    with pytest.raises(RuleViolationError, match="1 feed records"):
        load_warehouse(spark, source, target, strict=True)
    assert warehouse.latest().version == warehouse.version


def test_extending_warehouse_continues_key_sequences(spark, make_source, target):
    source = make_source()
    Warehouse(spark, target, source).commit()
    load_warehouse(spark, source, target, max_customers=1, max_orders=1, extend=True)
    stored = Warehouse(spark, target)
    assert sorted(row.order_id for row in stored["order"].collect()) == [
        f"ORD-00000{n}" for n in (1, 2, 3)
    ]
    assert [
        stored[name].count()
        for name in ("region", "customer", "product", "order_product")
    ] == [3, 4, 5, 6]


def test_direct_load_keeps_all_valid_sales_and_is_idempotent(spark, source, target):
    lines = load_warehouse_direct(spark, source, target).collect()

    valid_sales = sql(
        source,
        """SELECT product_id, quantity, sales, profit FROM staged
           WHERE well_formed AND quantity > 0 AND profit IS NOT NULL
             AND (sales = 0 OR abs(profit) < sales * 9.99995)""",
    )
    valid_sales.sort(key=lambda sale: (sale[0], sale[2], sale[1], sale[3]))
    assert row_multiset(line[:5] for line in lines) == row_multiset(
        (f"ORD-{n}", *sale) for n, sale in enumerate(valid_sales, 1)
    )
    as_of = date(2024, 12, 31)
    assert all(
        as_of - timedelta(365) <= line.order_date <= line.ship_date <= as_of
        for line in lines
    )
    assert all(line.ship_date >= as_of - timedelta(180) for line in lines)

    load_warehouse_direct(spark, source, target)
    warehouse = Warehouse(spark, target)
    assert row_multiset(
        warehouse["order_product"]
        .drop("order_product_id")
        .join(warehouse["order"], "order_id")
    ) == row_multiset(lines)


def reference_load_deliveries(
    source: str,
) -> tuple[list[tuple], plain.ReferenceWarehouse]:
    warehouse = plain.ReferenceWarehouse(source)
    inserted = []
    staged = sql(
        source,
        "SELECT delivery_no, region, category, sub_category, product_id, product_name FROM staged",
    )

    def lookup_id(table, *member):
        keys = [
            key
            for key, *attributes in map(dict.values, warehouse.tables[table])
            if tuple(attributes) == member
        ]
        return min(keys, default=None)

    def insert(table, key, name, *parent):
        warehouse.tables[table].append(
            dict(zip(plain.COLUMNS[table], (key, name, *parent)))
        )
        inserted.append((table, str(key), name, *(parent or [None]), delivery))

    def insert_missing(table, members):
        for member in sorted(set(members)):
            if lookup_id(table, *member) is None:
                insert(
                    table,
                    max(
                        (row[f"{table}_id"] for row in warehouse.tables[table]),
                        default=0,
                    )
                    + 1,
                    *member,
                )

    for delivery in sorted({record[0] for record in staged}):
        records = {record[1:] for record in staged if record[0] == delivery}
        insert_missing("region", [(region,) for region, *_ in records])
        insert_missing("category", [(category,) for _, category, *_ in records])
        insert_missing(
            "sub_category",
            [
                (sub, lookup_id("category", category))
                for _, category, sub, *_ in records
            ],
        )
        products = {
            (key, name, lookup_id("sub_category", sub, lookup_id("category", category)))
            for _, category, sub, key, name in records
        }
        for product in sorted(products):
            if plain.is_valid_product_id(product[0]) and not warehouse.find(
                "product", "product_id", product[0]
            ):
                insert("product", *product)
    return inserted, warehouse


def test_incremental_load_matches_reference_after_interruption(
    spark, source, target, monkeypatch
):
    expected_members, expected_warehouse = reference_load_deliveries(source)
    original_commit = Warehouse.commit

    def fail_on_second_commit(warehouse, **changes):
        if warehouse.version == 1:
            raise InterruptedError
        return original_commit(warehouse, **changes)

    if expected_members:
        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            patched.setattr(Warehouse, "commit", fail_on_second_commit)
            load_deliveries_incrementally(spark, source, target)
        assert Warehouse(spark, target).marks == {"finished_deliveries": [1]}

    assert row_multiset(
        load_deliveries_incrementally(spark, source, target)
    ) == row_multiset(expected_members)
    assert row_multiset(
        load_deliveries_incrementally(spark, source, target)
    ) == row_multiset(expected_members)
    stored = Warehouse(spark, target, source)
    for table in ("region", "category", "sub_category", "product"):
        assert row_multiset(stored[table]) == row_multiset(
            expected_warehouse.tables[table]
        )


def test_product_keeps_name_from_first_delivery(spark, make_source):
    sale = ("North", "NEW-ID-00000001", "Garden", "Hoses")
    source = make_source(
        sales_feed=[
            (*sale, name, "1", 1, "0", no, timestamp_at(0))
            for name, no in (("Zed", 1), ("Abe", 2))
        ]
    )
    assert load_deliveries_incrementally(spark, source).collect() == [
        ("product", sale[1], "Zed", 1, 1)
    ]
