"""Tests for single-column updates, order line merges and deletes."""

from collections import defaultdict

import pytest

from tests.support import plain
from tests.support.compare import row_multiset, sql
from tests.support.shops import HOSE, LAMP, RAKE, timestamp_at, read_dataset
from tillhouse.sources.warehouse import Warehouse
from tillhouse.updates.deletes import restrict_delete
from tillhouse.updates.lines import (
    append_batches_atomically,
    insert_lines_if_absent,
    upsert_order_lines,
)
from tillhouse.updates.single import update_column

ADA = ("customer", "customer_id", "CUST-000001")
FIRST_ORDER = ("order", "order_id", "ORD-000001")
FIRST_ORDER_LINE = ("order_product", "order_product_id", " +1")

INTAKE = [
    (1, 1, timestamp_at(5), "ORD-000001", HOSE, 9, "90", "9"),
    (2, 1, timestamp_at(1), "ORD-000001", HOSE, 8, "80", "8"),
    (3, 2, timestamp_at(2), "ORD-000002", LAMP, 1, "10", "1"),
    (4, 3, timestamp_at(3), "ORD-000002", "unknown", 1, "10", "1"),
]


@pytest.mark.parametrize(
    ("call", "status"),
    [
        ((*ADA[:2], None, "customer_name", "x"), "Error: Missing required parameters"),
        (
            ("Customer", *ADA[1:], "customer_name", "x"),
            "Error: Table Customer does not exist",
        ),
        (
            ("customer", "id", "1", "nope", "x"),
            "Error: Primary key column id does not exist in table customer",
        ),
        (
            (*ADA, "name'; --", "x"),
            "Error: Column name'; -- does not exist in table customer",
        ),
        (
            (*ADA, "city_id", "one"),
            "Error: Update of customer.city_id refused: bad_new_value",
        ),
        (
            (*ADA, "city_id", "9"),
            "Error: Update of customer.city_id refused: foreign_key",
        ),
        (
            (*ADA, "customer_name", None),
            "Error: Update of customer.customer_name refused: not_null",
        ),
        (
            (*ADA, "customer_id", "CUST-000003"),
            "Error: Update of customer.customer_id refused: primary_key",
        ),
        (
            (*ADA, "customer_id", "CUST-000009"),
            "Error: Update of customer.customer_id refused: key_has_children",
        ),
        (
            (*FIRST_ORDER, "ship_date", "2024-01-04"),
            "Error: Update of order.ship_date refused: date_order",
        ),
        (
            (*FIRST_ORDER_LINE, "product_id", RAKE),
            "Error: Update of order_product.product_id refused: unique",
        ),
        (
            (*FIRST_ORDER_LINE, "sales", "0.1"),
            "Error: Update of order_product.sales refused: margin_overflow",
        ),
        (
            ("city", "city_id", "99", "city_id", "5"),
            "Error: Update of city.city_id refused: generated_column",
        ),
        (
            ("customer", "customer_id", "nobody", "customer_name", None),
            "Warning: No rows were updated. The specified primary key value might not exist.",
        ),
        (
            (*FIRST_ORDER, "ship_date", None),
            "Success: Updated column ship_date for row with order_id = ORD-000001",
        ),
        (
            (*FIRST_ORDER_LINE, "profit", "25"),
            "Success: Updated column profit for row with order_product_id =  +1",
        ),
        (
            ("customer", "customer_name", "Cy", "customer_id", "CUST-000009"),
            "Success: Updated column customer_id for row with customer_name = Cy",
        ),
        (
            ("customer", "segment_id", "1", "city_id", "1"),
            "Warning: Multiple rows (2) were updated. This suggests the column specified is not a proper primary key.",
        ),
    ],
)
def test_update_column_returns_status_message(spark, make_source, target, call, status):
    source = make_source()
    reference = plain.ReferenceWarehouse(source)
    _, matched_rows = reference.update(dict(enumerate([None, None, *call])))

    assert update_column(Warehouse(spark, target, source), *call) == status
    warehouse = Warehouse(spark, target, source)
    assert warehouse.version == bool(matched_rows)
    if matched_rows:
        assert row_multiset(warehouse[call[0]]) == row_multiset(
            reference.tables[call[0]]
        )


def test_single_row_update_patches_large_table_and_preserves_rows_with_same_key(
    spark, make_source, target
):
    customers = [(f"CUST-{n:06d}", f"Name {n}", 1, 1) for n in range(20_000)] + [
        ("CUST-000007", "Twin", 1, 1)
    ]
    warehouse = Warehouse(spark, target, make_source(wh_customer=customers))
    assert update_column(
        warehouse, "customer", "customer_name", "Twin", "city_id", "2"
    ).startswith("Success")
    assert [layer_type for layer_type, _ in warehouse.layers("customer")] == [
        "source",
        "patch",
    ]
    assert row_multiset(warehouse["customer"]) == row_multiset(
        [*customers[:-1], ("CUST-000007", "Twin", 1, 2)]
    )


def test_failed_commit_returns_error_message(spark, make_source, target):
    stale_warehouse = Warehouse(spark, target, make_source())
    stale_warehouse.latest().commit()
    assert update_column(stale_warehouse, *ADA, "customer_name", "Al").startswith(
        "Error: "
    )
    assert stale_warehouse["customer"].where("customer_name = 'Al'").isEmpty()


@pytest.mark.parametrize(
    ("job", "quantity"), [(insert_lines_if_absent, 2), (upsert_order_lines, 9)]
)
def test_intake_merge_is_idempotent(spark, make_source, target, job, quantity):
    source = make_source(line_intake=INTAKE)
    for _ in range(2):
        job(spark, source, target)
        warehouse = Warehouse(spark, target)
        lines_df = warehouse["order_product"].select(
            "order_product_id", "product_id", "quantity"
        )
        assert row_multiset(lines_df) == row_multiset(
            [(1, HOSE, quantity), (2, RAKE, 1), (3, HOSE, 3), (4, LAMP, 1)]
        )
        assert warehouse["rejected_intake"].select(
            "intake_id", "reject_reason"
        ).collect() == [(4, "unknown_product")]


def test_atomic_batch_append_matches_sequential_inserts_and_is_idempotent(
    spark, source, target
):
    valid_intake_ids = {
        intake_id for (intake_id,) in sql(source, "SELECT intake_id FROM sound_intake")
    }
    existing_keys = [
        (line["order_id"], line["product_id"])
        for line in read_dataset(source, "wh_order_product")
    ]
    batches = defaultdict(dict)
    for row in read_dataset(source, "line_intake"):
        batches[row["batch_id"]][row["intake_id"]] = (
            row["order_id"],
            row["product_id"],
        )
    existing_key_set = set(existing_keys)
    committed_keys = set()
    expected = []
    for batch_id, rows in sorted(batches.items()):
        batch_keys = set(rows.values())
        violations = {
            "bad_row": set(rows) - valid_intake_ids,
            "repeated_pair": len(batch_keys) < len(rows),
            "stored_pair": batch_keys & existing_key_set,
            "earlier_batch": batch_keys & committed_keys,
        }
        outcome = next(
            (reason for reason, found in violations.items() if found), "committed"
        )
        committed_keys |= batch_keys if outcome == "committed" else set()
        expected.append(
            (batch_id, outcome, len(rows), len(rows) if outcome == "committed" else 0)
        )

    for _ in range(2):
        assert row_multiset(
            append_batches_atomically(spark, source, target)
        ) == row_multiset(expected)
    warehouse = Warehouse(spark, target)
    lines = warehouse["order_product"].collect()
    assert row_multiset(line[1:3] for line in lines) == row_multiset(
        [*existing_keys, *committed_keys]
    )
    assert len({line.order_product_id for line in lines}) == len(lines)
    assert warehouse["rolled_back_intake"].count() == sum(
        row_count - inserted_count for *_, row_count, inserted_count in expected
    )


def test_rolled_back_batch_does_not_block_later_batches(spark, make_source):
    line_keys = [("ORD-000001", LAMP), ("ORD-000002", LAMP), ("ORD-000002", RAKE)]
    batch_key_indices = [(1, 0), (2, 0), (2, 1), (3, 1), (3, 2), (4, 2)]
    intake = [
        (n, batch_id, timestamp_at(0), *line_keys[key_index], 1, "1", "0")
        for n, (batch_id, key_index) in enumerate(batch_key_indices)
    ]
    outcomes = sorted(
        append_batches_atomically(spark, make_source(line_intake=intake)).collect()
    )
    assert [batch.outcome for batch in outcomes] == ["committed", "earlier_batch"] * 2


@pytest.mark.parametrize(
    ("arguments", "remaining"),
    [
        ({"table": "customer", "by": "city_id"}, ["CUST-000001", "CUST-000002"]),
        ({"table": "category", "by": "category_name"}, [1, 2]),
        ({"table": "product", "by": "product_id"}, [HOSE, RAKE]),
        ({"table": "order_product", "by": "order_id", "where": "profit < 0"}, [1, 3]),
    ],
)
def test_restrict_delete_removes_only_unreferenced_rows(
    spark, make_source, target, arguments, remaining
):
    restrict_delete(spark, make_source(), target, **arguments)
    assert (
        sorted(row[0] for row in Warehouse(spark, target)[arguments["table"]].collect())
        == remaining
    )
