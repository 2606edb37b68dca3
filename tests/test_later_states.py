"""Tests for jobs that span two warehouse snapshots: validated appends and materialized view maintenance."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from tests.support import plain
from tests.support.compare import row_multiset, connect
from tests.support.shops import HOSE, read_dataset
from tillhouse.crosscheck import sql_for
from tillhouse.loading.append import append_batch, append_rows, append_rows_checked
from tillhouse.plans.changes import warehouse_changes
from tillhouse.quality.gate import RuleViolationError
from tillhouse.reports.stored_view import STORED_VIEW_TABLE, maintain_sales_view
from tillhouse.reports.view import sales_analytics
from tillhouse.schema import TABLES
from tillhouse.sources.inputs import literal_rows
from tillhouse.sources.warehouse import Warehouse


def later_dataset(table: str) -> str:
    if table in ("order", "order_product"):
        return f"later_{table}"
    return "later_master" if table in plain.TEXT_KEYED else "later_hierarchy"


def stored_columns(table: str) -> list[str]:
    return [column for column in plain.COLUMNS[table] if column != "profit_margin"]


def later_rows(source: str, table: str) -> list[dict]:
    source_columns = (
        ["member_id", "member_name"]
        if table in plain.LOOKUPS
        else stored_columns(table)
    )
    rows = [
        row
        for row in read_dataset(source, later_dataset(table))
        if row.get("table_name", table) == table
    ]
    return [
        {
            column: row[name]
            for column, name in zip(stored_columns(table), source_columns)
        }
        for row in rows
    ]


def reference_append(source: str) -> tuple[list[tuple], plain.ReferenceWarehouse]:
    warehouse = plain.ReferenceWarehouse(source)
    outcomes = []
    id_maps = {}
    for table, stored_rows in warehouse.tables.items():
        key, foreign_keys = f"{table}_id", [
            c for c in plain.COLUMNS[table][1:] if c.endswith("_id")
        ]
        id_maps[key] = {row[key]: row[key] for row in stored_rows}
        existing_keys = {
            value for row in stored_rows for value in key_values(table, row)
        }
        batch_keys = set()
        for row in sorted(
            later_rows(source, table),
            key=lambda row: [(v is None, v) for v in row.values()],
        ):
            values = None
            if any(plain.violates_row_rule(table, row, column) for column in row):
                outcome = "broken"
            elif any(row[column] not in id_maps[column] for column in foreign_keys):
                outcome = "unknown_parent"
            elif key_values(table, row) & existing_keys:
                outcome = "duplicate"
            else:
                outcome = (
                    "duplicate" if key_values(table, row) & batch_keys else "appended"
                )
                batch_keys |= key_values(table, row)
            if outcome == "appended":
                has_natural_key = table in plain.TEXT_KEYED
                id_maps[key][row[key]] = (
                    row[key]
                    if has_natural_key
                    else max((other[key] for other in stored_rows), default=0) + 1
                )
                new_row = row | {
                    column: id_maps[column][row[column]]
                    for column in (key, *foreign_keys)
                }
                stored_rows.append(
                    plain.with_margin(new_row) if table == "order_product" else new_row
                )
                values = [as_text(value) for value in new_row.values()]
            outcomes.append((table, as_text(row[key]), outcome, values))
    return outcomes, warehouse


def as_text(value) -> str | None:
    return None if value is None else str(value)


def key_values(table: str, row: dict) -> set[tuple]:
    return {
        tuple((column, row[column]) for column in key)
        for key in plain.get_unique_keys(table)
    }


def test_checked_append_matches_row_by_row_inserts_and_is_idempotent(
    spark, source, target
):
    outcomes, expected = reference_append(source)
    for _ in range(2):
        assert row_multiset(append_rows_checked(spark, source, target)) == row_multiset(
            outcomes
        )
    warehouse = Warehouse(spark, target)
    assert warehouse.version == 1
    for table, rows in expected.tables.items():
        assert row_multiset(warehouse[table]) == row_multiset(rows), table
    rejected = [
        (outcome,)
        for table, _, outcome, _ in outcomes
        if table == "city" and outcome != "appended"
    ]
    assert row_multiset(warehouse["rejected_city"].select("outcome")) == row_multiset(
        rejected
    )


def test_dimension_append_adds_new_members_and_rejects_duplicates_and_orphans(
    spark, make_source, target
):
    warehouse = Warehouse(spark, target, make_source())
    incoming_rows = [("Ayr", 1), ("Dun", 9), ("Ely", 1), ("Ely", 1), ("Ayr", 2)]
    cities_df = literal_rows(spark, incoming_rows, "city_name string, state_id int")
    with pytest.raises(RuleViolationError, match="city"):
        append_rows(warehouse, "city", cities_df, strict=True)
    assert (warehouse.latest().version, warehouse["city"].count()) == (0, 3)

    assert row_multiset(append_rows(warehouse, "city", cities_df)) == row_multiset(
        [(4, "Ayr", 2), (5, "Ely", 1)]
    )
    rejected = [
        ("Dun", "unknown_parent", "unknown_state"),
        *((name, "duplicate", "unique") for name in ("Ayr", "Ely")),
    ]
    assert row_multiset(
        warehouse["rejected_city"].select("city_name", "outcome", "reject_reason")
    ) == row_multiset(rejected)


def test_append_defaults_omitted_columns_and_rejects_malformed_id(
    spark, make_source, target
):
    warehouse = Warehouse(spark, target, make_source())
    products_df = literal_rows(
        spark, [(HOSE.lower(), "Hose", 1)], TABLES["product"].ddl
    )
    orders_df = literal_rows(
        spark, [(1, "CUST-000001")], "ship_mode_id bigint, customer_id string"
    )
    assert row_multiset(
        append_batch(warehouse, {"product": products_df, "order": orders_df})
    ) == row_multiset(
        [
            ("product", HOSE.lower(), "broken", None),
            (
                "order",
                None,
                "appended",
                ["ORD-000003", str(date.today()), None, "1", "CUST-000001"],
            ),
        ]
    )
    with pytest.raises(ValueError, match="product_id has no default"):
        append_rows(warehouse, "product", products_df.drop("product_id"))


def test_warehouse_changes_diffs_two_directories_in_either_direction(
    spark, make_source
):
    base_dir = make_source()
    modified_dir = make_source(
        wh_city=[(1, "Ayr", 1), (2, "Bray", 2), *[(3, "cove", 2)] * 2]
    )
    changes = [
        ("city", "3", ["3", "Cove", "2"], "lost", 1),
        ("city", "3", ["3", "cove", "2"], "gained", 2),
    ]
    assert row_multiset(
        warehouse_changes(spark, base_dir, later=modified_dir)
    ) == row_multiset(changes)
    reverse_diff_df = warehouse_changes(spark, modified_dir, later=base_dir)
    assert row_multiset(reverse_diff_df.select("change", "copies")) == row_multiset(
        [("gained", 1), ("lost", 2)]
    )


def views_by_line(source: str) -> list[dict[int, Counter]]:
    """Return the view rows of the initial and later snapshots, each grouped by order line ID."""
    statement = sql_for(sales_analytics).replace(
        "SELECT region_name,", "SELECT order_product_id, region_name,"
    )
    connection = connect(source)
    views = [defaultdict(Counter), defaultdict(Counter)]
    for view in views:
        for row in connection.execute(statement).fetchall():
            view[row[0]][row] += 1
        connection.execute("CREATE OR REPLACE VIEW wh_lookup AS FROM later_hierarchy")
        for table in list(plain.COLUMNS)[len(plain.LOOKUPS) :]:
            predicate = (
                "true"
                if later_dataset(table) == f"later_{table}"
                else f"table_name = '{table}'"
            )
            query = f"SELECT {', '.join(stored_columns(table))} FROM {later_dataset(table)} WHERE {predicate}"
            connection.execute(f"CREATE OR REPLACE VIEW wh_{table} AS {query}")
    return views


def test_materialized_view_refresh_recovers_after_interruption(
    spark, source, target, monkeypatch
):
    earlier, later = views_by_line(source)
    states = {
        line: "kept" if rows == earlier.get(line) else "changed"
        for line, rows in later.items()
    }
    states |= dict.fromkeys(later.keys() - earlier.keys(), "entered")
    expected = [
        (*row, states[line]) for line, rows in later.items() for row in rows.elements()
    ]
    original_commit = Warehouse.commit

    def fail_on_second_commit(warehouse, **changes):
        if warehouse.version == 1:
            raise InterruptedError
        return original_commit(warehouse, **changes)

    if earlier:
        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            patched.setattr(Warehouse, "commit", fail_on_second_commit)
            maintain_sales_view(spark, source, target)
        initial_view_df = Warehouse(spark, f"{target}/view")[STORED_VIEW_TABLE]
        assert row_multiset(initial_view_df) == row_multiset(
            row for rows in earlier.values() for row in rows.elements()
        )
        assert (
            set(states.values()) == {"kept", "changed", "entered"}
            and earlier.keys() - later.keys()
        )

    for _ in range(2):
        assert row_multiset(maintain_sales_view(spark, source, target)) == row_multiset(
            expected
        )
        assert Warehouse(spark, f"{target}/view").version == 1 + bool(earlier)
