from collections import Counter

from tests.support import plain
from tests.support.compare import row_multiset
from tests.support.shops import HOSE, make_valid_shop
from tillhouse.quality.audit import count_duplicates, integrity_audit
from tillhouse.quality.cleaning import ROW_OUTCOMES, publish_clean_warehouse
from tillhouse.quality.gate import count_violations, publish_if_valid
from tillhouse.sources.inputs import literal_rows
from tillhouse.sources.warehouse import Warehouse


def reference_outcomes(
    table: str, rows: list[dict], published_keys: dict[str, set]
) -> list[tuple[dict, str]]:
    outcomes, seen_keys = [], set()
    for row in sorted(
        rows, key=lambda row: [(value is None, value) for value in row.values()]
    ):
        keys = {(*key, *map(row.get, key)) for key in plain.get_unique_keys(table)}
        if any(plain.violates_row_rule(table, row, column) for column in row):
            outcomes.append((row, "broken"))
        elif any(
            row[column] not in published_keys[column]
            for column in list(row)[1:]
            if column.endswith("_id")
        ):
            outcomes.append((row, "orphaned"))
        else:
            outcomes.append((row, "surplus" if keys & seen_keys else "published"))
            seen_keys |= keys
    return outcomes


def test_cleaning_matches_row_by_row_reference_and_leaves_no_violations(
    spark, source, target
):
    report = {
        row.table_name: row[1:]
        for row in publish_clean_warehouse(spark, source, target).collect()
    }
    clean_warehouse = Warehouse(spark, target)
    published_keys = {}
    for table, rows in plain.ReferenceWarehouse(source).tables.items():
        outcomes = reference_outcomes(table, rows, published_keys)
        published = [row for row, outcome in outcomes if outcome == "published"]
        published_keys[f"{table}_id"] = {row[f"{table}_id"] for row in published}
        counts = Counter(outcome for _, outcome in outcomes)

        assert report[table] == (
            len(rows),
            *(counts[outcome] for outcome in ROW_OUTCOMES),
        )
        assert row_multiset(clean_warehouse[table]) == row_multiset(published)
        quarantined = [
            (*row.values(), outcome)
            for row, outcome in outcomes
            if outcome != "published"
        ]
        assert row_multiset(clean_warehouse[f"quarantined_{table}"]) == row_multiset(
            quarantined
        )
    assert count_violations(clean_warehouse).isEmpty()


def test_quality_gate_publishes_valid_tables_and_rejects_invalid_ones(
    spark, make_source, target
):
    assert publish_if_valid(spark, make_source(), target).isEmpty()
    line_missing_both_parents = (4, "nowhere", "nothing", 1, "1", "0")
    invalid_source = make_source(
        wh_order_product=[
            *make_valid_shop()["wh_order_product"],
            line_missing_both_parents,
        ]
    )

    assert publish_if_valid(spark, invalid_source, target).collect() == [
        ("order_product", "foreign_key", 1)
    ]
    warehouse = Warehouse(spark, target)
    assert (warehouse.version, warehouse["order_product"].count()) == (1, 3)
    assert Warehouse(spark, f"{target}/gate")["violations"].count() == 1


def test_audit_logs_only_nonzero_counts(spark, make_source, caplog):
    source = make_source(wh_product=[(HOSE, "Hose", 1)] * 3)
    assert integrity_audit(spark, source).count() == 4
    warning_messages = [
        record.message for record in caplog.records if record.levelname == "WARNING"
    ]
    assert warning_messages == ["Integrity audit: duplicate_product_ids = 2"]


def test_null_keys_count_as_duplicates(spark):
    keys_df = literal_rows(spark, [("a",), ("a",), ("a",), (None,)], "key string")
    assert count_duplicates(keys_df, "key").collect() == [(3,)]
