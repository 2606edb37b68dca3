"""Pure-Python reference warehouse that stores tables as lists of dicts and checks constraints row by row."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

from tests.support.shops import read_dataset

LOOKUPS = ["region", "country", "category", "segment", "ship_mode"]
COLUMNS = {name: [f"{name}_id", f"{name}_name"] for name in LOOKUPS} | {
    "sub_category": ["sub_category_id", "sub_category_name", "category_id"],
    "state": ["state_id", "state_name", "country_id", "region_id"],
    "city": ["city_id", "city_name", "state_id"],
    "customer": ["customer_id", "customer_name", "segment_id", "city_id"],
    "product": ["product_id", "product_name", "sub_category_id"],
    "order": ["order_id", "order_date", "ship_date", "ship_mode_id", "customer_id"],
    "order_product": [
        "order_product_id",
        "order_id",
        "product_id",
        "quantity",
        "sales",
        "profit",
        "profit_margin",
    ],
}
TEXT_KEYED = ("customer", "product", "order")
MAX_LENGTHS = {
    "product_name": 255,
    "country_name": 100,
    "city_name": 100,
    "customer_name": 100,
}
SHIP_MODES = ("Standard Class", "Second Class", "First Class", "Same Day")


def is_blank(text: str | None) -> bool:
    return text is None or not text.strip(" ")


def is_too_long(text: str, column: str) -> bool:
    return len(text.rstrip(" ")) > MAX_LENGTHS.get(column, 50)


def is_valid_product_id(product_id: str) -> bool:
    return bool(re.fullmatch("[A-Z]{3}-[A-Z]{2}-[0-9]{8}", product_id))


def to_integer(text: str, bits: int = 64) -> int:
    if not re.fullmatch(" *[+-]?[0-9]+ *", text) or not -(2 ** (bits - 1)) <= int(
        text
    ) < 2 ** (bits - 1):
        raise ValueError(text)
    return int(text)


def to_decimal(text: str, quantum: str = "0.0001", limit: int = 10**6) -> Decimal:
    if not re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", text):
        raise ValueError(text)
    with localcontext(prec=200):
        value = Decimal(text).quantize(Decimal(quantum), ROUND_HALF_UP)
    if abs(value) >= limit:
        raise ValueError(text)
    return value


def convert(text: str | None, column: str):
    if (
        text is None
        or column.endswith("_name")
        or column.removesuffix("_id") in TEXT_KEYED
    ):
        return text
    if column.endswith("_date"):
        if not re.fullmatch(" *[0-9]{4}-[0-9]{2}-[0-9]{2} *", text):
            raise ValueError(text)
        return date.fromisoformat(text.strip())
    if column == "profit_margin":
        return to_decimal(text, "0.01", 1000)
    return to_decimal(text) if column in ("sales", "profit") else to_integer(text)


def raw_margin(line: dict) -> Decimal | None:
    """Return an order line's profit margin percentage without checking for overflow."""
    if line["sales"] is None or line["sales"] <= 0:
        return Decimal(0)
    if line["profit"] is None:
        return None
    return (100 * line["profit"] / line["sales"]).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    )


def margin_overflows(line: dict) -> bool:
    return abs(raw_margin(line) or 0) >= 1000


def with_margin(line: dict) -> dict:
    return line | {
        "profit_margin": None if margin_overflows(line) else raw_margin(line)
    }


def get_unique_keys(table: str) -> list[list[str]]:
    columns = COLUMNS[table]
    return [columns[:1]] if table in TEXT_KEYED else [columns[:1], columns[1:3]]


def violates_row_rule(table: str, row: dict, column: str) -> bool:
    """Return whether the row violates a row-level constraint involving the column."""
    value = row[column]
    if value is None:
        return column not in ("ship_date", "profit_margin")
    if isinstance(value, str) and is_too_long(value, column):
        return True
    if column == "ship_mode_name":
        return value not in SHIP_MODES
    if column.endswith("_name"):
        return column != "state_name" and is_blank(value)
    if (table, column) == ("product", "product_id"):
        return not is_valid_product_id(value)
    if column.endswith("_date"):
        return bool(
            row["ship_date"]
            and row["order_date"]
            and row["ship_date"] < row["order_date"]
        )
    if column == "quantity":
        return value <= 0
    return (column == "sales" and value < 0) or (
        column in ("sales", "profit") and margin_overflows(row)
    )


class ReferenceWarehouse:
    def __init__(self, source: str):
        members = read_dataset(source, "wh_lookup")
        self.tables = {
            name: (
                [
                    dict(zip(columns, (m["member_id"], m["member_name"])))
                    for m in members
                    if m["table_name"] == name
                ]
                if name in LOOKUPS
                else read_dataset(source, f"wh_{name}")
            )
            for name, columns in COLUMNS.items()
        }
        self.tables["order_product"] = [
            with_margin(line) for line in self.tables["order_product"]
        ]

    def find(self, table: str, column: str, value) -> list[dict]:
        return [row for row in self.tables[table] if row[column] == value]

    def write(self, table: str, row: dict, updates: dict) -> None:
        row.update(updates)

    def update(self, request: dict, apply: bool = True) -> tuple[str, int | None]:
        """Process one update request and return its outcome and matched row count (None if rejected)."""
        table, key_column, key_value, column, new_value = list(request.values())[2:]
        if None in (table, key_column, key_value, column):
            return "missing_parameter", None
        if table not in COLUMNS:
            return "unknown_table", None
        if key_column not in COLUMNS[table]:
            return "unknown_key_column", None
        if column not in COLUMNS[table]:
            return "unknown_column", None
        try:
            key = convert(key_value, key_column)
            value = convert(new_value, column)
        except ValueError:
            return "refused", None
        if column == "profit_margin" or (
            column == f"{table}_id" and table not in TEXT_KEYED
        ):
            return "refused", None
        matched = self.find(table, key_column, key)
        updated = [row | {column: value} for row in matched]
        if any(
            self._refuses(table, column, old, new, matched, updated)
            for old, new in zip(matched, updated)
        ):
            return "refused", None
        for old, new in zip(matched, updated) if apply else ():
            self.write(
                table, old, with_margin(new) if table == "order_product" else new
            )
        return ("no_rows", "one_row", "many_rows")[min(len(matched), 2)], len(matched)

    def _refuses(
        self,
        table: str,
        column: str,
        old: dict,
        new: dict,
        matched: list,
        updated: list,
    ) -> bool:
        if violates_row_rule(table, new, column):
            return True
        if column == f"{table}_id":
            child_tables = [
                child for child, columns in COLUMNS.items() if column in columns[1:]
            ]
            if old[column] != new[column] and any(
                self.find(child, column, old[column]) for child in child_tables
            ):
                return True
        elif column.endswith("_id") and not self.find(
            column.removesuffix("_id"), column, new[column]
        ):
            return True
        for key in get_unique_keys(table):
            if column in key and all(new[key_column] is not None for key_column in key):
                existing_count, removed_count, added_count = (
                    sum(
                        all(row[key_column] == new[key_column] for key_column in key)
                        for row in rows
                    )
                    for rows in (
                        self.find(table, key[0], new[key[0]]),
                        matched,
                        updated,
                    )
                )
                if existing_count - removed_count + added_count > 1:
                    return True
        return False


def read_sorted_requests(source: str) -> list[dict]:
    return sorted(
        read_dataset(source, "update_request"),
        key=lambda r: (r["requested_at"], r["request_id"]),
    )
