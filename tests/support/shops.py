"""Builders for small source datasets. All names and malformed text are synthetic test data."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.schema import TABLES
from tillhouse.sources.inputs import SCHEMAS

Shop = dict[str, list[tuple]]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,4)": pa.decimal128(10, 4),
}

HOSE = "GAR-HO-00000001"
RAKE = "GAR-TO-00000002"
LAMP = "LIG-TO-00000003"

_EDGE_CASE_NAMES = (
    None,
    "",
    "  ",
    "\t",
    "\u00a0",
    "x" * 51,
    "y" * 256,
    "z" * 48 + " " * 300,
    "\uffee",
    "𝒳" * 50,
)


def timestamp_at(minutes: int) -> datetime:
    return datetime(2024, 11, 1) + timedelta(minutes=minutes)


def add_file(source_dir: Path | str, dataset: str, rows: list[tuple]) -> None:
    """Append a Parquet part file to a dataset. Decimals and dates may be given as strings."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, SCHEMAS[dataset].split(", "))
        ]
    )

    def cast_value(value, dtype):
        if value is not None and pa.types.is_decimal(dtype):
            return Decimal(str(value))
        return (
            date.fromisoformat(value)
            if isinstance(value, str) and pa.types.is_date(dtype)
            else value
        )

    columns = {
        field.name: [cast_value(row[n], field.type) for row in rows]
        for n, field in enumerate(schema)
    }
    dataset_dir = Path(source_dir) / f"{dataset}.parquet"
    dataset_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(columns, schema),
        dataset_dir / f"part-{len(list(dataset_dir.iterdir()))}.parquet",
    )


def write_source(source_dir: Path, shop: Shop) -> str:
    for dataset in SCHEMAS:
        add_file(source_dir, dataset, shop.get(dataset, []))
    return str(source_dir)


def read_dataset(source: str, dataset: str) -> list[dict]:
    return pq.read_table(f"{source}/{dataset}.parquet").to_pylist()


def make_update_requests(*requests: tuple) -> list[tuple]:
    """Build update request rows from five-argument tuples, with sequential IDs and timestamps one minute apart."""
    return [
        (request_id, timestamp_at(request_id), *args)
        for request_id, args in enumerate(requests, start=1)
    ]


def make_valid_shop() -> Shop:
    """Build a warehouse that satisfies every constraint and a feed of five valid sales."""
    return {
        "wh_lookup": [
            *[
                ("region", 1, "North"),
                ("region", 2, "South"),
                ("country", 1, "Farland"),
            ],
            *[("category", 1, "Garden"), ("category", 2, "Lighting")],
            *[("segment", 1, "Consumer"), ("segment", 2, "Trade")],
            *[("ship_mode", 1, "Standard Class"), ("ship_mode", 2, "Same Day")],
        ],
        "wh_sub_category": [(1, "Hoses", 1), (2, "Tools", 1), (3, "Tools", 2)],
        "wh_state": [(1, "Upland", 1, 1), (2, "Lowland", 1, 2)],
        "wh_city": [(1, "Ayr", 1), (2, "Bray", 2), (3, "Cove", 2)],
        "wh_customer": [
            ("CUST-000001", "Ada", 1, 1),
            ("CUST-000002", "Bo", 1, 2),
            ("CUST-000003", "Cy", 2, 3),
        ],
        "wh_product": [(HOSE, "Hose", 1), (RAKE, "Rake", 2), (LAMP, "Lamp", 3)],
        "wh_order": [
            ("ORD-000001", "2024-01-05", "2024-01-08", 1, "CUST-000001"),
            ("ORD-000002", "2024-02-01", None, 2, "CUST-000002"),
        ],
        "wh_order_product": [
            (1, "ORD-000001", HOSE, 2, "100", "1.005"),
            (2, "ORD-000001", RAKE, 1, "50", "-5"),
            (3, "ORD-000002", HOSE, 3, "300", "0"),
        ],
        "sales_feed": [
            (
                "South",
                HOSE,
                "Garden",
                "Hoses",
                "Hose",
                "120.5",
                2,
                "12.05",
                1,
                timestamp_at(0),
            ),
            (
                "South",
                RAKE,
                "Garden",
                "Tools",
                "Rake, Wide",
                "80",
                1,
                "24",
                1,
                timestamp_at(1),
            ),
            (
                "West",
                LAMP,
                "Lighting",
                "Tools",
                "Lamp",
                "14.25",
                3,
                "-2",
                1,
                timestamp_at(2),
            ),
            (
                "West",
                "KIT-PA-00000004",
                "Kitchen",
                "Pans",
                "Pan",
                "33.3333",
                1,
                "3",
                2,
                timestamp_at(3),
            ),
            (
                "South",
                "KIT-KN-00000005",
                "Kitchen",
                "Knives",
                "Knife",
                "9",
                4,
                "4.5",
                2,
                timestamp_at(4),
            ),
        ],
    }


def awkward_shop(seed: int = 7, request_count: int = 400) -> Shop:
    """Generate low-cardinality data so that every kind of invalid value, duplicate and tie occurs many times."""
    rng = random.Random(seed)

    def pick(common_values, *edge_cases):
        return (
            rng.choice(edge_cases)
            if edge_cases and rng.random() < 0.15
            else rng.choice(common_values)
        )

    def pick_name(*common_names):
        return pick(common_names, *_EDGE_CASE_NAMES)

    def pick_date():
        return pick(
            [date(2023, 12, 20) + timedelta(days=n) for n in range(0, 400, 9)],
            None,
            date(2022, 12, 31),
        )

    def pick_sales():
        return pick(
            ["100", "12.3456", "0.5", "7"], None, "0", "-3", "0.0001", "999999.9999"
        )

    def pick_profit():
        return pick(
            ["1.005", "-1.005", "0", "4.9999", "3"],
            None,
            "5",
            "999.995",
            "-999.9949",
            "-999999.9999",
        )

    def pick_quantity():
        return pick([1, 2, 3], None, 0, -1)

    def with_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 10)

    customer_ids = [f"CUST-{n:06d}" for n in range(1, 13)] + [
        "CUST-1000000",
        "CUST-" + "9" * 19,
        "cust-5",
        "C" * 51,
    ]
    product_ids = [f"GAR-HO-{n:08d}" for n in range(14)] + [
        f"{HOSE}\n",
        "gar-ho-00000001",
        "GAR-HO-123456789",
        " ",
    ]
    order_ids = [f"ORD-{n}" for n in range(999_970, 1_000_030)] + [
        "ORD-77777777\n",
        "O" * 51,
    ]
    new_product_ids = [f"NEW-ID-{n:08d}" for n in range(10)]

    def pick_foreign_key(ids):
        return pick(ids, None, "nobody")

    def make_order_line():
        return (
            pick_foreign_key(order_ids[:-8]),
            pick_foreign_key(product_ids[2:]),
            pick_quantity(),
            pick_sales(),
            pick_profit(),
        )

    def make_feed_row():
        return (
            pick_name("North", "north", "North ", "East", "Ëast", "r" * 45),
            pick(product_ids + new_product_ids, None, ""),
            pick_name("Garden", "Lighting", "Kitchen"),
            pick_name("Hoses", "Tools", "Pans, Flat"),
            pick_name("Hose", "Rake", 'Lamp 12"', *(f"Item {n}" for n in range(200))),
            *(pick_sales(), pick_quantity(), pick_profit()),
        )

    shop = {
        "wh_lookup": [
            *[
                ("region", 1, "North"),
                ("region", 2, "South"),
                ("region", 5, "North"),
                ("region", 6, " "),
            ],
            *[
                ("country", 1, "Farland"),
                ("country", 3, "United States"),
                ("country", 4, "United States"),
            ],
            *[
                ("category", 1, "Garden"),
                ("category", 2, "Lighting"),
                ("category", 4, "Garden"),
            ],
            *[
                ("segment", 1, "Corporate"),
                ("segment", 2, "consumer"),
                ("segment", 3, "Trade" + " " * 90),
            ],
            *[
                ("ship_mode", 1, "Same Day"),
                ("ship_mode", 2, "Pigeon"),
                ("ship_mode", 3, "First Class"),
            ],
            *[
                ("ship_mode", 7, "Same Day"),
                ("warehouse", 9, "Annex"),
                ("city", 50, "Stray"),
            ],
        ],
        "wh_sub_category": [
            *make_valid_shop()["wh_sub_category"],
            (4, "Tools", 2),
            (5, "", 4),
            (8, "Lost", 9),
        ],
        "wh_state": [
            (1, "Upland", 1, 1),
            (2, "", 1, 2),
            (3, "North State", 3, 5),
            (4, "East State", 4, 2),
            (6, "s" * 96, 1, 9),
        ],
        "wh_city": [
            (1, "Ayr", 1),
            (2, "Ayr", 2),
            (3, "Upland City", 1),
            (4, "c" * 80, 3),
            (5, "Ayr", 1),
            (7, " ", 6),
        ],
        "wh_customer": with_duplicates(
            [
                (
                    key,
                    pick_name("Ada", "Bo", "Cy"),
                    pick([1, 2, 3], None, 9),
                    pick([1, 1, 2, 3, 4, 5], None, 7, 50),
                )
                for key in customer_ids + customer_ids[1:4]
            ]
        )
        + [("CUST-000400", "Di", 1, 60), ("CUST-000401", "Ed", 1, 60)],
        "wh_product": with_duplicates(
            [
                (key, pick_name("Hose", "Rake", key), pick([1, 2, 3, 4], None, 5, 8, 9))
                for key in product_ids + product_ids[3:6]
            ]
        ),
        "wh_order": with_duplicates(
            [
                (
                    key,
                    order_date,
                    pick(
                        [
                            order_date and order_date + timedelta(days=n)
                            for n in range(4)
                        ],
                        None,
                        pick_date(),
                    ),
                )
                + (pick([1, 1, 2, 3, 7], None, 9), pick_foreign_key(customer_ids))
                for key in order_ids + order_ids[:8]
                for order_date in [pick_date()]
            ]
        ),
        "wh_order_product": [(key, *make_order_line()) for key in range(-2, 600, 2)],
        "sales_feed": with_duplicates(
            [
                (*make_feed_row(), pick([1, 2, 5]), timestamp_at(rng.randrange(5000)))
                for _ in range(300)
            ]
        ),
        "line_intake": with_duplicates(
            [
                (
                    n,
                    rng.randrange(150),
                    timestamp_at(rng.randrange(20)),
                    *make_order_line(),
                )
                for n in range(250)
            ]
        ),
    }

    def make_csv_line():
        fields = ["" if value is None else str(value) for value in make_feed_row()]
        fields[5] = pick(
            [fields[5]],
            "1e3",
            " +1.23455 ",
            ".5",
            "5.",
            "999999.99995",
            "n/a",
            " ",
            "٣",
        )
        fields[6] = pick([fields[6]], "2147483648", "1.0", " 007")
        text = ",".join(
            (
                '"' + f.replace('"', '""') + '"'
                if {",", '"'} & set(f) or pick([0], 1)
                else f
            )
            for f in fields
        )
        malformed_lines = [
            None,
            "",
            f'"{text}',
            f"{text},",
            text[:25],
            f'a"b{text}',
            f'"a" {text}',
            f"\ufeff{text}",
        ]
        return pick([text, f"{text}\r"], *malformed_lines)

    def pick_column_value(column):
        generators = {
            "customer_id": lambda: pick(
                customer_ids, "CUST-000400", "CUST-000500", "CUST-000501"
            ),
            "product_id": lambda: pick(product_ids + new_product_ids[:3]),
            "order_id": lambda: pick(order_ids[:12] + order_ids[-6:], "ORD-5"),
            "order_product_id": lambda: pick(range(-2, 30, 2), " +04 ", 1),
            "ship_mode_name": lambda: pick(["Same Day", "Second Class", "Pigeon"]),
            "profit_margin": lambda: pick(["1.005", "0", "3", "1000"]),
            "order_date": pick_date,
            "ship_date": pick_date,
            "quantity": pick_quantity,
            "sales": pick_sales,
            "profit": pick_profit,
        }
        if column in generators:
            value = generators[column]()
        else:
            value = (
                pick([1, 2, 3, 4], 9)
                if column.endswith("_id")
                else pick_name("North", "Ayr", "Tools", "Ada", "Hose")
            )
        return pick(
            [None if value is None else str(value)] * 2,
            str(value),
            "2024-02-30",
            "2024-1-5",
            "1,5",
            None,
        )

    def make_update_args():
        table = TABLES[
            pick(["order", "order_product", "customer", "product"] * 3 + list(TABLES))
        ]
        key_column = pick([table.key] * 3 + [rng.choice(table.columns)])
        column = rng.choice(table.columns)
        args = [
            table.name,
            key_column,
            pick_column_value(key_column),
            column,
            pick_column_value(column),
        ]
        if rng.random() < 0.08:
            corrupt_index = rng.choice([0, 1, 3])
            args[corrupt_index] = rng.choice(
                [
                    None,
                    args[corrupt_index].upper(),
                    f"{args[corrupt_index]} ",
                    "%s'; --",
                ]
            )
        return args

    shop["feed_csv"] = with_duplicates(
        [(f"feed-{n % 2}.csv", n // 2 + 1, make_csv_line()) for n in range(300)]
    )
    shop["update_request"] = [
        (n, timestamp_at(rng.randrange(100)), *make_update_args())
        for n in range(request_count)
    ]
    return shop | make_later_snapshot(shop, rng)


def make_later_snapshot(shop: Shop, rng: random.Random) -> Shop:
    """Build a later snapshot with random inserts, deletes, duplicates and updates that reuse other rows' values."""

    def derive_key(key):
        return key + 1001 if isinstance(key, int) else f"{key[:-3]}7{key[-2:]}"

    def mutate_rows(rows, allow_duplicates=True, change_rate=0.1):
        mutated_rows = []
        for row in rows:
            column_index = rng.randrange(1, len(row))
            value = rng.choice(rows)[column_index]
            if isinstance(value, int) or str(value).startswith(
                ("CUST-", "ORD-", "GAR-")
            ):
                value = rng.choice([value, derive_key(value)])
            updated = (*row[:column_index], value, *row[column_index + 1 :])
            mutated_rows += (
                rng.choice([[], [updated], [row, updated][: 1 + allow_duplicates]])
                if rng.random() < change_rate
                else [row]
            )
            if rng.random() < (0.7 if len(rows) < 10 else 0.2):
                name = (
                    f"{updated[1]} II"
                    if len(rows) < 10 and rng.random() < 0.8
                    else updated[1]
                )
                mutated_rows += [
                    (derive_key(row[0]), name, *updated[2:])
                ] * rng.randint(1, 1 + allow_duplicates)
        return mutated_rows

    def align_to_schema(dataset, table, columns, rows):
        field_names = [field.split()[0] for field in SCHEMAS[dataset].split(", ")]
        return [
            tuple(
                map({"table_name": table, **dict(zip(columns, row))}.get, field_names)
            )
            for row in rows
        ]

    snapshot = {
        "later_hierarchy": [],
        "later_master": align_to_schema("later_master", "city", ["city_id"], [(77,)]),
    }
    for table in ("region", "country", "category", "segment", "ship_mode", "warehouse"):
        members = mutate_rows(
            [row[1:] for row in shop["wh_lookup"] if row[0] == table], change_rate=0.05
        ) + [(None, "No id")]
        snapshot["later_hierarchy"] += align_to_schema(
            "later_hierarchy", table, ["member_id", "member_name"], members
        )
    for table in ("sub_category", "state", "city", "customer", "product"):
        dataset = "later_hierarchy" if TABLES[table].has_identity else "later_master"
        snapshot[dataset] += align_to_schema(
            dataset, table, TABLES[table].columns, mutate_rows(shop[f"wh_{table}"])
        )
    order_lines = mutate_rows(shop["wh_order_product"], allow_duplicates=False)
    return snapshot | {
        "later_order": mutate_rows(shop["wh_order"]),
        "later_order_product": order_lines,
    }
