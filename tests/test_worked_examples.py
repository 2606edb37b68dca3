"""Edge-case tests for the jobs, with hand-computed expected results.

Each case overrides some datasets of ``VALID_SHOP``. Expected rows are pipe-delimited, with ``~`` for null.
All invalid values are synthetic test data.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pytest

from tests.support.shops import (
    HOSE,
    LAMP,
    RAKE,
    timestamp_at,
    make_update_requests,
    make_valid_shop,
    write_source,
)
from tillhouse.jobs import JOBS
from tillhouse.sources.warehouse import Warehouse

VALID_SHOP = make_valid_shop()
ADA = "CUST-000001"
BO = "CUST-000002"
CY = "CUST-000003"
FIRST, SECOND = "ORD-000001", "ORD-000002"


@dataclass(frozen=True)
class Case:
    datasets: dict[str, list]
    rows: list[str]
    stored: dict[str, list[str]] = field(default_factory=dict)
    where: str = "true"


def with_extra_rows(**rows: list) -> dict[str, list]:
    return {
        dataset: VALID_SHOP[dataset] + extra_rows
        for dataset, extra_rows in rows.items()
    }


def make_order_lines(*rows: tuple) -> dict[str, list]:
    return {
        "wh_order_product": [(line_id, *row) for line_id, row in enumerate(rows, 1)]
    }


def make_lines_with_amounts(*sales_and_profits: tuple) -> dict[str, list]:
    return make_order_lines(
        *((FIRST, HOSE, 1, *amounts) for amounts in sales_and_profits)
    )


def make_sale(
    region="North",
    product=HOSE,
    category="Garden",
    sub="Hoses",
    name="Hose",
    measures=("10", 1, "1"),
    delivery=1,
):
    return region, product, category, sub, name, *measures, delivery, timestamp_at(0)


def make_feed(*sales: tuple) -> dict[str, list]:
    return {"sales_feed": list(sales)}


def order(
    order_id: str,
    order_date: str | None,
    ship_date: str | None = None,
    mode: int | None = 1,
    customer=ADA,
) -> tuple:
    return order_id, order_date, ship_date, mode, customer


CASES = {
    "check_not_null": Case(
        with_extra_rows(
            wh_customer=[("C", None, None, 1), ("C", None, 1, 1), ("D", "", 1, 1)]
        )
        | make_order_lines((FIRST, HOSE, 1, "5", None)),
        [
            "customer|customer_name|C|2",
            "customer|segment_id|C|1",
            "order_product|profit|1|1",
        ],
    ),
    "check_unique_keys": Case(
        with_extra_rows(
            wh_lookup=[
                ("region", 3, "North"),
                ("region", 4, "North "),
                ("category", 3, "North"),
            ],
            wh_city=[(4, "Ayr", 1), (5, "Ayr", 2)],
            wh_customer=VALID_SHOP["wh_customer"][:1] * 2,
        )
        | make_order_lines(
            *[
                (FIRST, HOSE, 1, "1", "0"),
                (None, HOSE, 1, "1", "0"),
                (FIRST, None, 1, "1", "0"),
            ]
            * 2
        ),
        [
            *("region|unique|North||2", "city|unique|Ayr|1|2"),
            *(
                f"customer|primary_key|{ADA}||3",
                f"order_product|unique|{FIRST}|{HOSE}|2",
            ),
        ],
    ),
    "check_foreign_keys": Case(
        with_extra_rows(
            wh_state=[(3, "Outland", 2, 2)],
            wh_city=[(4, "Dun", 3)],
            wh_order=[
                *[order("O", "2024-01-01", customer=ADA.lower())] * 2,
                order("P", None, None, None, None),
            ],
        ),
        ["state|country_id|2|1", "order|customer_id|cust-000001|2"],
    ),
    "check_text_rules": Case(
        with_extra_rows(
            wh_lookup=[
                ("region", 3, "  "),
                ("region", 4, "\t"),
                ("ship_mode", 3, "same day"),
            ],
            wh_state=[(3, "", 1, 1)],
            wh_product=[(f"{HOSE}\n", None, 1), (RAKE, "", 2), (RAKE, " ", 2)],
        ),
        [
            *("region|non_blank|3|1", "ship_mode|allowed_value|3|1"),
            *(f"product|id_format|{HOSE}\n|1", f"product|non_blank|{RAKE}|2"),
        ],
    ),
    "check_dates_and_ranges": Case(
        {
            "wh_order": [
                *[order("A", "2024-01-02", "2024-01-01")] * 2,
                order("B", "2024-01-02", "2024-01-02"),
            ]
        }
        | make_order_lines(
            (FIRST, HOSE, 0, "-0.0001", "0"),
            (FIRST, RAKE, 1, "0", "-9"),
            (FIRST, LAMP, None, None, None),
        ),
        [
            "order|ship_date|A|2",
            "order_product|quantity|1|1",
            "order_product|sales|1|1",
        ],
    ),
    "check_type_limits": Case(
        with_extra_rows(
            wh_customer=[
                ("C", "x" * 101, 1, 1),
                ("C", "x" * 103 + " ", 1, 1),
                ("D", "𝒳" * 100 + "  ", 1, 1),
            ]
        )
        | make_order_lines(
            (FIRST, HOSE, 1, "100", "-999.995"),
            (FIRST, RAKE, 1, "100", "999.9949"),
            (FIRST, LAMP, 1, "0", "5"),
        ),
        [
            "customer|customer_name|C|2|103.00",
            "order_product|profit_margin|1|1|1000.00",
        ],
    ),
    "orphan_rows": Case(
        with_extra_rows(wh_product=[("P", "Pan", 9), ("Q", "Pot", None)])
        | make_order_lines(("gone", HOSE, 1, "1", "0"), (FIRST, "gone", 1, "1", "0")),
        ["orphan_products|P|9", "orphan_products|Q|~", "orphan_lines|1|gone"],
    ),
    "validate_update_requests": Case(
        {
            "update_request": make_update_requests(
                ("nowhere", "x", None, "y", "1"),
                ("City", "city_id", "1", "city_name", "A"),
                ("city", "city_id ", "1", "nope", "A"),
                ("city", "city_name", "Ayr", "region_id", "1"),
                ("order_product", "profit_margin", "junk", "profit_margin", None),
            )
        },
        [
            "1|False|Error: Missing required parameters",
            "2|False|Error: Table City does not exist",
            "3|False|Error: Primary key column city_id  does not exist in table city",
            "4|False|Error: Column region_id does not exist in table city",
            "5|True|~",
        ],
    ),
    "import_summary": Case(
        make_feed(
            *[make_sale(product="bad", measures=(None,) * 3)] * 2,
            make_sale(" "),
            make_sale(measures=("1", 0, "0"), delivery=2),
        ),
        ["1|2|1", "2|0|1", "~|2|2"],
    ),
    "resolve_feed_keys": Case(
        with_extra_rows(
            wh_lookup=[("region", 7, "North")], wh_product=[(HOSE, "Twin", 1)]
        )
        | make_feed(
            make_sale(),
            make_sale(product="new"),
            make_sale("north", category="Lighting"),
            make_sale(name="x" * 256),
        ),
        ["North|Garden|Hoses|1|1|1|2|1", "north|Lighting|Hoses|~|2|~|1|1"],
    ),
    "feed_product_conflicts": Case(
        make_feed(
            *(
                make_sale(),
                make_sale("South", delivery=4),
                make_sale(name="hose", delivery=2),
            ),
            *(make_sale(product=RAKE), make_sale("", RAKE, name="B")),
        ),
        [
            f"{HOSE}|Hose|Garden|Hoses|2|2|1|4|True",
            f"{HOSE}|hose|Garden|Hoses|1|2|2|2|False",
        ],
    ),
    "feed_control_totals": Case(
        make_feed(
            *(
                make_sale(),
                make_sale(),
                make_sale(None, "bad"),
                make_sale(product="bad"),
            ),
            *(make_sale(measures=(None, 2, None)), make_sale(measures=("1", 1, "10"))),
        ),
        [
            *(
                "1|loaded|2|2|20.0000|2.0000",
                "1|missing_text|1|1|10.0000|1.0000",
                "1|id_format|1|1|10.0000|1.0000",
            ),
            *("1|not_null|1|2|0.0000|0.0000", "1|margin_overflow|1|1|1.0000|10.0000"),
        ],
    ),
    "feed_name_variants": Case(
        make_feed(
            make_sale(),
            make_sale(sub="hoses"),
            make_sale("NORTH ", sub="Pipes"),
            make_sale("Nörth", sub="Pipes"),
        ),
        ["region|NORTH |North|1", "sub_category|hoses|Hoses|1"],
    ),
    "load_regions_and_categories": Case(
        {"wh_lookup": [("region", 7, "North")]}
        | make_feed(
            make_sale(),
            make_sale("north"),
            make_sale("West"),
            make_sale("East", name=" "),
        ),
        [
            "region|7|North|False",
            "region|8|West|True",
            "region|9|north|True",
            "category|1|Garden|True",
        ],
        {"region": ["7|North", "8|West", "9|north"], "category": ["1|Garden"]},
    ),
    "load_sub_categories": Case(
        {"wh_sub_category": [(5, "Hoses", 1)]}
        | make_feed(
            make_sale(),
            make_sale(category="Bath"),
            make_sale(category="Lighting"),
            make_sale(sub="Axes"),
        ),
        ["5|Hoses|1|False", "6|Axes|1|True", "7|Hoses|2|True", "8|Hoses|3|True"],
        {
            "category": ["1|Garden", "2|Lighting", "3|Bath"],
            "sub_category": ["5|Hoses|1", "6|Axes|1", "7|Hoses|2", "8|Hoses|3"],
        },
    ),
    "direct_dimensions": Case(
        make_feed(make_sale("east"), make_sale("West"), make_sale("West")),
        [
            "CUST-000001|Customer 1-1|1|1|Consumer|Default City 1|West",
            "CUST-000002|Customer 1-2|1|2|Consumer|Default City 2|east",
            "CUST-000003|Customer 2-1|2|1|Corporate|Default City 1|West",
            "CUST-000004|Customer 2-2|2|2|Corporate|Default City 2|east",
            "CUST-000005|Customer 3-1|3|1|Home Office|Default City 1|West",
            "CUST-000006|Customer 3-2|3|2|Home Office|Default City 2|east",
        ],
    ),
    "overlay_feed_measures": Case(
        with_extra_rows(wh_order=[order("ORD-9", "2024-03-01")])
        | make_order_lines(
            ("ORD-9", HOSE, 7, "70", "7"),
            ("ORD-9", "new", 7, "70", "7"),
            (FIRST, HOSE, 7, "70", "7"),
        )
        | make_feed(
            make_sale(product="new"),
            *(
                make_sale(measures=m)
                for m in [("1", None, "1"), ("9", 2, None), ("3", 3, "1")]
            ),
        ),
        [f"1|ORD-9|{HOSE}|2|9.0000|~|~|True"],
        {
            "order_product": [
                f"1|ORD-9|{HOSE}|2|9.0000|~|~",
                "2|ORD-9|new|7|70.0000|7.0000|10.00",
                f"3|{FIRST}|{HOSE}|7|70.0000|7.0000|10.00",
            ]
        },
        where="is_overlaid IS NOT FALSE",
    ),
    "renumber_orders": Case(
        {
            "wh_order": [
                order("A", None),
                order("ORD-10", "2024-01-01"),
                *[order("ORD-9", "2024-01-01")] * 2,
            ]
        },
        [
            *(
                f"1|ORD-000001|ORD-9|2024-01-01|~|1|{ADA}",
                f"2|ORD-000002|ORD-9|2024-01-01|~|1|{ADA}",
            ),
            *(
                f"3|ORD-000003|ORD-10|2024-01-01|~|1|{ADA}",
                f"4|ORD-000004|A|~|~|1|{ADA}",
            ),
        ],
    ),
    "stored_profit_margin": Case(
        make_lines_with_amounts(
            ("100", "-1.005"),
            ("0", "1"),
            ("-4", "1"),
            (None, "1"),
            ("1", None),
            ("1", "10"),
        ),
        [
            *("1|-1.01|-1.01|False", "2|0.00|~|False", "3|0.00|-25.00|False"),
            *("4|0.00|~|False", "5|~|~|False", "6|~|1000.00|True"),
        ],
    ),
    "update_lines_from_intake": Case(
        make_order_lines((FIRST, HOSE, 1, "1", None), (FIRST, HOSE, 2, "2", "2"))
        | {
            "line_intake": [
                *(
                    (1, 1, timestamp_at(5), FIRST, HOSE, 3, "30", "3"),
                    (2, 1, timestamp_at(5), FIRST, HOSE, 4, "40", "2"),
                ),
                *(
                    (3, 1, timestamp_at(4), FIRST, HOSE, 5, "50", "5"),
                    (4, 1, timestamp_at(9), FIRST, HOSE, 0, "60", "6"),
                ),
                (5, 1, timestamp_at(9), FIRST, LAMP, 1, "1", "1"),
            ]
        },
        [
            "1|2|1|1.0000|~|4|40.0000|2.0000|5.00",
            "2|2|2|2.0000|2.0000|4|40.0000|2.0000|5.00",
        ],
        {
            "order_product": [
                f"{n}|{FIRST}|{HOSE}|4|40.0000|2.0000|5.00" for n in (1, 2)
            ],
            "rejected_intake": [
                f"4|1|{timestamp_at(9)}|{FIRST}|{HOSE}|0|60.0000|6.0000|range"
            ],
        },
    ),
    "reconcile_view_with_lines": Case(
        with_extra_rows(
            wh_customer=[(BO, "Twin", 1, 1)],
            wh_order=[order("lost", "2024-01-01", mode=9)],
        )
        | make_order_lines(
            *(
                (None, None, 1, None, "0"),
                (None, "gone", 1, "1", "0"),
                (None, HOSE, 1, "2", "0"),
            ),
            *(
                ("lost", HOSE, 1, "3", "0"),
                (SECOND, HOSE, 1, "4", "0"),
                (FIRST, HOSE, 1, "5", "0"),
            ),
        ),
        [
            *(
                "no_sales|1|0.0000|0|0.0000",
                "product_path|1|1.0000|0|0.0000",
                "order_missing|1|2.0000|0|0.0000",
            ),
            *(
                "order_path|1|3.0000|0|0.0000",
                "multiplied|1|4.0000|2|8.0000",
                "once|1|5.0000|1|5.0000",
            ),
        ],
    ),
    "duplicate_view_rows": Case(
        {"wh_order": [order("A", None), order("A", None), order("B", None)]}
        | make_order_lines(
            ("A", HOSE, 1, "0.3333", None),
            ("B", HOSE, 1, "0.3333", None),
            ("B", HOSE, 2, "0.3333", None),
        ),
        [
            "North|Farland|Upland|Ayr|Ada|Consumer|Garden|Hoses|Hose|~|~|Standard Class|1|0.3333|~|3|0.6666"
        ],
    ),
    "sales_cube": Case(
        make_order_lines(
            (FIRST, HOSE, -1, "1.0025", "0.005"),
            (FIRST, RAKE, 3, "1.0025", None),
            (SECOND, HOSE, None, "2", None),
        ),
        [
            f"{region}|{category}|{segment}|{totals}"
            for region, totals in [
                ("North", "2|2|2.01|0.01|0.25"),
                ("South", "1|~|2.00|~|~"),
                ("~", "3|2|4.01|0.01|0.12"),
            ]
            for category in ("Garden", "~")
            for segment in ("Consumer", "~")
        ],
    ),
    "geography_drilldown": Case(
        {"wh_city": [(1, "Ayr", 1), (2, "Ayr", 2)]},
        [
            "1|Farland|~|~|2|2|450.00|100.00",
            *(
                "2|Farland|Upland|~|1|1|150.00|33.33",
                "3|Farland|Upland|Ayr|1|1|150.00|100.00",
            ),
            *(
                "2|Farland|Lowland|~|1|1|300.00|66.67",
                "3|Farland|Lowland|Ayr|1|1|300.00|100.00",
            ),
        ],
    ),
    "profit_status_mix": Case(
        make_lines_with_amounts(("1", "-0.005"), ("2", "0"), ("3", None), ("0", "1")),
        [
            "North|Garden|Hoses|Loss|1|33.33|1.00|-0.01",
            "North|Garden|Hoses|Break-even|1|33.33|2.00|0.00",
            "North|Garden|Hoses|Profit|1|33.33|3.00|~",
        ],
    ),
    "shipping_times": Case(
        {
            "wh_order": [
                *(
                    order("A", "2024-01-10", f"2024-01-{day}")
                    for day in ("09", "10", "11", "11", "13", "20")
                ),
                *(
                    order("B", "2024-02-29"),
                    order("C", "2024-01-10", mode=9),
                    order("D", None),
                ),
            ]
        },
        [
            "Standard Class|2024-01-01|5|0|1|3.5|1|10|10",
            "Standard Class|2024-02-01|1|1|0|~|~|~|~",
        ],
    ),
    "monthly_sales_growth": Case(
        {
            "wh_order": [
                order("A", "2023-03-31"),
                order("B", "2024-01-01"),
                order("C", "2024-03-02"),
                order("D", None),
            ]
        }
        | make_order_lines(
            *(
                (order_id, HOSE, 1, sales, "0")
                for order_id, sales in zip("ABCD", ["3", "1.004", "1.004", "9"])
            )
        ),
        [
            "Garden|Consumer|2023-03-01|3.00|3.00|~|~",
            "Garden|Consumer|2024-01-01|1.00|1.00|~|~",
            "Garden|Consumer|2024-03-01|1.00|2.01|3.00|-66.53",
        ],
    ),
    "product_sales_concentration": Case(
        make_order_lines(
            *(
                (FIRST, product, 1, sales, "0")
                for product, sales in zip([RAKE, HOSE, LAMP, LAMP], "1131")
            )
        ),
        [
            f"{LAMP}|1|4.0000|4.0000|66.67",
            f"{HOSE}|2|1.0000|5.0000|83.33",
            f"{RAKE}|3|1.0000|6.0000|100.00",
        ],
    ),
    "customer_value": Case(
        {
            "wh_order": [
                order("A", "2024-12-01"),
                order("A", "2024-12-21"),
                order("B", None, customer=BO),
            ]
        }
        | make_order_lines(
            ("A", HOSE, 1, "1.0025", "1"),
            ("A", RAKE, 1, "0", "9"),
            ("B", HOSE, 1, "5", None),
        ),
        [
            f"{ADA}|1|1|2024-12-01|2024-12-21|10|2.01|2.00",
            f"{BO}|1|1|~|~|~|5.00|0.00",
            f"{CY}|0|0|~|~|~|0.00|0.00",
        ],
    ),
    "open_order_backlog": Case(
        {
            "wh_order": [
                *[order("A", "2020-01-01", "2024-01-01")] * 2,
                *(
                    order("B", "2024-06-01", "2024-06-01"),
                    order("C", "2024-07-02", "2024-07-01"),
                ),
                order("D", "2024-12-30", mode=2),
            ]
        },
        [
            *(
                "2023-12-31|Standard Class|0|0|1",
                "2024-01-01|Standard Class|0|1|0",
                "2024-06-01|Standard Class|1|1|0",
            ),
            *("2024-12-30|Same Day|1|0|1", "2024-12-31|Same Day|0|0|1"),
        ],
        where="(placed_count + shipped_count + open_count = 0) IS NOT TRUE",
    ),
}


def format_rows(df) -> list[str]:
    return sorted(
        "|".join("~" if value is None else str(value) for value in row)
        for row in df.collect()
    )


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    """Run the selected cases concurrently and return their futures, keyed by job name."""
    base_dir = tmp_path_factory.mktemp("examples")

    def run_case(name):
        case = CASES[name]
        target = str(base_dir / name / "warehouse")
        result = JOBS[name](
            spark,
            write_source(base_dir / name, VALID_SHOP | case.datasets),
            *[target] * bool(case.stored),
        )
        return format_rows(result.where(case.where)), {
            t: format_rows(Warehouse(spark, target)[t]) for t in case.stored
        }

    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_case, name) for name in selected}


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_computed_result(runs, name):
    rows, stored = runs[name].result()
    assert rows == sorted(CASES[name].rows)
    assert stored == {
        table: sorted(expected) for table, expected in CASES[name].stored.items()
    }
