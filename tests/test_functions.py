from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import plain
from tillhouse.functions.calendar import date_spine, is_weekday
from tillhouse.functions.keys import business_key, id_sort_keys, key_number
from tillhouse.functions.measures import (
    line_margin_percent,
    percent,
    with_profit_margin,
)
from tillhouse.functions.rules import passes_all_rules
from tillhouse.functions.text import try_cast_strict, is_not_blank
from tillhouse.schema import MARGIN_OVERFLOW, MONEY_TYPE, PRODUCT_ID_FORMAT, TABLES
from tillhouse.sources.inputs import literal_rows


def evaluate(spark, expression, schema, values):
    return [
        row[0]
        for row in literal_rows(spark, [(value,) for value in values], schema)
        .select(expression)
        .collect()
    ]


def test_schema_declares_every_key():
    assert {name: table.columns for name, table in TABLES.items()} == plain.COLUMNS
    assert sum(len(table.parents) for table in TABLES.values()) == 11
    assert sum(bool(table.unique) for table in TABLES.values()) == 9


@pytest.mark.parametrize(
    ("sales", "profit", "stored", "unbounded", "fits"),
    [
        ("100", "1.005", "1.01", "1.01", True),
        ("100", "-1.005", "-1.01", "-1.01", True),
        ("100", "999.9949", "999.99", "999.99", True),
        ("100", "-999.995", None, "-1000.00", False),
        ("0.0001", "999999.9999", None, "999999999900.00", False),
        ("0", "5", "0", None, True),
        ("-8", "1", "0", "-12.50", True),
        (None, "1", "0", None, True),
        ("3", None, None, None, True),
    ],
)
def test_profit_margin_rounding_nulls_and_overflow(
    spark, sales, profit, stored, unbounded, fits
):
    sales, profit, stored, unbounded = (
        text and Decimal(text) for text in (sales, profit, stored, unbounded)
    )
    line_df = with_profit_margin(
        literal_rows(
            spark, [(sales, profit)], f"sales {MONEY_TYPE}, profit {MONEY_TYPE}"
        )
    )
    result_df = line_df.select(
        "profit_margin", line_margin_percent(), passes_all_rules(MARGIN_OVERFLOW)
    )
    assert result_df.collect() == [(stored, unbounded, fits)]


def test_percent_avoids_double_rounding_for_large_sums(spark):
    just_below_midpoint = (Decimal("499999999999.9999"), Decimal("9999999999999999"))
    sums_df = literal_rows(
        spark, [just_below_midpoint], "part decimal(30,4), whole decimal(30,4)"
    )
    assert sums_df.select(percent(F.col("part"), F.col("whole"))).collect() == [
        (Decimal("0.00"),)
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("column", "kind"),
    [("quantity", "bigint"), ("sales", MONEY_TYPE), ("ship_date", "date")],
)
def test_try_cast_strict_accepts_only_well_formed_values(
    spark, set_conf, ansi, column, kind
):
    set_conf({"spark.sql.ansi.enabled": ansi})
    texts = [
        None,
        "",
        " ",
        "7",
        " +07 ",
        "\t7",
        "7\n",
        "-0",
        "1.0",
        "1.",
        ".5",
        "1e3",
        "1,5",
        "٣",
        "0x1F",
        "NaN",
    ]
    texts += [
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        "0" * 60 + "1",
        "999999.99994",
        "999999.99995",
        "-0.00005",
    ]
    texts += [
        "0.00004" + "9" * 60,
        "2024",
        "2024-02-29",
        " 2024-02-29 ",
        "2023-02-29",
        "2024-1-05",
        "0000-01-01",
    ]
    texts += ["2024-01-05 noon", "2024-01-05T00:00", "1582-10-10"]

    def get_expected(text):
        try:
            return plain.convert(text, column)
        except ValueError:
            return None

    assert evaluate(
        spark, try_cast_strict(F.col("text"), kind), "text string", texts
    ) == [get_expected(text) for text in texts]


def test_is_not_blank_rejects_only_null_empty_and_spaces(spark):
    texts = [None, "", "   ", "\t", "\u00a0", " a"]
    assert evaluate(spark, is_not_blank("text"), "text string", texts) == [
        False,
        False,
        False,
        True,
        True,
        True,
    ]


def test_product_id_format(spark):
    ids = [
        "GAR-HO-30000787",
        "GAR-HO-300007870",
        "gar-ho-30000787",
        "GAR-HO-30000787\n",
        "GÄR-HO-30000787",
        None,
    ]
    assert evaluate(
        spark, passes_all_rules(PRODUCT_ID_FORMAT), "product_id string", ids
    ) == [True, *[False] * 4, True]


def test_business_keys_are_not_truncated_and_sort_numerically(spark):
    keys = evaluate(
        spark, business_key("ORD-", F.col("n")), "n bigint", [1, 999_999, 1_000_000]
    )
    assert keys == ["ORD-000001", "ORD-999999", "ORD-1000000"]
    malformed_keys = ["ORD-5\n", "ord-5", "ORD-" + "9" * 19]
    numbers = evaluate(
        spark, key_number("ORD-", "id"), "id string", keys + malformed_keys
    )
    assert numbers == [1, 999_999, 1_000_000, None, None, None]
    sorted_df = literal_rows(
        spark, [(key,) for key in [None, *sorted(keys)]], "id string"
    ).orderBy(id_sort_keys("id"))
    assert [row.id for row in sorted_df.collect()] == [*keys, None]


def test_date_spine_on_leap_day_and_weekday_flags(spark):
    (days,) = evaluate(spark, date_spine(date(2024, 2, 29)), "n int", [0])
    assert (days[0], days[-1], len(days)) == (date(2023, 2, 28), date(2024, 2, 29), 367)
    friday_to_monday = [date(2024, 1, day) for day in range(5, 9)]
    assert evaluate(spark, is_weekday("day"), "day date", friday_to_monday) == [
        True,
        False,
        False,
        True,
    ]
