"""Synthetic customers, orders and order lines that the feed lacks, generated deterministically from a seed."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import AS_OF, SEED
from tillhouse.functions.calendar import date_spine, is_weekday
from tillhouse.functions.draws import random_bool, random_bits, random_int
from tillhouse.functions.keys import business_key, id_sort_keys
from tillhouse.functions.measures import with_profit_margin
from tillhouse.functions.rules import violates_any_rule, passes_all_rules
from tillhouse.ingest.feed import read_staged
from tillhouse.loading.dimensions import (
    add_default_geography,
    add_standard_members,
    extract_feed_names,
)
from tillhouse.loading.draft import Draft
from tillhouse.operators.keys import assign_keys, max_key_number
from tillhouse.operators.numbering import number_expansion, number_rows
from tillhouse.operators.sampling import collect_distinct_sample
from tillhouse.parallel import in_parallel
from tillhouse.schema import LINES, MONEY_TYPE, TABLES
from tillhouse.sources.warehouse import Part, Tables, Warehouse

# Customer name expressions for the generated load and the direct load, respectively.
DESCRIPTIVE_NAME = "concat('Customer from ', city_name, ' - ', segment_name)"
NUMBERED_NAME = "concat('Customer ', segment_id, '-', city_id)"

# Sampling parameters. The order probability is per customer and weekday; ranges are inclusive.
ORDER_PROBABILITY = 0.2
DAYS_TO_SHIP = (1, 5)
PRODUCTS_PER_ORDER = 3
QUANTITY_RANGE = (0, 4)
SALES_CENTS_RANGE = (0, 100_000)
PROFIT_CENTS_RANGE = (-5_000, 15_000)


def add_customers(
    draft: Draft, name_expr: str = DESCRIPTIVE_NAME, limit: int | None = None
) -> DataFrame:
    """Add one customer per segment in every city, or the first ``limit`` of them.

    ``name_expr`` is an SQL expression over segment and city columns. Returns the customers rejected for invalid names.
    """
    table = TABLES["customer"]
    sort_keys = ["segment_id", "city_id"]
    segments = number_rows(draft["segment"], ["segment_id"], "slot")
    city_slots = draft["city"].withColumn(
        "slot", F.explode(F.sequence(F.lit(1), F.lit(segments.count())))
    )
    customers = city_slots.join(segments, "slot").selectExpr(
        f"{name_expr} AS customer_name", *sort_keys
    )
    name_rules = [rule for rule in table.rules if "customer_name" in rule.columns]
    valid_customers = customers.where(passes_all_rules(*name_rules))
    if limit is not None:
        valid_customers = valid_customers.orderBy(sort_keys).limit(limit)
    draft.added["customer"] = assign_keys(
        table, valid_customers, draft["customer"], sort_keys
    )
    return customers.where(violates_any_rule(*name_rules))


def add_orders(
    draft: Draft,
    as_of: date,
    seed: int,
    max_buyers: int | None = None,
    limit: int | None = None,
) -> None:
    """Add orders for each customer on a random 20% of last year's weekdays, all with the same ship mode.

    ``max_buyers`` restricts this to the first customers by id, and ``limit`` to the earliest orders.
    """
    table = TABLES["order"]
    key_columns = ["customer_id", "order_date"]
    buyer_sort_keys = id_sort_keys("customer_id")
    buyers = draft["customer"].select("customer_id").distinct()
    if max_buyers is not None:
        buyers = buyers.orderBy(buyer_sort_keys).limit(max_buyers)

    def sample_orders(df: DataFrame) -> DataFrame:
        days = df.withColumn("order_date", F.explode(date_spine(as_of)))
        sampled = days.where(
            is_weekday("order_date")
            & random_bool(ORDER_PROBABILITY, seed, "order", *key_columns)
        )
        return sampled.withColumn("day", F.unix_date("order_date"))

    def number_orders() -> DataFrame:
        if limit is None:
            return number_expansion(
                buyers, buyer_sort_keys, sample_orders, "day", "number"
            )
        sort_keys = ["day", *buyer_sort_keys]
        return number_rows(
            sample_orders(buyers).orderBy(sort_keys).limit(limit), sort_keys, "number"
        )

    numbered_orders, max_order_number, ship_modes = in_parallel(
        buyers.sparkSession,
        number_orders,
        lambda: max_key_number(table, draft["order"]),
        lambda: collect_distinct_sample(draft["ship_mode"], "ship_mode_id", 1, seed),
    )
    ship_delay = random_int(*DAYS_TO_SHIP, seed, "days_to_ship", *key_columns).cast(
        "int"
    )
    draft.added["order"] = numbered_orders.withColumns(
        {
            "order_id": business_key(
                table.key_prefix, F.col("number") + max_order_number
            ),
            "ship_date": F.date_add("order_date", ship_delay),
            "ship_mode_id": F.lit(ship_modes[0] if ship_modes else None).cast("bigint"),
        }
    )


def generate_synthetic_lines(
    tables: Tables, orders: DataFrame, seed: int, products: int = PRODUCTS_PER_ORDER
) -> DataFrame:
    """Generate lines with random measures, using the same product sample for each of ``orders``.

    Only the orders are sorted: a line's id is derived from its order's position and its index within that order.
    """
    numbered_orders, product_ids, max_line_id = in_parallel(
        orders.sparkSession,
        lambda: number_rows(
            orders.select("order_id").distinct(),
            id_sort_keys("order_id"),
            "position",
            start=0,
        ),
        lambda: sorted(
            collect_distinct_sample(tables["product"], "product_id", products, seed)
        ),
        lambda: max_key_number(LINES, tables[LINES.name]),
    )
    lines = numbered_orders.select(
        "*",
        F.posexplode(F.lit(product_ids).cast("array<string>")).alias(
            "slot", "product_id"
        ),
    ).withColumn("draw", random_bits(seed, "line", "order_id", "product_id"))

    def random_amount(name: str, cents_range: tuple[int, int]) -> Column:
        return (
            (random_int(*cents_range, seed, name, "draw") * F.expr("0.01"))
            .cast(MONEY_TYPE)
            .alias(name)
        )

    return lines.select(
        (
            F.col("position") * len(product_ids) + F.col("slot") + (max_line_id + 1)
        ).alias(LINES.key),
        "order_id",
        "product_id",
        F.greatest(
            random_int(*QUANTITY_RANGE, seed, "quantity", "draw"), F.lit(1)
        ).alias("quantity"),
        random_amount("sales", SALES_CENTS_RANGE),
        random_amount("profit", PROFIT_CENTS_RANGE),
    )


def split_invalid_lines(warehouse: Warehouse, lines: DataFrame) -> dict[str, Part]:
    """Write lines as two parts: valid rows to ``order_product`` and invalid rows to ``rejected_lines``."""
    target_table = F.when(violates_any_rule(*LINES.rules), "rejected_lines").otherwise(
        LINES.name
    )
    lines = with_profit_margin(lines).select(LINES.columns)
    return warehouse.split(lines, target_table, [LINES.name, "rejected_lines"])


def generate_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Append a synthetic customer for every segment and city. Returns the added customers.

    Customers whose name is too long are quarantined in ``rejected_customer``.
    """
    warehouse = Warehouse(spark, target, source)
    draft = Draft(warehouse)
    rejected = add_customers(draft, limit=limit)
    return warehouse.commit(
        append=draft.additions(), replace={"rejected_customer": rejected}
    )["customer"]


def generate_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = AS_OF,
    seed: int = SEED,
) -> DataFrame:
    """Rebuild the order table from a random 20% of last year's (weekday, customer) pairs.

    Existing order lines are deleted along with their orders.
    """
    warehouse = Warehouse(spark, target, source)
    warehouse.clear(["order", LINES.name])
    draft = Draft(warehouse)
    add_orders(draft, as_of, seed)
    return warehouse.commit(append=draft.additions())["order"]


def generate_order_lines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    seed: int = SEED,
    products: int = PRODUCTS_PER_ORDER,
) -> DataFrame:
    """Rebuild the order line table, giving every order the same sampled products with random measures.

    Returns all lines, including those quarantined in ``rejected_lines`` for profit margin overflow.
    """
    warehouse = Warehouse(spark, target, source)
    warehouse.clear([LINES.name])
    lines = generate_synthetic_lines(warehouse, warehouse["order"], seed, products)
    committed = warehouse.commit(replace=split_invalid_lines(warehouse, lines))
    return committed[LINES.name].unionByName(committed["rejected_lines"])


def add_direct_dimensions(draft: Draft, names: DataFrame) -> None:
    """Add the direct load's geography, the standard segments and a numbered customer per segment and city."""
    spark = names.sparkSession
    in_parallel(
        spark,
        lambda: add_default_geography(draft, names),
        lambda: add_standard_members(spark, draft, ["segment"]),
    )
    add_customers(draft, NUMBERED_NAME)


def direct_dimensions(spark: SparkSession, source: str) -> DataFrame:
    """Preview the default customers, cities and states that a direct load of the feed would create."""
    draft = Draft(Warehouse(spark))
    add_direct_dimensions(
        draft, extract_feed_names(read_staged(spark, source), ["region"])
    )
    return (
        draft["customer"]
        .join(draft["segment"], "segment_id")
        .join(draft["city"], "city_id")
        .join(draft["state"], "state_id")
        .select(*TABLES["customer"].columns, "segment_name", "city_name", "state_name")
    )
