"""Normalise the flat feed into dimension tables.

Existing members are never overwritten and keep their ids, so every step is idempotent. Name matching is
case- and whitespace-sensitive. Duplicate names resolve to their smallest id.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.rules import passes_all_rules
from tillhouse.ingest.feed import read_staged, rejected_records
from tillhouse.loading.draft import Draft
from tillhouse.operators.joins import anti_join
from tillhouse.operators.keys import assign_keys
from tillhouse.operators.merge import smallest_per_key, union_all
from tillhouse.parallel import in_parallel, map_in_parallel
from tillhouse.schema import (
    DEFAULT_COUNTRY,
    PRODUCT_ID_FORMAT,
    SEGMENTS,
    SHIP_MODES,
    TABLES,
)
from tillhouse.sources.inputs import literal_rows
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Tables, Warehouse

STANDARD_MEMBERS = {
    "country": (DEFAULT_COUNTRY,),
    "segment": SEGMENTS,
    "ship_mode": SHIP_MODES,
}
PRODUCT_TEXT_COLUMNS = ("category", "sub_category", "product_id", "product_name")


def extract_feed_names(
    staged: DataFrame, columns: Iterable[str], turn: str = "0"
) -> DataFrame:
    """Extract the feed's distinct names in a single scan. Downstream steps need only these.

    ``turn`` is an SQL expression that assigns each record a batch number. Members are numbered
    and deduplicated as if the batches were loaded one at a time, in ascending order.
    """
    return materialize(staged.groupBy(*columns).agg(F.min(F.expr(turn)).alias("turn")))


def ids_by_name(tables: Tables, lookup: str) -> DataFrame:
    """Return the id for each name in a lookup table, with the name column aliased to match the feed."""
    key = TABLES[lookup].key
    return (
        tables[lookup]
        .groupBy(F.col(f"{lookup}_name").alias(lookup))
        .agg(F.min(key).alias(key))
    )


def sub_category_ids(tables: Tables) -> DataFrame:
    """Return sub-category ids keyed by ``category`` and ``sub_category``, as names repeat across categories."""
    return (
        tables["sub_category"]
        .join(ids_by_name(tables, "category"), "category_id")
        .groupBy("category", F.col("sub_category_name").alias("sub_category"))
        .agg(F.min("sub_category_id").alias("sub_category_id"))
    )


def add_members(draft: Draft, table_name: str, candidates: DataFrame) -> None:
    """Add candidates whose unique key is not yet in the table, assigning ids in order of ``turn`` and that key.

    Candidates that fail the table's validation rules, such as the name length limit, are skipped.
    """
    table = TABLES[table_name]
    existing = draft[table_name]
    rules = [rule for rule in table.rules if table.key not in rule.columns]
    new_members = (
        candidates.where(passes_all_rules(*rules))
        .groupBy(table.columns[1:])
        .agg(F.min("turn").alias("turn"))
        .join(existing, list(table.unique), "left_anti")
    )
    draft.added[table_name] = assign_keys(
        table, new_members, existing, ["turn", *table.unique]
    )


def add_standard_members(
    spark: SparkSession, draft: Draft, lookups: Iterable[str] = STANDARD_MEMBERS
) -> None:
    def seed_lookup(lookup: str) -> None:
        members = list(enumerate(STANDARD_MEMBERS[lookup]))
        add_members(
            draft,
            lookup,
            literal_rows(spark, members, f"turn bigint, {lookup}_name string"),
        )

    map_in_parallel(spark, seed_lookup, lookups)


def add_feed_members(draft: Draft, feed_names: DataFrame, lookup: str) -> None:
    """Add the feed's regions or categories to the ``lookup`` table."""
    add_members(draft, lookup, feed_names.withColumnRenamed(lookup, f"{lookup}_name"))


def add_sub_categories(draft: Draft, names: DataFrame) -> None:
    """Add the feed's categories and their sub-categories."""
    add_feed_members(draft, names, "category")
    pairs = names.groupBy(
        "category", F.col("sub_category").alias("sub_category_name")
    ).agg(F.min("turn").alias("turn"))
    add_members(
        draft, "sub_category", pairs.join(ids_by_name(draft, "category"), "category")
    )


def add_products(draft: Draft, names: DataFrame) -> None:
    """Add the feed's categories, sub-categories and products with valid ids.

    Products are deduplicated by id, preferring the earliest batch, then the smallest name and sub-category id.
    """
    add_sub_categories(draft, names)
    new_rows = anti_join(
        names.where(passes_all_rules(PRODUCT_ID_FORMAT)),
        draft["product"],
        ["product_id"],
        keyed=True,
    )
    sort_keys = ["turn", "product_name", "sub_category_id"]
    enriched = new_rows.join(sub_category_ids(draft), ["category", "sub_category"])
    draft.added["product"] = smallest_per_key(
        enriched.select("product_id", *sort_keys), ["product_id"], sort_keys
    )


def add_states(draft: Draft, names: DataFrame, suffix: str) -> None:
    """Add the feed's regions and one placeholder state each in the default country, as the feed has no states."""
    spark = names.sparkSession
    in_parallel(
        spark,
        lambda: add_standard_members(spark, draft, ["country"]),
        lambda: add_feed_members(draft, names, "region"),
    )
    country = (
        draft["country"]
        .where(F.col("country_name") == DEFAULT_COUNTRY)
        .select(F.min("country_id"))
    )
    regions = names.groupBy("region").agg(F.min("turn").alias("turn"))
    states = regions.join(ids_by_name(draft, "region"), "region").withColumns(
        {
            "state_name": F.concat("region", F.lit(suffix)),
            "country_id": F.lit(country.first()[0]).cast("bigint"),
        }
    )
    add_members(draft, "state", states)


def add_geography(draft: Draft, names: DataFrame) -> None:
    """Add a ``<region> State`` for each feed region and a ``<state> City`` for every state."""
    add_states(draft, names, suffix=" State")
    cities = draft["state"].selectExpr(
        "concat(state_name, ' City') AS city_name", "state_id", "0 AS turn"
    )
    add_members(draft, "city", cities)


def add_default_geography(draft: Draft, names: DataFrame) -> None:
    """Add a state named after each feed region and a ``Default City <n>`` for every state."""
    add_states(draft, names, suffix="")
    cities = draft["state"].selectExpr(
        "concat('Default City ', state_id) AS city_name", "state_id", "state_id AS turn"
    )
    add_members(draft, "city", cities)


def _commit_draft_tables(
    warehouse: Warehouse, draft: Draft, **quarantine_tables: DataFrame
) -> dict[str, DataFrame]:
    """Commit and return each table the draft added to, flagging the added rows with ``is_new``."""
    tables = {
        name: warehouse[name]
        .withColumn("is_new", F.lit(False))
        .union(added.withColumn("is_new", F.lit(True)))
        for name, added in draft.additions().items()
    }
    return warehouse.commit(replace=tables | quarantine_tables)


def _union_lookup_members(lookups: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(F.lit(name), "*").toDF(
            "table_name", "member_id", "member_name", "is_new"
        )
        for name, df in lookups.items()
    )


def seed_lookups(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Add the standard country, segments and ship modes if missing. Returns all three tables."""
    warehouse = Warehouse(spark, target, source)
    draft = Draft(warehouse)
    add_standard_members(spark, draft)
    return _union_lookup_members(_commit_draft_tables(warehouse, draft))


def load_regions_and_categories(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load new regions and categories from the feed. Returns both tables."""
    warehouse = Warehouse(spark, target, source)
    draft = Draft(warehouse)
    lookups = ["region", "category"]
    names = extract_feed_names(read_staged(spark, source), lookups)
    map_in_parallel(
        spark, lambda lookup: add_feed_members(draft, names, lookup), lookups
    )
    return _union_lookup_members(_commit_draft_tables(warehouse, draft))


def load_sub_categories(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load new sub-categories and their parent categories from the feed. Returns the full sub-category table."""
    warehouse = Warehouse(spark, target, source)
    draft = Draft(warehouse)
    add_sub_categories(
        draft,
        extract_feed_names(read_staged(spark, source), ["category", "sub_category"]),
    )
    return _commit_draft_tables(warehouse, draft)["sub_category"]


def load_products(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load new products from the feed, deduplicated by id. Returns the full product table.

    Records with a malformed id are quarantined in ``rejected_products``.
    """
    warehouse = Warehouse(spark, target, source)
    draft = Draft(warehouse)
    staged = read_staged(spark, source)
    add_products(draft, extract_feed_names(staged, PRODUCT_TEXT_COLUMNS))
    malformed = rejected_records(staged, PRODUCT_ID_FORMAT)
    return _commit_draft_tables(warehouse, draft, rejected_products=malformed)[
        "product"
    ]


def load_states_and_cities(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Derive a state for each feed region and a city for every state. Returns the added rows."""
    warehouse = Warehouse(spark, target, source)
    draft = Draft(warehouse)
    add_geography(draft, extract_feed_names(read_staged(spark, source), ["region"]))
    added = {
        name: df.where("is_new")
        for name, df in _commit_draft_tables(warehouse, draft).items()
    }
    states = (
        added["state"]
        .join(warehouse["region"], "region_id")
        .selectExpr(
            "'state' AS table_name",
            "state_id AS member_id",
            "state_name AS member_name",
            "state_id",
            "region_name",
        )
    )
    cities = added["city"].selectExpr(
        "'city' AS table_name",
        "city_id AS member_id",
        "city_name AS member_name",
        "state_id",
    )
    return states.unionByName(cities, allowMissingColumns=True)
