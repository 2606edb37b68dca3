"""Read-only reports that preview how a load would handle the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import EXACT_MONEY, sum_or_zero
from tillhouse.functions.rules import first_violated_rule
from tillhouse.functions.text import is_not_blank
from tillhouse.ingest.feed import LINE_RULES, STAGING_RULES, read_staged
from tillhouse.loading.dimensions import ids_by_name, sub_category_ids
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import flag_matches, skew_join
from tillhouse.sources.inputs import read_input
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

HIERARCHY = ("region", "category", "sub_category")


def resolve_feed_keys(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Look up surrogate keys for the feed's dimension names, and report unmatched names and products."""
    warehouse = Warehouse(spark, target, source)
    product_counts = (
        read_staged(spark, source)
        .groupBy(*HIERARCHY, "product_id")
        .agg(F.count("*").alias("rows"))
    )
    hierarchy_counts = (
        flag_matches(product_counts, warehouse["product"], ["product_id"], "is_known")
        .groupBy(*HIERARCHY)
        .agg(
            F.sum("rows").alias("feed_rows"),
            sum_or_zero(F.when(F.col("is_known"), F.col("rows"))).alias(
                "known_product_rows"
            ),
        )
    )
    return (
        hierarchy_counts.join(ids_by_name(warehouse, "region"), "region", "left")
        .join(ids_by_name(warehouse, "category"), "category", "left")
        .join(sub_category_ids(warehouse), ["category", "sub_category"], "left")
        .select(
            *HIERARCHY,
            "region_id",
            "category_id",
            "sub_category_id",
            "feed_rows",
            "known_product_rows",
        )
    )


def feed_control_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute control totals by delivery and direct load outcome: the first violated rule, or ``loaded``.

    After the load, the fact table must reconcile with the ``loaded`` totals.
    """
    load_outcome = F.coalesce(
        first_violated_rule(STAGING_RULES + LINE_RULES), F.lit("loaded")
    )
    return (
        read_input(spark, source, "sales_feed")
        .groupBy("delivery_no", load_outcome.alias("fate"))
        .agg(
            F.count("*").alias("records"),
            sum_or_zero("quantity").alias("quantity"),
            *(
                sum_or_zero(column).cast(EXACT_MONEY).alias(column)
                for column in ("sales", "profit")
            ),
        )
    )


def feed_name_variants(spark: SparkSession, source: str) -> DataFrame:
    """Find region and category names that differ from the most frequent spelling only in case or padding.

    Loads match names exactly, so each variant would become a separate dimension member.
    """
    stack_args = ", ".join(f"'{column}', {column}" for column in HIERARCHY)
    spellings = materialize(
        read_staged(spark, source)
        .selectExpr(f"stack({len(HIERARCHY)}, {stack_args}) AS (column_name, spelling)")
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("feed_rows"))
        .withColumn("plain", F.lower(F.trim("spelling")))
    )
    most_common = F.min_by("spelling", F.struct(-F.col("feed_rows"), "spelling")).alias(
        "usual_spelling"
    )
    join_keys = ["column_name", "plain"]
    variants = skew_join(
        spellings, spellings.groupBy(join_keys).agg(most_common), join_keys
    ).where("spelling <> usual_spelling")
    return variants.select("column_name", "spelling", "usual_spelling", "feed_rows")


def feed_product_conflicts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List conflicting descriptions of the same product ID, of which a load would keep only one."""
    variants = materialize(
        read_staged(spark, source)
        .groupBy("product_id", "product_name", "category", "sub_category")
        .agg(
            F.count("*").alias("feed_rows"),
            F.min("delivery_no").alias("first_delivery"),
            F.max("delivery_no").alias("last_delivery"),
        )
    )
    variant_counts = variants.groupBy("product_id").agg(
        F.count("*").alias("variant_count")
    )
    conflicts = skew_join(
        variants, variant_counts.where("variant_count > 1"), ["product_id"]
    )
    product_dim = Warehouse(spark, target, source)["product"]
    return flag_matches(
        conflicts, product_dim, ["product_id", "product_name"], "name_is_stored"
    ).select(
        *(
            "product_id",
            "product_name",
            "category",
            "sub_category",
            "feed_rows",
            "variant_count",
        ),
        *("first_delivery", "last_delivery", "name_is_stored"),
    )


def product_identity_groups(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Group product IDs that share names, directly or transitively, to find products whose ID changed.

    Each ID is linked only to the minimum ID for each of its names, so a name with a million IDs
    produces a million edges rather than one per pair.
    """
    columns = ["product_id", "product_name"]
    product_dim = Warehouse(spark, target, source)["product"].select(columns)
    all_products = (
        read_input(spark, source, "sales_feed").select(columns).unionByName(product_dim)
    )
    pairs = materialize(
        all_products.where(
            is_not_blank("product_id") & is_not_blank("product_name")
        ).distinct()
    )
    min_id_by_name = pairs.groupBy("product_name").agg(
        F.min("product_id").alias("first_id")
    )
    components = connected_components(
        skew_join(pairs, min_id_by_name, ["product_name"]), "product_id", "first_id"
    )

    # Each name belongs to exactly one group, so count it only once, against its minimum ID.
    name_counts = (
        pairs.selectExpr("product_id", "0 AS names")
        .unionByName(min_id_by_name.selectExpr("first_id AS product_id", "1 AS names"))
        .groupBy("product_id")
        .agg(F.sum("names").alias("names"))
    )
    members = name_counts.join(
        components.toDF("product_id", "group_id"), "product_id", "left"
    ).withColumn("group_id", F.coalesce("group_id", "product_id"))
    group_sizes = members.groupBy("group_id").agg(
        F.count("*").alias("id_count"), F.sum("names").alias("name_count")
    )
    return skew_join(members, group_sizes, ["group_id"]).select(
        "product_id", "group_id", "id_count", "name_count"
    )
