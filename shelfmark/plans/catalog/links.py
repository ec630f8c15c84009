"""Product linking: cluster duplicate catalog entries and resolve replacement chains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, struct

from shelfmark.functions.json_values import get_json_string
from shelfmark.functions.text import fold
from shelfmark.operators.graph import connected_components, resolve_pointer_chains
from shelfmark.operators.keyed import union_by_name
from shelfmark.operators.skew import skew_join
from shelfmark.operators.versions import (
    get_current_products,
    filter_complete_product_keys,
)
from shelfmark.schemas import PRODUCT_KEY
from shelfmark.session import materialize
from shelfmark.sources.warehouse import read_table


def cluster_product_identities(product_history: DataFrame) -> DataFrame:
    """Return each current product with its cluster's minimum product key and size.

    Products that share a barcode or normalized key are each linked to the group's minimum key, so
    the number of edges grows linearly with group size rather than quadratically.
    """
    identities = (
        filter_complete_product_keys(product_history)
        .filter("is_current")
        .select(
            struct(*PRODUCT_KEY).alias("node"),
            get_json_string("details", "barcode").alias("barcode"),
            fold("manufacturer").alias("maker"),
            fold("sku").alias("code"),
        )
    )
    identities = materialize(identities, "identities")
    match_keys = identities.selectExpr(
        "node",
        """explode(array_compact(array(
            IF(barcode <> '', 'barcode ' || barcode, NULL),
            IF(maker <> '' AND code <> '', 'key ' || maker || ' ' || code, NULL)
        ))) AS mark""",
    )
    key_groups = match_keys.groupBy("mark").agg(
        F.min("node").alias("other"), count("*").alias("users")
    )
    members = connected_components(
        skew_join(match_keys, key_groups.filter("users > 1"), ["mark"], "inner")
    )

    sizes = members.groupBy("root").agg((count("*") + 1).alias("size"))
    clusters = union_by_name(
        skew_join(members, sizes, ["root"]), sizes.withColumn("node", col("root"))
    )
    products = identities.select("node").distinct().join(clusters, "node", "left")
    return products.selectExpr(
        "node.*",
        "coalesce(root, node).manufacturer AS cluster_manufacturer",
        "coalesce(root, node).sku AS cluster_sku",
        "coalesce(size, 1) AS cluster_size",
    )


def resolve_replacement_chains(product_history: DataFrame) -> DataFrame:
    """Map each superseded product to the last existing product in its `replaced_by` chain."""
    products = get_current_products(
        filter_complete_product_keys(product_history)
    ).select(
        "manufacturer",
        col("sku").alias("node"),
        get_json_string("details", "replaced_by").alias("target"),
    )
    products = materialize(products, "replacements")
    chains = resolve_pointer_chains(
        products.filter(isnotnull("target")), scope=["manufacturer"]
    )
    terminal_nodes = products.filter(isnull("target")).selectExpr(
        "manufacturer", "node AS target", "true AS target_exists"
    )
    return skew_join(chains, terminal_nodes, ["manufacturer", "target"]).selectExpr(
        "manufacturer",
        "node AS sku",
        """CASE WHEN hops IS NULL THEN 'cycle' WHEN target_exists THEN 'resolved' ELSE 'dangling' END
            AS status""",
        "IF(target_exists, target, last) AS final_sku",
        "IF(target_exists, hops, hops - 1) AS hops",
    )


def product_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster catalog entries that are transitively linked by barcode or normalized key."""
    return cluster_product_identities(read_table(spark, data_dir, "product_history"))


def replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each superseded product's final replacement, detecting cycles and dangling references."""
    return resolve_replacement_chains(read_table(spark, data_dir, "product_history"))
