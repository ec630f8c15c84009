"""Fuzzy matching of offers with mistyped keys to catalog products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    ltrim,
    struct,
)

from shelfmark.functions.text import fold
from shelfmark.operators.keyed import null_safe_join, union_by_name
from shelfmark.operators.versions import filter_complete_product_keys
from shelfmark.schemas import PRODUCT_KEY
from shelfmark.session import materialize
from shelfmark.sources.warehouse import read_table

SIGNATURE_KEY = ["maker", "gap", "rest"]

# Expressions for position `at` in a normalized SKU. Deleting any character in a run of repeated
# characters yields the same string.
_DELETE_CHAR_EXPR = "left(code, at - 1) || substr(code, at + 1)"
_IS_RUN_START_EXPR = "(at = 1 OR substr(code, at, 1) <> substr(code, at - 1, 1))"


def fuzzy_match_orphans(
    product_history: DataFrame, price_history: DataFrame
) -> DataFrame:
    """Return each offered key missing from the catalog, with the closest product within one edit.

    Joins on deletion signatures to avoid pairwise comparison. A signature is the string (`rest`) left
    after deleting the character at position `gap` from a normalized SKU, where 0 means no deletion.
    Products are counted per signature, and each orphan sums the counts of the signatures that a
    product one edit away would have.
    """
    all_keys = union_by_name(
        *(
            filter_complete_product_keys(history)
            .filter("is_current")
            .select(*PRODUCT_KEY, lit(in_catalog).alias("listed"))
            for history, in_catalog in ((product_history, True), (price_history, False))
        )
    )
    distinct_keys = all_keys.groupBy(*PRODUCT_KEY).agg(
        bool_or("listed").alias("listed")
    )
    normalized_cols = {
        "maker": fold("manufacturer"),
        "code": ltrim(fold("sku"), lit("0")),
    }
    distinct_keys = materialize(distinct_keys.withColumns(normalized_cols), "keys")

    products = _product_signatures(
        distinct_keys.filter("listed AND maker <> '' AND code <> ''")
    )
    orphans = _orphan_signatures(distinct_keys.filter("NOT listed"))
    # Size estimates ignore that each key explodes into many signatures, so the hint prevents a broadcast.
    matches = null_safe_join(
        orphans, products.hint("merge"), SIGNATURE_KEY, "left", col("code") != ""
    )
    best_matches = matches.groupBy(*PRODUCT_KEY).agg(
        expr("min(struct(distance, smallest)) FILTER (WHERE products > 0) AS best"),
        expr("sum(products) FILTER (WHERE distance = 0) AS equal"),
        expr("sum(IF(is_insertion, run_starts, products)) AS near"),
    )
    return best_matches.selectExpr(
        *PRODUCT_KEY,
        "best.smallest.manufacturer AS matched_manufacturer",
        "best.smallest.sku AS matched_sku",
        "best.distance AS distance",
        "coalesce(equal, near, 0) AS candidates",
    )


def _product_signatures(products: DataFrame) -> DataFrame:
    return (
        products.withColumn("at", expr("explode(sequence(0, length(code)))"))
        .groupBy("maker", col("at").alias("gap"), expr(_DELETE_CHAR_EXPR).alias("rest"))
        .agg(
            count("*").alias("products"),
            count_if(expr(_IS_RUN_START_EXPR)).alias("run_starts"),
            F.min(struct(*PRODUCT_KEY)).alias("smallest"),
        )
    )


def _orphan_signatures(orphans: DataFrame) -> DataFrame:
    """Generate signatures for exact matches and single-character substitutions, deletions and insertions."""
    in_bounds_expr = "at BETWEEN 1 AND length(code)"
    signatures_expr = f"""stack(4,
        at = 0, 0, code, 0, false,
        {in_bounds_expr}, at, {_DELETE_CHAR_EXPR}, 1, false,
        {in_bounds_expr} AND {_IS_RUN_START_EXPR}, 0, {_DELETE_CHAR_EXPR}, 1, false,
        at > 0, at, code, 1, true
    ) AS (applies, gap, rest, distance, is_insertion)"""
    positions = orphans.withColumn("at", expr("explode(sequence(0, length(code) + 1))"))
    return positions.selectExpr("*", signatures_expr).filter("applies")


def orphan_offer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest products for unmatched SKUs that differ by case, punctuation, leading zeros or one typo."""
    return fuzzy_match_orphans(
        read_table(spark, data_dir, "product_history"),
        read_table(spark, data_dir, "price_history"),
    )
