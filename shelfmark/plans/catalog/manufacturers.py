"""Resolve each manufacturer's spelling variants to one canonical name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    length,
    levenshtein,
    lit,
    max_by,
    nullif,
    regexp_replace,
    struct,
    substring_index,
    trim,
    when,
)

from shelfmark.functions.text import words
from shelfmark.operators.graph import connected_components
from shelfmark.operators.keyed import null_safe_join, union_by_name
from shelfmark.operators.skew import broadcast_or_skew_join
from shelfmark.schemas import PRODUCT_KEY
from shelfmark.session import materialize
from shelfmark.sources.warehouse import read_table

# Name suffixes that only indicate the company's legal form.
LEGAL_SUFFIXES = (
    "ag bv co company corp corporation gmbh inc incorporated kg limited llc ltd plc sa"
)

# Minimum fraction of a name's SKUs that a similar name must share for the two to be merged.
MIN_SHARED_SKUS = 0.5

# A name's first word counts as its short form if the full name has over this many times as many
# catalog products.
SHORT_FORM_RATIO = 10

# Shorter names can be within one edit of each other by coincidence.
MIN_LENGTH_FOR_TYPO = 5


def normalize_name(manufacturer: Column | str) -> Column:
    """Return the name as space-separated lowercase words, or unchanged if it contains no words."""
    return coalesce(nullif(array_join(words(manufacturer), " "), lit("")), manufacturer)


def extract_core_name(manufacturer: Column | str) -> Column:
    """Return the normalized name without a leading "the" or trailing legal suffixes."""
    suffix_pattern = LEGAL_SUFFIXES.replace(" ", "|")
    return regexp_replace(
        normalize_name(manufacturer), rf"\Athe |(?: (?:{suffix_pattern}))+\z", ""
    )


def _first_word(column: str) -> Column:
    return substring_index(column, " ", 1)


def resolve_canonical_names(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each spelling with its `canonical_name`, match rule (`matched_by`) and row counts.

    Spellings with the same core name belong to one manufacturer. Different core names are merged if
    they are similar and mostly share SKUs, or if one is the first word of exactly one other and has
    far fewer catalog products. The spelling with the most catalog products is the canonical name.
    """
    all_keys = union_by_name(
        products.select(*PRODUCT_KEY, lit(True).alias("in_catalog")),
        prices.select(*PRODUCT_KEY, lit(False).alias("in_catalog")),
    )
    listings = (
        all_keys.filter(isnotnull("manufacturer"))
        .groupBy(*PRODUCT_KEY)
        .agg(count_if("in_catalog").alias("product_rows"), count("*").alias("rows"))
    )
    listings = materialize(
        listings.withColumn("core", extract_core_name("manufacturer")), "listings"
    )
    spellings = listings.groupBy("manufacturer", "core").agg(
        expr("count_if(product_rows > 0) AS products"),
        F.sum("product_rows").alias("product_rows"),
        expr("sum(rows - product_rows) AS price_rows"),
    )
    spellings = materialize(spellings, "spellings")

    components = connected_components(
        union_by_name(_link_by_shared_skus(listings), _link_short_forms(spellings))
    )
    clustered_df = spellings.join(
        components, col("core") == col("node"), "left"
    ).withColumn("root", coalesce("root", "core"))
    sort_key = struct("products", "product_rows", "price_rows", "manufacturer")
    canonical_names = clustered_df.groupBy("root").agg(
        max_by("manufacturer", sort_key).alias("leader")
    )
    matched_by = (
        when(col("manufacturer") == col("leader"), "canonical")
        .when(
            normalize_name("manufacturer") == normalize_name("leader"),
            "case_or_punctuation",
        )
        .when(col("core") == extract_core_name("leader"), "legal_form")
        .otherwise("similar_name")
    )
    return null_safe_join(clustered_df, canonical_names, ["root"]).select(
        "manufacturer",
        trim(regexp_replace("leader", r"(?U)\s+", " ")).alias("canonical_name"),
        matched_by.alias("matched_by"),
        "product_rows",
        "price_rows",
    )


def _link_by_shared_skus(listings: DataFrame) -> DataFrame:
    """Return edges between similar core names with overlapping SKUs.

    To avoid all-pairs comparison, a name is compared with two candidates per SKU: the name with the
    most SKUs among all that list it, and the one with the most among those with the same first word.
    """
    skus = listings.filter(isnotnull("sku")).select("core", "sku").distinct()
    sku_counts = skus.groupBy("core").agg(count("*").alias("range"))
    block_members = broadcast_or_skew_join(skus, sku_counts, ["core"]).withColumn(
        "family", explode(array(_first_word("core"), lit(None)))
    )
    candidates = block_members.groupBy("sku", "family").agg(
        max_by("core", struct("range", "core")).alias("other"),
        count("*").alias("names"),
    )
    is_typo_match = (length("core") >= MIN_LENGTH_FOR_TYPO) & (
        levenshtein("core", "other", 1) == 1
    )
    return (
        null_safe_join(block_members, candidates.filter("names > 1"), ["sku", "family"])
        .filter("core <> other")
        .filter((_first_word("core") == _first_word("other")) | is_typo_match)
        .groupBy(col("core").alias("node"), "other", "range")
        .agg(count_distinct("sku").alias("shared"))
        .filter(col("shared") >= MIN_SHARED_SKUS * col("range"))
        .select("node", "other")
    )


def _link_short_forms(spellings: DataFrame) -> DataFrame:
    """Return edges from one-word core names to their full names.

    The full name must be the only longer name starting with that word and have far more products.
    """
    is_short = col("core") == _first_word("core")
    first_word_groups = spellings.groupBy(_first_word("core").alias("node")).agg(
        bool_or(is_short).alias("has_short_form"),
        F.min(when(~is_short, col("core"))).alias("other"),
        F.max("core").alias("last"),
        F.sum(col("products") * when(is_short, -SHORT_FORM_RATIO).otherwise(1)).alias(
            "lead"
        ),
    )
    return first_word_groups.filter(
        "has_short_form AND other = last AND lead > 0"
    ).select("node", "other")


def manufacturer_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the spellings of each manufacturer in catalog and price feeds to one canonical name."""
    return resolve_canonical_names(
        read_table(spark, data_dir, "raw_products"),
        read_table(spark, data_dir, "raw_prices"),
    )
