"""Point-in-time queries and temporal joins between prices and product data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct

from shelfmark.functions.times import instant
from shelfmark.operators.intervals import as_of_join, overlap_join
from shelfmark.operators.keyed import max_per_key, null_safe_join
from shelfmark.operators.versions import (
    OFFER_RANK,
    OFFER_VALUES,
    PRODUCT_RANK,
    PRODUCT_VALUES,
    has_period,
    filter_complete_product_keys,
    period_end,
    is_valid_at,
)
from shelfmark.schemas import OFFER_KEY, PRODUCT_KEY
from shelfmark.sources.warehouse import read_table


def get_offers_as_of(
    price_history: DataFrame, product_history: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the offers valid at `as_of`, with each product's category and title at that time."""
    is_valid = is_valid_at(instant(as_of))
    offers = max_per_key(
        filter_complete_product_keys(price_history).filter(is_valid),
        OFFER_KEY,
        OFFER_RANK,
    )
    products = max_per_key(
        filter_complete_product_keys(product_history).filter(is_valid),
        PRODUCT_KEY,
        PRODUCT_RANK,
    )
    product_lookup = products.select(
        *PRODUCT_KEY, struct("category", "title").alias("product")
    )
    return null_safe_join(offers, product_lookup, PRODUCT_KEY, "left").select(
        *OFFER_KEY,
        *OFFER_VALUES,
        col("valid_from").alias("price_since"),
        isnotnull("product").alias("in_catalog"),
        "product.*",
    )


def join_overlapping_periods(
    product_history: DataFrame, price_history: DataFrame
) -> DataFrame:
    """Join product and price versions on the product key and intersect their validity periods."""

    def select_periods(history: DataFrame, *extra_cols: str) -> DataFrame:
        versions = filter_complete_product_keys(history).filter(has_period())
        return versions.select(
            *PRODUCT_KEY, *extra_cols, "valid_from", period_end().alias("valid_to")
        )

    overlaps = overlap_join(
        select_periods(product_history, "category", "title"),
        select_periods(price_history, "distributor", *OFFER_VALUES),
        PRODUCT_KEY,
    )
    return overlaps.select(
        *OFFER_KEY, "category", "title", *OFFER_VALUES, "valid_from", "valid_to"
    )


def with_product_as_of(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich each price row with its product's category and title as of the row's `updated_on`."""
    versions = max_per_key(
        filter_complete_product_keys(products),
        [*PRODUCT_KEY, "updated_on"],
        PRODUCT_VALUES,
    )
    versions = versions.selectExpr(
        *PRODUCT_KEY, "category", "title", "updated_on AS product_updated_on"
    )
    return as_of_join(
        prices, versions, PRODUCT_KEY, at="updated_on", since="product_updated_on"
    )


def catalog_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 5, 15, 12)
) -> DataFrame:
    """Return a point-in-time snapshot of all offers and their product data."""
    return get_offers_as_of(
        read_table(spark, data_dir, "price_history"),
        read_table(spark, data_dir, "product_history"),
        as_of,
    )


def product_price_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the product and price histories on overlapping validity periods."""
    return join_overlapping_periods(
        read_table(spark, data_dir, "product_history"),
        read_table(spark, data_dir, "price_history"),
    )


def prices_with_product_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every raw price row with the product data as of the price's timestamp."""
    return with_product_as_of(
        read_table(spark, data_dir, "raw_prices"),
        read_table(spark, data_dir, "raw_products"),
    )
