"""Deduplicated views of history tables whose key constraints are not enforced.

A history table may contain duplicates and multiple current rows per key. These functions select one
row deterministically, so every job reads the same catalog and the same offers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from shelfmark.functions.values import differs, has_product_key, is_true
from shelfmark.operators.keyed import max_per_key
from shelfmark.operators.timeline import Timeline, next_value, previous_non_null
from shelfmark.schemas import OFFER_KEY, PRODUCT_KEY

OFFER_VALUES = ("price", "quantity")
OFFER_RANK = ("valid_from", *OFFER_VALUES)
PRODUCT_VALUES = ("details", "category", "title")
PRODUCT_RANK = ("valid_from", "updated_on", *PRODUCT_VALUES)


def was_valid() -> Column:
    """Return a predicate excluding rows superseded within their key's initial load."""
    return col("is_current") | isnotnull("valid_to")


def has_period() -> Column:
    """Return a predicate matching rows with a non-empty validity period."""
    return col("is_current") | is_true(col("valid_to") > col("valid_from"))


def period_end() -> Column:
    """Return `valid_to`, or null for a current row regardless of its stored value."""
    return when(~col("is_current"), col("valid_to"))


def is_valid_at(timestamp: Column) -> Column:
    return (col("valid_from") <= timestamp) & (
        col("is_current") | (col("valid_to") > timestamp)
    )


def filter_complete_product_keys(df: DataFrame) -> DataFrame:
    """Keep rows that have both a manufacturer and a SKU."""
    return df.filter(has_product_key())


def get_current_products(product_history: DataFrame) -> DataFrame:
    return max_per_key(product_history.filter("is_current"), PRODUCT_KEY, PRODUCT_RANK)


def get_current_offers(price_history: DataFrame) -> DataFrame:
    return max_per_key(price_history.filter("is_current"), OFFER_KEY, OFFER_RANK)


def get_current_categories(product_history: DataFrame) -> DataFrame:
    return get_current_products(filter_complete_product_keys(product_history)).select(
        *PRODUCT_KEY, "category"
    )


def get_offer_versions(
    df: DataFrame, rank: Sequence[str] = OFFER_VALUES, keys: Sequence[str] = OFFER_KEY
) -> tuple[DataFrame, Timeline]:
    """Return one row per offer and `valid_from`, with a `Timeline` that sorts them by `keys`."""
    timeline = Timeline(df, keys, "valid_from")
    return timeline.greatest(df, rank), timeline


def get_product_versions(
    df: DataFrame, rank: Sequence[str]
) -> tuple[DataFrame, Timeline]:
    """Return one row per product and `valid_from`, with a `Timeline` for windowing over them."""
    timeline = Timeline(df, PRODUCT_KEY, "valid_from")
    return timeline.greatest(df, rank), timeline


def detect_offer_changes(versions: DataFrame, timeline: Timeline) -> DataFrame:
    """Return versions that differ from their predecessor, with its values in the `before` struct."""
    values = struct(*OFFER_VALUES)
    return timeline.scan(versions, before=previous_non_null(values)).filter(
        differs("before", values)
    )


def chain_versions(versions: DataFrame, timeline: Timeline) -> DataFrame:
    """Set `valid_to` to the next version's `valid_from` and mark each key's latest version as current."""
    chained_df = timeline.scan(versions, valid_to=next_value("valid_from"))
    return chained_df.withColumn("is_current", isnull("valid_to"))
