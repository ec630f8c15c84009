"""Change data feeds derived from the history tables, with old and new values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    inline,
    isnull,
    lit,
    map_keys,
    struct,
    transform,
    try_element_at,
    when,
)

from shelfmark.functions.json_values import to_canonical_json, json_members, parse_json
from shelfmark.functions.values import differs, usable_price
from shelfmark.operators.timeline import previous_non_null
from shelfmark.operators.versions import (
    PRODUCT_VALUES,
    detect_offer_changes,
    get_offer_versions,
    get_product_versions,
    was_valid,
)
from shelfmark.schemas import OFFER_KEY, PRODUCT_KEY
from shelfmark.sources.warehouse import read_table


def extract_price_events(price_history: DataFrame) -> DataFrame:
    """Return one event for each offer's first listing and for each change to its price or quantity."""
    old_price = col("before.price")
    price_changed = differs("price", old_price)
    quantity_changed = differs("quantity", "before.quantity")
    change_type = (
        when(isnull("before"), "listed")
        .when(price_changed & quantity_changed, "both")
        .when(price_changed, "price")
        .otherwise("quantity")
    )
    return detect_offer_changes(*get_offer_versions(price_history)).select(
        *OFFER_KEY,
        col("valid_from").alias("changed_at"),
        change_type.alias("change_type"),
        old_price.alias("old_price"),
        col("price").alias("new_price"),
        col("before.quantity").alias("old_quantity"),
        col("quantity").alias("new_quantity"),
        when(usable_price() & usable_price(old_price), col("price") / old_price).alias(
            "price_ratio"
        ),
    )


def detect_field_changes(product_history: DataFrame) -> DataFrame:
    """Return one row per field that changed between consecutive versions of a product.

    If `details` is a JSON object in both versions, each top-level key is compared as a separate field.
    """
    versions, timeline = get_product_versions(
        product_history.filter(was_valid()), rank=["updated_on", *PRODUCT_VALUES]
    )
    with_values = versions.withColumn("new", struct(*PRODUCT_VALUES))
    changes = timeline.scan(with_values, old=previous_non_null("new")).filter(
        "old <> new"
    )

    def parse_changed_details(side: str) -> Column:
        return when(
            differs("old.details", "new.details"),
            json_members(parse_json(f"{side}.details")),
        )

    def build_diff(name: Column, old: Column, new: Column) -> Column:
        return struct(
            name.alias("field"), old.alias("old_value"), new.alias("new_value")
        )

    def diff_column(name: str) -> Column:
        return build_diff(lit(name), col(f"old.{name}"), col(f"new.{name}"))

    def diff_attribute(key: Column) -> Column:
        old, new = (
            to_canonical_json(try_element_at(map_col, key))
            for map_col in ("old_keys", "new_keys")
        )
        return build_diff(concat(lit("details."), key), old, new)

    attribute_diffs = transform(
        array_union(map_keys("old_keys"), map_keys("new_keys")), diff_attribute
    )
    field_diffs = concat(
        array(diff_column("category"), diff_column("title")),
        coalesce(attribute_diffs, array(diff_column("details"))),
    )
    return (
        changes.withColumns(
            {
                "old_keys": parse_changed_details("old"),
                "new_keys": parse_changed_details("new"),
            }
        )
        .select(
            *PRODUCT_KEY, col("valid_from").alias("changed_at"), inline(field_diffs)
        )
        .filter(differs("old_value", "new_value"))
    )


def price_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the price history into change events for downstream systems."""
    return extract_price_events(read_table(spark, data_dir, "price_history"))


def product_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level change log of product versions, including individual `details` attributes."""
    return detect_field_changes(read_table(spark, data_dir, "product_history"))
