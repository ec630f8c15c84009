"""Inspect a staged batch and dry-run its merge. Nothing is written."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, isnull, struct, when

from shelfmark.functions.values import any_of, differs, is_true
from shelfmark.operators.keyed import union_by_name
from shelfmark.operators.merge import PRICE_RULES, PRODUCT_RULES, MergeRules
from shelfmark.operators.skew import skew_join
from shelfmark.operators.versions import OFFER_RANK, PRODUCT_RANK
from shelfmark.schemas import OFFER_KEY, PRICES_SCHEMA, PRODUCT_KEY, PRODUCTS_SCHEMA
from shelfmark.sources.warehouse import read_table


def match_current(
    staged: DataFrame,
    history: DataFrame,
    rules: MergeRules,
    current_rank: Sequence[str],
) -> DataFrame:
    """Return one row per key with its top-ranked staged row (`new`), current row (`old`) and `outcome`.

    The outcome is 'new', 'absent', 'changed' or 'unchanged'. `staged_rows` is the key's staged row count.
    """
    combined = union_by_name(
        staged.select(*rules.keys, struct(*rules.rank).alias("new")),
        history.filter("is_current").select(
            *rules.keys, struct(*current_rank).alias("old")
        ),
    )
    matched = combined.groupBy(*rules.keys).agg(
        F.max("new").alias("new"),
        F.max("old").alias("old"),
        count("new").alias("staged_rows"),
    )
    outcome = (
        when(isnull("old"), "new")
        .when(isnull("new"), "absent")
        .when(rules.supersedes(col("new"), col("old")), "changed")
        .otherwise("unchanged")
    )
    return matched.withColumn("outcome", outcome)


def preview_price_merge(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Return each offer's merge outcome and values. `null_only_change` flags changes `!=` would miss."""
    has_non_null_change = any_of(
        col(f"new.{c}") != col(f"old.{c}") for c in PRICE_RULES.tracked
    )
    return match_current(staged, history, PRICE_RULES, OFFER_RANK).select(
        *OFFER_KEY,
        "outcome",
        col("old.price").alias("old_price"),
        col("new.price").alias("new_price"),
        col("old.quantity").alias("old_quantity"),
        col("new.quantity").alias("new_quantity"),
        ((col("outcome") == "changed") & ~is_true(has_non_null_change)).alias(
            "null_only_change"
        ),
    )


def preview_product_merge(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Return each product's merge outcome, with change flags where staged and current rows both exist."""

    def if_matched(change_flag: Column) -> Column:
        return when(isnotnull("new") & isnotnull("old"), change_flag)

    return match_current(staged, history, PRODUCT_RULES, PRODUCT_RANK).select(
        *PRODUCT_KEY,
        "outcome",
        "staged_rows",
        if_matched(col("new.updated_on") > col("old.updated_on")).alias("is_newer"),
        *(
            if_matched(differs(f"new.{name}", f"old.{name}")).alias(f"{name}_changed")
            for name in ("category", "title", "details")
        ),
    )


def find_rows_without_current_version(
    staged: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the staged price rows with no current version, flagging offers that existed before."""
    offer_status = history.groupBy(*OFFER_KEY).agg(
        bool_or("is_current").alias("has_current"),
        F.max("valid_to").alias("last_closed_at"),
    )
    return (
        skew_join(staged, offer_status, OFFER_KEY)
        .filter(~is_true(col("has_current")))
        .select(
            *PRICES_SCHEMA.names,
            isnotnull("has_current").alias("seen_before"),
            "last_closed_at",
        )
    )


def get_latest_timestamps(
    staged: DataFrame, keys: Sequence[str] = PRODUCT_KEY
) -> DataFrame:
    return staged.groupBy(*keys).agg(F.max("updated_on").alias("latest_updated_on"))


def flag_latest(staged: DataFrame, keys: Sequence[str] = PRODUCT_KEY) -> DataFrame:
    """Flag every row with the latest `updated_on` for its key, without using a window over the key."""
    joined = skew_join(staged, get_latest_timestamps(staged, keys), keys)
    return joined.withColumn("is_latest", col("updated_on") == col("latest_updated_on"))


def price_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every offer as new, changed, unchanged or absent, with its old and new values."""
    return preview_price_merge(
        read_table(spark, data_dir, "stg_prices"),
        read_table(spark, data_dir, "price_history"),
    )


def product_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every product as new, changed, unchanged or absent, and show which fields changed."""
    return preview_product_merge(
        read_table(spark, data_dir, "stg_products"),
        read_table(spark, data_dir, "product_history"),
    )


def new_price_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged prices of offers without a current version, whether new or relisted."""
    return find_rows_without_current_version(
        read_table(spark, data_dir, "stg_prices"),
        read_table(spark, data_dir, "price_history"),
    )


def flag_latest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the staged product rows with the latest source timestamp for their key, including ties."""
    return flag_latest(
        read_table(spark, data_dir, "stg_products").select(*PRODUCTS_SCHEMA.names)
    )
