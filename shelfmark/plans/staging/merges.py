"""Merge the staging tables into the SCD Type 2 history tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from shelfmark.operators.keyed import max_per_key, null_safe_join
from shelfmark.operators.merge import (
    PRICE_RULES,
    PRODUCT_RULES,
    MergeRules,
    merge_batch,
    open_versions,
)
from shelfmark.schemas import PRODUCT_KEY
from shelfmark.sources.tables import HistoryTable
from shelfmark.sources.warehouse import Warehouse, read_table

DEFAULT_LOAD_TIME = datetime(2024, 7, 2)


def merge_into(
    history: HistoryTable, staged: DataFrame, rules: MergeRules, load_ts: datetime
) -> None:
    """Merge one batch and publish its closed and inserted rows together."""
    merged = merge_batch(history.current(), staged, rules, load_ts)
    history.publish(*history.write_merge(merged))


def merge_staged_prices(
    spark: SparkSession,
    data_dir: str,
    load_ts: datetime = DEFAULT_LOAD_TIME,
    location: str | None = None,
) -> DataFrame:
    """Merge all distributors' staged prices in one load and return the stored `price_history`."""
    history = Warehouse(spark, location, seed=data_dir).table("price_history")
    merge_into(history, read_table(spark, data_dir, "stg_prices"), PRICE_RULES, load_ts)
    return history.read()


def merge_staged_products(
    spark: SparkSession,
    data_dir: str,
    load_ts: datetime = DEFAULT_LOAD_TIME,
    location: str | None = None,
) -> DataFrame:
    """Merge the staged products in one load and return the stored `product_history`."""
    history = Warehouse(spark, location, seed=data_dir).table("product_history")
    merge_into(
        history, read_table(spark, data_dir, "stg_products"), PRODUCT_RULES, load_ts
    )
    return history.read()


def find_missing_successors(
    history: DataFrame, staged: DataFrame, rules: MergeRules
) -> DataFrame:
    """Return the missing versions for keys that the latest merge closed and left without a current row.

    Each distributor's prices are merged separately, so the latest merge is determined per distributor.
    """
    source_keys = [key for key in rules.keys if key not in PRODUCT_KEY]
    closed_at = F.max("valid_to").alias("closed_at")
    latest_close_times = (
        history.filter("NOT is_current").groupBy(*source_keys).agg(closed_at)
    )
    key_status = history.groupBy(*rules.keys).agg(
        closed_at, bool_or("is_current").alias("has_current")
    )
    closed_keys = key_status.filter("NOT has_current AND closed_at IS NOT NULL")
    pending_keys = null_safe_join(
        closed_keys, latest_close_times, [*source_keys, "closed_at"], "left_semi"
    )
    successors = null_safe_join(
        max_per_key(staged, rules.keys, rules.rank), pending_keys, rules.keys
    )
    return open_versions(successors, col("closed_at")).select(*history.columns)


def finish_merge(
    history: HistoryTable, staged: DataFrame, rules: MergeRules
) -> DataFrame:
    """Append the missing successor versions and return them as stored. Idempotent: a rerun adds none."""
    folders = history.write(find_missing_successors(history.read(), staged, rules))
    if folders:
        history.publish(folders)
    return history.scan(folders)


def closed_key_successors(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Finish a price merge that was interrupted after closing rows and return the inserted versions."""
    history = Warehouse(spark, location, seed=data_dir).table("price_history")
    return finish_merge(history, read_table(spark, data_dir, "stg_prices"), PRICE_RULES)


def closed_product_successors(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Finish a product merge that was interrupted after closing rows and return the inserted versions."""
    history = Warehouse(spark, location, seed=data_dir).table("product_history")
    return finish_merge(
        history, read_table(spark, data_dir, "stg_products"), PRODUCT_RULES
    )
