"""Full rebuilds of history tables, by backfilling from raw data or compacting an existing history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit

from shelfmark.functions.values import is_true
from shelfmark.operators.timeline import Timeline, max_before, sum_before
from shelfmark.operators.versions import (
    OFFER_VALUES,
    PRODUCT_VALUES,
    chain_versions,
    has_period,
    detect_offer_changes,
    get_offer_versions,
    get_product_versions,
)
from shelfmark.schemas import OFFER_KEY, PRODUCT_KEY
from shelfmark.sources.tables import HistoryTable
from shelfmark.sources.warehouse import Warehouse, read_table

VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_current")
PRODUCT_CONTENT_COLUMNS = (*PRODUCT_KEY, "category", "title", "details")


def rebuild_history_from_loads(raw_prices: DataFrame) -> DataFrame:
    """Build the price history that would result from merging each raw load at its load time."""
    deduplicated, timeline = get_offer_versions(
        raw_prices.withColumnRenamed("updated_on", "valid_from")
    )
    versions = chain_versions(detect_offer_changes(deduplicated, timeline), timeline)
    return versions.select(*OFFER_KEY, *OFFER_VALUES, *VALIDITY_COLUMNS)


def rebuild_history_by_event_time(raw_products: DataFrame) -> DataFrame:
    """Build one numbered version per product and event time, regardless of arrival order."""
    updates = raw_products.withColumnRenamed("updated_on", "valid_from")
    deduplicated, timeline = get_product_versions(updates, PRODUCT_VALUES)
    versions = chain_versions(
        timeline.scan(deduplicated, earlier=sum_before(lit(1))), timeline
    )
    return versions.select(
        *PRODUCT_CONTENT_COLUMNS,
        *VALIDITY_COLUMNS,
        (col("earlier") + 1).alias("version_no")
    )


def merge_equal_periods(product_history: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping periods with identical content, preserving point-in-time state."""
    aggregations = (
        F.max("updated_on").alias("updated_on"),
        F.max("valid_to").alias("valid_to"),
        bool_or("is_current").alias("is_current"),
    )
    timeline = Timeline(product_history, PRODUCT_CONTENT_COLUMNS, "valid_from")
    grouped_by_start = timeline.group(
        product_history.filter(has_period()),
        *aggregations,
        count("*").alias("source_rows")
    )
    with_max_end = timeline.scan(
        grouped_by_start, reach=max_before("valid_to"), endless=max_before("is_current")
    )
    follows_gap = (~is_true(expr("endless OR valid_from <= reach"))).cast("long")
    with_gap_count = timeline.scan(with_max_end, gaps_before=sum_before(follows_gap))
    periods = with_gap_count.groupBy(
        *PRODUCT_CONTENT_COLUMNS, col("gaps_before") + follows_gap
    ).agg(
        *aggregations,
        F.min("valid_from").alias("valid_from"),
        F.sum("source_rows").alias("source_rows")
    )
    return periods.withColumn(
        "valid_to", expr("IF(is_current, NULL, valid_to)")
    ).select(*PRODUCT_CONTENT_COLUMNS, "updated_on", *VALIDITY_COLUMNS, "source_rows")


def price_history_backfill(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Backfill and save an SCD Type 2 price history from all raw loads in one batch."""
    history = rebuild_history_from_loads(read_table(spark, data_dir, "raw_prices"))
    return Warehouse(spark, location).save(
        "backfilled_price_history", history, HistoryTable
    )


def product_history_by_source_time(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build and save a product history in which late-arriving rows don't overwrite newer ones."""
    history = rebuild_history_by_event_time(read_table(spark, data_dir, "raw_products"))
    return Warehouse(spark, location).save(
        "source_time_product_history", history, HistoryTable
    )


def product_history_compaction(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Save a compacted product history, merging contiguous versions that differ only in their timestamps."""
    history = merge_equal_periods(read_table(spark, data_dir, "product_history"))
    return Warehouse(spark, location).save(
        "compacted_product_history", history, HistoryTable
    )
