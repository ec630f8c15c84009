"""Validate feed files as a load would, without writing to any table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfmark.plans.loads.intake import (
    LoadResult,
    assign_load_timestamps,
    get_load_results,
)
from shelfmark.schemas import LONG, TEXT, columns
from shelfmark.session import create_local_df
from shelfmark.sources.feeds import PRICE_FEED, PRODUCT_FEED, Feed, read_feeds
from shelfmark.sources.inbox import land_feeds


def check_feeds(spark: SparkSession, feeds: Sequence[Feed]) -> list[LoadResult]:
    """Return the result each feed would have if loaded individually, in input order."""
    feeds_by_batch, results = dict(enumerate(assign_load_timestamps(feeds))), {}
    for kind in {feed.kind for feed in feeds}:
        matching_feeds = {
            batch_id: feed
            for batch_id, feed in feeds_by_batch.items()
            if feed.kind == kind
        }
        results |= get_load_results(matching_feeds, read_feeds(spark, matching_feeds))
    return [results[batch_id] for batch_id in feeds_by_batch]


def feed_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the expected load status, record count and any validation error for each inbox file."""
    results = check_feeds(spark, land_feeds(spark, data_dir, PRODUCT_FEED, PRICE_FEED))
    rows = (
        {
            "file_id": result.feed.file_id,
            "feed": result.feed.kind,
            "status": result.status,
            "records": result.records_processed or 0,
            "problem": result.error and result.error.problem,
        }
        for result in results
    )
    schema = columns(file_id=LONG, feed=TEXT, status=TEXT, records=LONG, problem=TEXT)
    return create_local_df(spark, rows, schema)
