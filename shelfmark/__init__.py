"""Ingestion, history, validation and analysis of product catalogs and distributor price lists on Spark."""

from shelfmark.operators.merge import (
    PRICE_RULES,
    PRODUCT_RULES,
    MergeRules,
    merge_history,
)
from shelfmark.plans.loads.dry_run import check_feeds
from shelfmark.plans.loads.incremental import merge_price_feeds, merge_product_feeds
from shelfmark.plans.loads.intake import LoadResult
from shelfmark.plans.loads.raw import append_prices, append_products, run_batch
from shelfmark.plans.loads.refresh import refresh_warehouse
from shelfmark.plans.reports.summary import read_report, summarize
from shelfmark.session import build_session
from shelfmark.sources.feeds import Feed, FeedError, read_price_feed, read_product_feed
from shelfmark.sources.warehouse import Warehouse, read_table

__all__ = [
    "PRICE_RULES",
    "PRODUCT_RULES",
    "Feed",
    "FeedError",
    "LoadResult",
    "MergeRules",
    "Warehouse",
    "append_prices",
    "append_products",
    "build_session",
    "check_feeds",
    "merge_history",
    "merge_price_feeds",
    "merge_product_feeds",
    "read_price_feed",
    "read_product_feed",
    "read_report",
    "read_table",
    "refresh_warehouse",
    "run_batch",
    "summarize",
]
