"""The first step of every load: parse feeds once, write them to unpublished folders and validate them."""

import json
import logging
import reprlib
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfmark.functions.times import as_utc, utc_now
from shelfmark.schemas import LONG, TEXT, columns
from shelfmark.sources.feeds import (
    PRICE_FEED,
    PRODUCT_FEED,
    Feed,
    FeedError,
    FeedRows,
    read_feeds,
)
from shelfmark.sources.tables import Table

log = logging.getLogger(__name__)

SUCCESS = "SUCCESS"
ERROR = "ERROR"
EMPTY = "EMPTY"
SKIPPED = "SKIPPED"

# Written alongside the feed's columns, but hidden from readers because the table schema omits them.
VALIDATION_SCHEMA = columns(batch=LONG, reason=TEXT, faulty_record=TEXT)

_EXAMPLE_REPR = reprlib.Repr(maxstring=200)

ProductFile = str | Feed
PriceFile = tuple[str, str] | Feed


@dataclass(frozen=True)
class LoadResult:
    """The outcome of loading a feed. SKIPPED means that an earlier failure stopped its run.

    `records_inserted` counts only rows with new keys. `history_growth` and `current_growth` are the
    net change in the history table's total and current row counts after a merge.
    """

    feed: Feed
    status: str
    records_processed: int | None = None
    records_inserted: int | None = None
    records_updated: int | None = None
    audit_id: int | None = None
    error: Exception | None = None
    folder: str | None = None
    history_growth: int = 0
    current_growth: int = 0

    @classmethod
    def failure(cls, feed: Feed, error: Exception) -> "LoadResult":
        return cls(feed, ERROR, 0, 0, 0, error=error)

    @property
    def error_message(self) -> str | None:
        return None if self.error is None else str(self.error) or repr(self.error)


def to_product_feeds(files: ProductFile | Iterable[ProductFile]) -> list[Feed]:
    files = [files] if isinstance(files, ProductFile) else files
    return [
        file if isinstance(file, Feed) else Feed(PRODUCT_FEED, file) for file in files
    ]


def to_price_feeds(files: Iterable[PriceFile]) -> list[Feed]:
    return [
        file if isinstance(file, Feed) else Feed(PRICE_FEED, *file) for file in files
    ]


def serialize_id(identifier: int | str | None) -> str:
    """Serialize a file or run ID for the ledger. JSON encoding keeps 1 and '1' distinct."""
    return json.dumps(identifier)


def filter_unprocessed_feeds(feeds: Sequence[Feed], ledger: DataFrame) -> list[Feed]:
    """Return the feeds whose `file_id` is unset or not yet in the ledger."""
    file_ids = [
        serialize_id(feed.file_id) for feed in feeds if feed.file_id is not None
    ]
    if len(file_ids) != len(set(file_ids)):
        raise ValueError("Two feeds have the same file_id.")
    processed_ids = {
        row.file_id
        for row in ledger.filter(col("file_id").isin(file_ids))
        .select("file_id")
        .collect()
    }
    return [feed for feed in feeds if serialize_id(feed.file_id) not in processed_ids]


def assign_load_timestamps(feeds: Sequence[Feed]) -> list[Feed]:
    """Assign each feed a UTC load timestamp. Generated timestamps increase in list order."""
    now = utc_now()
    return [
        replace(
            feed, load_ts=as_utc(feed.load_ts or now + timedelta(microseconds=position))
        )
        for position, feed in enumerate(feeds)
    ]


def get_failed_run_ids(results: Iterable[LoadResult]) -> set:
    return {result.feed.run_id for result in results if result.status == ERROR}


def raise_first_failure(results: Iterable[LoadResult]) -> None:
    for result in results:
        if result.status == ERROR:
            raise result.error


def ingest_feeds(
    table: Table,
    feeds: Sequence[Feed],
    failed_run_ids: set | None = None,
    null_text: str | None = None,
) -> list[LoadResult]:
    """Write feeds of one kind to unpublished table folders and return their validation results.

    If `failed_run_ids` is given, feeds in those runs are skipped and any new failure also stops its run.
    `null_text` is the placeholder for a null manufacturer, SKU, category or title.
    """
    stopped_run_ids = set(failed_run_ids or ())
    pending_feeds = {
        batch: feed
        for batch, feed in enumerate(feeds)
        if feed.run_id not in stopped_run_ids
    }
    validation_results = (
        _validate_with_fallback(table, pending_feeds, null_text)
        if pending_feeds
        else {}
    )
    results = []
    for batch, feed in enumerate(feeds):
        result = (
            LoadResult(feed, SKIPPED)
            if feed.run_id in stopped_run_ids
            else validation_results[batch]
        )
        if result.status == ERROR and failed_run_ids is not None:
            stopped_run_ids.add(feed.run_id)
        results.append(result)
    return results


def log_results(results: Iterable[LoadResult]) -> None:
    for result in results:
        if result.status == ERROR:
            log.error("Cannot load %s", result.error_message)
        elif result.status == EMPTY:
            log.warning("%s holds no record to load", result.feed.path)
        elif result.status == SKIPPED:
            log.warning("%s is skipped because its run has stopped", result.feed.path)
        else:
            log.info(
                "Loaded %d records from %s", result.records_processed, result.feed.path
            )


def _validate_with_fallback(
    table: Table, feeds: dict[int, Feed], null_text: str | None
) -> dict[int, LoadResult]:
    """Write and validate all feeds in one scan, falling back to per-feed scans on a corrupt archive."""
    try:
        return _write_and_validate(table, feeds, null_text)
    except Py4JJavaError as error:
        if "org.apache.hadoop.io.compress" not in str(error):
            raise
    if len(feeds) == 1:
        return {
            batch: _failure_result(feed, "it cannot be decompressed")
            for batch, feed in feeds.items()
        }
    return {
        batch: _validate_with_fallback(table, {batch: feed}, null_text)[batch]
        for batch, feed in feeds.items()
    }


def _write_and_validate(
    table: Table, feeds: dict[int, Feed], null_text: str | None
) -> dict[int, LoadResult]:
    parsed = read_feeds(table.spark, feeds)
    if parsed.rows is None:
        return get_load_results(feeds, parsed)
    folders = _write(table, parsed.rows, null_text)
    written_df = table.scan(list(folders.values()), VALIDATION_SCHEMA)
    return {
        batch: (
            replace(result, folder=folders[batch])
            if result.status == SUCCESS
            else result
        )
        for batch, result in get_load_results(
            feeds, replace(parsed, rows=written_df)
        ).items()
    }


def get_load_results(feeds: dict[int, Feed], parsed: FeedRows) -> dict[int, LoadResult]:
    """Return each feed's validation result by batch number. One invalid row rejects the whole feed."""
    results = {batch: LoadResult(feed, EMPTY) for batch, feed in feeds.items()}
    errors = defaultdict(
        list, {batch: [message] for batch, message in parsed.unreadable.items()}
    )
    if parsed.rows is not None:
        # Pre-aggregate to keep valid rows out of the sort that min() on a string column requires.
        counts = parsed.rows.groupBy(*VALIDATION_SCHEMA.names).count()
        reason_counts = counts.groupBy("batch", "reason").agg(
            F.sum("count"), F.min("faulty_record")
        )
        for batch, reason, count, example in reason_counts.collect():
            if reason is None:
                results[batch] = LoadResult(feeds[batch], SUCCESS, count)
            else:
                example_suffix = (
                    "" if example is None else f" such as {_EXAMPLE_REPR.repr(example)}"
                )
                errors[batch].append(f"{reason} in {count} record(s){example_suffix}")
    for batch, messages in errors.items():
        results[batch] = _failure_result(feeds[batch], ", ".join(sorted(messages)))
    return results


def _write(table: Table, df: DataFrame, null_text: str | None) -> dict[int, str]:
    """Write one folder per batch."""
    if null_text is not None:
        text_columns = {"manufacturer", "sku", "category", "title"}.intersection(
            df.columns
        )
        df = df.fillna(null_text, subset=sorted(text_columns))
    df = df.withColumn("ingestion_timestamp", col("load_ts"))
    folders = table.write(
        df.select(*table.schema.names, *VALIDATION_SCHEMA.names), col("batch")
    )
    return {int(batch): folder for batch, (folder,) in folders.items()}


def _failure_result(feed: Feed, message: str) -> LoadResult:
    return LoadResult.failure(feed, FeedError(feed.path, message))
