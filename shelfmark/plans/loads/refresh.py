"""Refresh the raw, staging, history and audit tables in one pass over the product and price feeds."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from shelfmark.functions.times import utc_now
from shelfmark.plans.loads import intake
from shelfmark.plans.loads.incremental import (
    PRICE_TARGET,
    PRODUCT_TARGET,
    HistoryLoader,
)
from shelfmark.plans.loads.intake import SUCCESS, LoadResult
from shelfmark.plans.loads.raw import RAW_TABLES, RawLoader
from shelfmark.plans.reports.summary import publish_report, summarize
from shelfmark.schemas import LONG, TEXT, columns
from shelfmark.session import create_local_df
from shelfmark.sources.feeds import PRICE_FEED, PRODUCT_FEED, Feed
from shelfmark.sources.inbox import land_feeds
from shelfmark.sources.warehouse import Warehouse

TARGETS = {PRODUCT_FEED: PRODUCT_TARGET, PRICE_FEED: PRICE_TARGET}

REFRESH_STEPS_SCHEMA = columns(
    file_id=LONG,
    status=TEXT,
    raw_rows=LONG,
    staged_rows=LONG,
    history_rows=LONG,
    current_rows=LONG,
    audit_id=LONG,
)


class _MonotonicClock:
    """Returns strictly increasing UTC timestamps, even if the system clock stalls or moves backwards."""

    def __init__(self):
        self._last = datetime.min

    def read(self) -> datetime:
        self._last = max(utc_now(), self._last + timedelta(microseconds=1))
        return self._last


class _FileLoader(HistoryLoader):
    """Loads one feed at a time into the raw and history tables, auditing its actual start and end times."""

    def __init__(
        self,
        warehouse: Warehouse,
        kind: str,
        clock: _MonotonicClock,
        allow_backdated: bool,
    ):
        super().__init__(
            warehouse,
            TARGETS[kind],
            files_per_commit=1,
            allow_backdated=allow_backdated,
        )
        self.raw = RawLoader(warehouse)
        self._clock = clock
        self._start_time, self._appends = None, True

    def load_file(self, feed: Feed, append_raw: bool) -> LoadResult:
        self._start_time, self._appends = self._clock.read(), append_raw
        (result,) = self._load_group([feed], None)
        return result

    def _before_commit(self, results: list[LoadResult]) -> None:
        (result,) = results
        if self._appends:
            self.raw.append_checked(result, self.staging.scan([result.folder]))

    def _describe(self, results: list[LoadResult], started_at: float) -> list[dict]:
        audit_times = {"start_time": self._start_time, "end_time": self._clock.read()}
        return [entry | audit_times for entry in super()._describe(results, started_at)]


def refresh_warehouse(
    warehouse: Warehouse, feeds: Sequence[Feed], allow_backdated: bool = False
) -> list[LoadResult]:
    """Append, stage, merge and audit feeds of either kind in the order given, then write the report.

    Missing tables are created, and each completed load is queryable by table name in `spark.sql`. Each feed
    is parsed once and timed separately. A failed feed is audited and returned with its error, and later
    feeds still load. On restart, a feed with a `file_id` is never appended or merged twice, and feeds that
    were already merged are omitted from the results. See `HistoryLoader` for `allow_backdated`.
    """
    spark, clock = warehouse.spark, _MonotonicClock()
    warehouse.register_views()
    loaders = {
        kind: _FileLoader(warehouse, kind, clock, allow_backdated) for kind in TARGETS
    }
    to_merge, to_append = set(), set()
    for kind, loader in loaders.items():
        loader_feeds = [feed for feed in feeds if feed.kind == kind]
        to_merge.update(loader.resume(loader_feeds))
        to_append.update(
            intake.filter_unprocessed_feeds(loader_feeds, loader.raw.settled(kind))
        )
    results = [
        loaders[feed.kind].load_file(feed, feed in to_append)
        for feed in feeds
        if feed in to_merge
    ]
    publish_report(
        warehouse, summarize(spark.table("raw_products"), spark.table("raw_prices"))
    )
    return results


@dataclass(frozen=True)
class _Sizes:
    """Table row counts for one feed kind, queried once and then updated from each load result."""

    raw_rows: int
    staged_rows: int
    history_rows: int
    current_rows: int

    @classmethod
    def of(cls, warehouse: Warehouse, kind: str) -> "_Sizes":
        target = TARGETS[kind]
        history_counts = (
            warehouse.read(target.history)
            .agg(count("*"), count_if("is_current"))
            .first()
        )
        return cls(
            warehouse.read(RAW_TABLES[kind]).count(),
            warehouse.read(target.staging).count(),
            *history_counts
        )

    def after(self, result: LoadResult) -> "_Sizes":
        if result.status != SUCCESS:
            return self
        return _Sizes(
            self.raw_rows + result.records_processed,
            result.records_processed,
            self.history_rows + result.history_growth,
            self.current_rows + result.current_growth,
        )


def warehouse_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load every inbox feed into all tables; return the table row counts and audit timestamps per file."""
    warehouse = Warehouse(spark, location, seed=data_dir)
    for target in TARGETS.values():
        # Create the staging table unseeded, because the seed's staged rows belong to another load.
        Warehouse(spark, warehouse.location).table(target.staging)
    row_counts = {kind: _Sizes.of(warehouse, kind) for kind in TARGETS}
    steps = []
    feeds = land_feeds(spark, data_dir, *TARGETS, json_arrays=True)
    for result in refresh_warehouse(warehouse, feeds, allow_backdated=True):
        feed = result.feed
        row_counts[feed.kind] = row_counts[feed.kind].after(result)
        steps.append(
            {"file_id": feed.file_id, **vars(result), **vars(row_counts[feed.kind])}
        )
    audit_times = warehouse.read("etl_audit_log").select(
        "audit_id", "start_time", "end_time"
    )
    steps_df = create_local_df(spark, steps, REFRESH_STEPS_SCHEMA).join(
        audit_times, "audit_id", "left"
    )
    return steps_df.select(*REFRESH_STEPS_SCHEMA.names, "start_time", "end_time")
