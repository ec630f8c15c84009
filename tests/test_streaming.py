"""Tests for streaming jobs: crash recovery, replayed batches and out-of-order data."""

import random
from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfmark import read_table, settings
from shelfmark.sources.tables import Table
from shelfmark.streaming import alerts, ingest, price_history, statistics
from tests.samples import T1, T2, T3
from tests.support import assert_matches_statement, assert_rows, create_df, write_tables


class Inbox:
    """A streaming file source backed by a Parquet directory."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.path = str(folder)
        self.stream = spark.readStream.schema(schema).parquet(self.path)

    def deliver(self, df):
        df.write.mode("append").parquet(self.path)


def get_job_and_tables(spark, data_dir, job_name):
    read = partial(read_table, spark, data_dir)
    offers_df = alerts.get_current_offers(read("price_history"))
    job_factory, *table_names = {
        "stream_price_ingest": (
            partial(ingest.PriceIngest, files=read("feed_files")),
            "price_lines",
        ),
        "stream_product_upsert": (ingest.ProductUpsert, "product_records"),
        "stream_price_history": (price_history.LivePriceHistory, "raw_prices"),
        "stream_summary_report": (statistics.LiveReport, "raw_products", "raw_prices"),
        "stream_weekly_price_stats": (statistics.WeeklyPriceStats, "raw_prices"),
        "stream_price_alerts": (
            partial(alerts.PriceAlerts, offers=offers_df),
            "stg_prices",
        ),
        "stream_unpriced_products": (
            partial(alerts.UnpricedProducts, prices_began=datetime(2024, 4, 1)),
            "raw_products",
            "raw_prices",
        ),
    }[job_name]
    return job_factory, [read(table_name) for table_name in table_names]


@pytest.mark.parametrize(
    "name",
    [
        "stream_price_ingest",
        "stream_product_upsert",
        "stream_price_history",
        "stream_summary_report",
        "stream_weekly_price_stats",
        "stream_price_alerts",
        "stream_unpriced_products",
    ],
)
def test_handles_out_of_order_rows_and_crash_after_first_commit(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    job_factory, input_dfs = get_job_and_tables(spark, awkward_dir, name)
    inboxes = [
        Inbox(spark, tmp_path / f"in-{n}", df.schema) for n, df in enumerate(input_dfs)
    ]
    splits = [df.randomSplit([0.5, 0.5], seed=1) for df in input_dfs]
    location = str(tmp_path / "job")
    original_publish = Table.publish

    def run_job():
        job_factory(spark, location).start(
            *(inbox.stream for inbox in inboxes)
        ).awaitTermination()

    def publish_and_crash(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise OSError("the power is off")

    for inbox, (first_df, _) in zip(inboxes, splits):
        inbox.deliver(first_df)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "publish", publish_and_crash)
        run_job()
    for inbox, (_, second_df) in zip(inboxes, splits):
        inbox.deliver(second_df)
    run_job()
    assert_matches_statement(job_factory(spark, location).result(), name, awkward_dir)


def test_in_order_loads_are_merged_and_late_load_splits_version(spark, tmp_path):
    job = price_history.LivePriceHistory(spark, str(tmp_path / "job"))
    inbox = Inbox(spark, tmp_path / "in", job.sightings.schema)
    t4 = datetime(2024, 5, 1)

    def process_batch(*observations):
        inbox.deliver(
            create_df(
                spark,
                "raw_prices",
                [("m", "s", p, 1, d, t) for d, t, p in observations],
            )
        )
        job.start(inbox.stream).awaitTermination()
        north_df = job.result().filter("distributor = 'N'")
        return north_df.select("price", "valid_from", "last_confirmed", "valid_to")

    process_batch(("N", T1, 1.0), ("S", t4, 9.0))
    assert_rows(
        process_batch(("N", T3, 1.0), ("N", t4, 2.0)),
        [(1.0, T1, T3, t4), (2.0, t4, t4, None)],
    )
    assert_rows(
        process_batch(("N", T2, 5.0), ("N", T3, 2.0)),
        [(1.0, T1, T1, T2), (5.0, T2, T2, T3), (2.0, T3, t4, None)],
    )
    assert job.result().filter("distributor = 'S' AND is_current").count() == 1


def test_batch_recomputes_only_affected_offers_from_its_event_time(
    spark, tmp_path, monkeypatch
):
    job = price_history.LivePriceHistory(spark, str(tmp_path))
    recomputed = []
    original_confirmed_versions = price_history.confirmed_versions

    def spy(observations_df):
        recomputed.append(
            {(row.sku, row.updated_on.month) for row in observations_df.collect()}
        )
        return original_confirmed_versions(observations_df)

    def store_batch(batch_id, skus, months, day=1):
        rows = [
            ("m", sku, n + day / 100, 1, "N", datetime(2024, n, day))
            for sku in skus
            for n in months
        ]
        job.store(create_df(spark, "raw_prices", rows), batch_id)

    monkeypatch.setattr(price_history, "confirmed_versions", spy)
    store_batch(0, "abc", range(1, 6))
    store_batch(1, "a", [6])
    store_batch(2, "bc", [6])
    assert recomputed[-1] == {(sku, month) for sku in "bc" for month in (5, 6)}
    store_batch(3, "b", [4], day=15)
    assert recomputed[-1] == {("b", 4), ("b", 5), ("b", 6)}
    assert job.history.scan(job.history.marker().added).count() == 4
    assert job.result().count() == 19


def test_rereads_observations_only_for_versions_conflicting_with_late_rows(
    spark, tmp_path, monkeypatch
):
    job = price_history.LivePriceHistory(spark, str(tmp_path))
    recomputed = []
    original_confirmed_versions = price_history.confirmed_versions

    def spy(observations_df):
        recomputed.append(
            {(row.sku, row.updated_on.day) for row in observations_df.collect()}
        )
        return original_confirmed_versions(observations_df)

    def store_batch(batch_id, observations):
        rows = [
            ("m", sku, price, 1, "N", datetime(2024, 1, day))
            for sku, day, price in observations
        ]
        job.store(create_df(spark, "raw_prices", rows), batch_id)

    monkeypatch.setattr(price_history, "confirmed_versions", spy)
    store_batch(
        0,
        [
            (sku, day, 1.0 + day // 10)
            for sku in "ab"
            for day in (1, 3, 5, 7, 11, 13, 15)
        ],
    )
    store_batch(1, [("a", 4, 1.0), ("b", 4, 9.0)])
    assert {day for sku, day in recomputed[-1] if sku == "a"} == {1, 4, 7, 11, 15}
    assert {day for sku, day in recomputed[-1] if sku == "b"} == {1, 3, 4, 5, 7, 11, 15}
    assert_rows(
        job.result().selectExpr("sku", "day(valid_from)", "day(last_confirmed)"),
        [
            ("a", 1, 7),
            ("a", 11, 15),
            ("b", 1, 3),
            ("b", 4, 4),
            ("b", 5, 7),
            ("b", 11, 15),
        ],
    )


def test_replay_in_small_files_splits_and_merges_long_lived_versions(
    spark, configure, tmp_path
):
    configure(
        {
            settings.TASK_ROWS.key: 500,
            settings.HOT_KEY_ROWS.key: 100,
            settings.BROADCAST_BYTES.key: 0,
        }
    )
    rng = random.Random(1)
    prices = [1.0] * 12 + [None, 0.5, 2.0]
    skus = [rng.choice([None, str(rng.randrange(100))]) for _ in range(4000)]
    rows = [
        ("m", sku, rng.choice(prices), None, "N", datetime(2024, 1, rng.randint(1, 18)))
        for sku in skus
    ]
    data_dir = write_tables(tmp_path / "tables", {"raw_prices": rows})
    history_df = price_history.stream_price_history(
        spark, data_dir, str(tmp_path / "job")
    )
    assert_matches_statement(history_df, "stream_price_history", data_dir)
    replayed_files = (tmp_path / "job" / "replayed-0").rglob("*.parquet")
    assert max(pq.read_metadata(path).num_rows for path in replayed_files) <= 500


def test_batch_does_not_rewrite_unaffected_weekly_flag_partitions(spark, tmp_path):
    job = alerts.UnpricedProducts(spark, str(tmp_path), prices_began=T1)
    products_df = create_df(
        spark, "raw_products", [("m", "s", None, None, "{}", ts) for ts in (T1, T2, T3)]
    )
    prices_df = create_df(spark, "raw_prices", [("m", "s", 1.0, 1, "North", T2)])
    job.store(job.transform(products_df, prices_df.limit(0)), 0)
    initial_dirs = set(job.flagged.folders())
    job.store(job.transform(products_df, prices_df), 1)
    assert len(initial_dirs) == 3 and set(job.flagged.folders()) < initial_dirs
    assert_rows(job.result().select("updated_on"), [(T1,), (T3,)])


def test_replay_persists_tables_and_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        ingest.stream_price_ingest(spark, awkward_dir, str(tmp_path))
    job = ingest.PriceIngest(
        spark, str(tmp_path), read_table(spark, awkward_dir, "feed_files")
    )
    assert_matches_statement(job.result(), "stream_price_ingest", awkward_dir)


def test_late_price_clears_unpriced_flag_and_existing_price_prevents_it(
    spark, tmp_path
):
    job = alerts.UnpricedProducts(spark, str(tmp_path / "job"), prices_began=T1)
    product = ("m", "s", None, None, "{}")
    price = ("m", "s", 1.0, 1, "North")
    product_inbox = Inbox(
        spark, tmp_path / "products", create_df(spark, "raw_products", []).schema
    )
    price_inbox = Inbox(
        spark, tmp_path / "prices", create_df(spark, "raw_prices", []).schema
    )

    def run_and_get_flagged_days():
        job.start(product_inbox.stream, price_inbox.stream).awaitTermination()
        return [row.updated_on.day for row in job.result().collect()]

    product_inbox.deliver(create_df(spark, "raw_products", [(*product, T2)]))
    assert run_and_get_flagged_days() == [1]
    price_inbox.deliver(create_df(spark, "raw_prices", [(*price, T2.replace(day=8))]))
    assert run_and_get_flagged_days() == []
    product_inbox.deliver(
        create_df(
            spark, "raw_products", [(*product, T2.replace(day=n)) for n in (1, 8, 9)]
        )
    )
    assert run_and_get_flagged_days() == [9]


def test_starting_job_leaves_session_config_unchanged(spark, empty_dir):
    original_conf = spark.conf.getAll
    ingest.stream_product_upsert(spark, empty_dir)
    assert spark.conf.getAll == original_conf
