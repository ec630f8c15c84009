"""Tests for idempotency and crash recovery of jobs that rewrite stored tables."""

from datetime import datetime
from pathlib import Path

import pytest

from shelfmark import Warehouse, read_table
from shelfmark.plans.history import maintenance
from shelfmark.plans.history.checks import broken_chains
from shelfmark.plans.loads import quarantine
from shelfmark.plans.market.offers import best_offer_catalog
from shelfmark.plans.staging.merges import (
    closed_key_successors,
    closed_product_successors,
)
from shelfmark.schemas import OFFER_KEY
from tests.samples import T1, T2, T3
from tests.support import assert_rows, write_tables


@pytest.mark.parametrize(
    "job",
    [
        maintenance.price_history_repair,
        maintenance.price_history_rollback,
        maintenance.price_history_archive,
        maintenance.expire_stale_offers,
        best_offer_catalog,
    ],
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_result = job(spark, awkward_dir, location=str(tmp_path)).toArrow()
    assert_rows(job(spark, awkward_dir, location=str(tmp_path)), first_result)


def test_repaired_history_has_no_broken_version_chains(spark, awkward_dir):
    history_df = read_table(spark, awkward_dir, "price_history")
    assert not broken_chains(history_df, OFFER_KEY).isEmpty()
    assert broken_chains(
        maintenance.rebuild_version_chains(history_df), OFFER_KEY
    ).isEmpty()


def test_archiving_recovers_from_interruption(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def raise_interrupt(*args, **kwargs):
        raise KeyboardInterrupt

    history = Warehouse(spark, str(tmp_path), seed=awkward_dir).table("price_history")
    original_df = history.read()
    archive = maintenance.HistoryArchive(history, str(tmp_path / "archive"))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(history, "publish", raise_interrupt)
        archive.move_closed_before(datetime(2024, 2, 1))
    assert archive.read().isEmpty()
    assert_rows(history.read(), original_df)

    archive.move_closed_before(datetime(2024, 2, 1))
    archive.move_closed_before(datetime(2024, 3, 1))
    assert_rows(
        archive.read().drop("closed_month").unionByName(history.read()), original_df
    )
    partitions = sorted(
        path.name for path in Path(archive.location).glob("closed_month=*")
    )
    assert partitions == [
        f"closed_month={month}-01" for month in ("2023-12", "2024-01", "2024-02")
    ]


@pytest.mark.parametrize(
    "job, staging, history, old, new",
    [
        (
            closed_key_successors,
            "stg_prices",
            "price_history",
            (1.0, 1, "N"),
            (2.0, 1, "N"),
        ),
        (
            closed_product_successors,
            "stg_products",
            "product_history",
            ("c", "t", "1"),
            ("c", "t", "2"),
        ),
    ],
)
def test_successor_versions_are_appended_exactly_once(
    spark, tmp_path, job, staging, history, old, new
):
    valid_to_by_sku = {None: T3, "closed earlier": T2, "not staged": T3}
    tables = {
        history: [
            ("Acme", sku, *old, T1, T1, end, False, T1)
            for sku, end in valid_to_by_sku.items()
        ]
        * 2,
        staging: [
            ("Acme", sku, *new, T3, T3)
            for sku in (None, None, "closed earlier", "unknown")
        ],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    location = str(tmp_path / "out")
    assert_rows(
        job(spark, data_dir, location), [("Acme", None, *new, T3, T3, None, True, T3)]
    )
    assert job(spark, data_dir, location).isEmpty()
    assert read_table(spark, location, history).count() == 7


def test_every_record_is_clean_or_quarantined(spark, awkward_dir, tmp_path):
    location = str(tmp_path)
    for _ in range(2):
        quarantine.product_feed_quarantine(spark, awkward_dir, location)
    quarantine.price_feed_quarantine(spark, awkward_dir, location)

    products = quarantine.screened_products(spark, location)
    record_ids_df = (
        products.clean()
        .select("record_id")
        .union(products.quarantine().select("record_id"))
    )
    assert_rows(
        record_ids_df,
        read_table(spark, awkward_dir, "product_records").select("record_id"),
    )
    assert products.clean().filter("updated_on IS NULL OR details IS NULL").isEmpty()

    prices = quarantine.screened_prices(spark, location)
    line_ids_df = (
        prices.clean().select("line_id").union(prices.quarantine().select("line_id"))
    )
    lines_df = read_table(spark, awkward_dir, "price_lines").filter("csv_text <> ''")
    assert_rows(line_ids_df, lines_df.select("line_id"))
