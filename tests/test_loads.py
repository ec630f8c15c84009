"""Tests for raw and incremental loads from files on disk. The invalid files are synthetic."""

import gzip
import json
import logging
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pytest

from shelfmark import (
    Feed,
    FeedError,
    Warehouse,
    append_prices,
    append_products,
    merge_price_feeds,
    merge_product_feeds,
    read_report,
    run_batch,
)
from shelfmark.functions.times import utc_now
from shelfmark.plans.loads.raw import RawLoader
from shelfmark.plans.loads.recovery import (
    simulate_price_load_crashes,
    load_skipping_failures,
    get_processed_files,
)
from shelfmark.sources.tables import LEDGER, HistoryTable
from tests import samples
from tests.samples import HEADER, T1, T2, T3, product_feed, make_product_record
from tests.support import assert_rows

AUDIT_COUNT_COLUMNS = [
    "audit_id",
    "status",
    "records_processed",
    "records_inserted",
    "records_updated",
]


@pytest.fixture
def price_list(write_file):
    def make_feed(file_id, lines, load_ts=None, distributor="North", run_id=None):
        path = write_file(f"{file_id}.csv", HEADER + lines)
        return Feed("prices", path, distributor, load_ts, file_id, run_id)

    return make_feed


@pytest.fixture
def sample_files(write_file):
    csv_by_distributor = {"North": samples.NORTH_LIST, "South": samples.SOUTH_LIST}
    price_files = [
        (write_file(f"{name}.csv", text), name)
        for name, text in csv_by_distributor.items()
    ]
    return write_file("catalog.json", samples.PRODUCT_FEED), price_files


def versions(warehouse):
    return warehouse.read("price_history").select(
        "sku", "price", "valid_from", "valid_to"
    )


def fail(*args, **kwargs):
    raise OSError("the disk is full")


def test_batch_job_loads_files_and_writes_report(warehouse, sample_files):
    start_time = utc_now()
    run_batch(warehouse, *sample_files)
    assert_rows(warehouse.read("raw_products"), samples.PRODUCT_ROWS)
    loads = (
        warehouse.read("raw_prices")
        .select("distributor", "updated_on")
        .distinct()
        .collect()
    )
    (_, north_ts), (_, south_ts) = sorted(loads)
    assert start_time <= north_ts < south_ts <= utc_now()
    assert read_report(warehouse) == {
        "unique_product_records": 2,
        "unique_manufacturers": 2,
        "unique_categories": 1,
        "unique_price_records": 3,
        "unique_distributors": 2,
        "product_records_per_category": [["Tools", 3], [None, 1]],
        "price_records_per_distributor": [["North", 2], ["South", 1]],
        "product_records_per_manufacturer": [["Acme", 3], ["Bolt", 1]],
    }
    assert not Path(warehouse.location, "etl_audit_log").exists()

    run_batch(warehouse, *sample_files)
    rerun_report = json.loads(
        Path(warehouse.location, "summary_report.json").read_text()
    )
    assert rerun_report["product_records_per_manufacturer"] == [
        ["Acme", 6],
        ["Bolt", 2],
    ]
    assert rerun_report["unique_price_records"] == 3


def test_batch_job_aborts_on_failed_file(warehouse, sample_files, write_file):
    product_file, (north_file, south_file) = sample_files
    bad_file = write_file("bad.csv", HEADER + "Acme,A-1,1,1\nAcme,A-2,x,1"), "West"
    with pytest.raises(
        FeedError, match="bad.csv: bad_price in 1 record.* 'Acme,A-2,x,1'"
    ):
        run_batch(warehouse, product_file, [north_file, bad_file, south_file])
    assert_rows(warehouse.read("raw_prices").select("distributor"), [("North",)] * 3)
    assert not Path(warehouse.location, "summary_report.json").exists()


def test_empty_file_warns_and_writes_nothing(warehouse, write_file, caplog):
    with caplog.at_level(logging.WARNING):
        (result,) = append_products(warehouse, write_file("empty.json", "[]"))
    assert result.status == "EMPTY"
    assert "empty.json holds no record" in caplog.text
    assert list(Path(warehouse.location).rglob("*.parquet")) == []


def test_corrupt_gzip_does_not_fail_other_files(warehouse, write_file):
    gzipped = gzip.compress(
        (samples.NORTH_LIST + "".join(f"a,{n},1,1\n" for n in range(20_000))).encode()
    )
    files = {
        "cut.csv.gz": gzipped[:-100],
        "junk.csv.gz": b"junk",
        "good.csv": samples.NORTH_LIST,
    }
    feeds = [(write_file(name, content), "North") for name, content in files.items()]
    results = append_prices(warehouse, feeds, check=False)
    assert [result.status for result in results] == ["ERROR", "ERROR", "SUCCESS"]
    assert warehouse.read("raw_prices").count() == 3


def test_null_text_fills_missing_strings(warehouse, sample_files):
    product_file, (_, south_file) = sample_files
    loader = RawLoader(warehouse, null_text={"products": "None", "prices": "nan"})
    loader.load([Feed("products", product_file), Feed("prices", *south_file)])
    assert warehouse.read("raw_products").filter("category = 'None'").count() == 1
    assert warehouse.read("raw_prices").filter("sku = 'nan'").count() == 1


def test_restarts_skip_failed_files_and_append_exactly_once(
    spark, warehouse, price_list
):
    feeds = [
        price_list(1, "a,1,1,1\na,1,1,1", run_id=1),
        price_list(2, "broken", run_id=1),
        price_list(3, "a,1,1,1\na,1,1,1", run_id=1),
        price_list(4, "", run_id=2),
    ]
    for _ in range(2):
        load_skipping_failures(lambda: Warehouse(spark, warehouse.location), feeds)
    assert_rows(
        get_processed_files(warehouse),
        [
            (1, "loaded", 1, 2),
            (2, "failed", 1, 0),
            (3, "loaded", 2, 2),
            (4, "empty", 1, 0),
        ],
    )
    assert warehouse.read("raw_prices").count() == 4
    errors = [
        entry.error
        for entry in RawLoader(warehouse).settled("prices").collect()
        if entry.error
    ]
    assert len(errors) == 1 and "malformed" in errors[0]


def test_seeded_warehouse_skips_already_loaded_files(spark, warehouse, price_list):
    feeds = [price_list(1, "a,1,1,1")]
    append_prices(warehouse, feeds)
    assert append_prices(Warehouse(spark, seed=warehouse.location), feeds) == []


def test_rejects_duplicate_file_ids(warehouse, price_list):
    with pytest.raises(ValueError, match="file_id"):
        append_prices(warehouse, [price_list(1, ""), price_list(1, "")])


@pytest.mark.parametrize("files_per_commit", [1, 32])
def test_price_feeds_are_staged_merged_and_audited_in_order(
    warehouse, price_list, files_per_commit
):
    feeds = [
        price_list(1, "a,x,1,1\na,y,5,1\na,y,4,1", T1),
        price_list(2, "a,x,oops,1", T1),
        price_list(3, "a,x,2,1\na,z,3,1", T2),
        price_list(4, "a,x,1,1\na,z,3,1", T3),
        price_list(5, "", T3),
    ]
    options = {"stop_runs": False, "check": False, "files_per_commit": files_per_commit}
    results = merge_price_feeds(warehouse, feeds, **options)

    assert [result.audit_id for result in results] == [1, 2, 3, 4, None]
    x_versions = [("x", 1.0, T1, T2), ("x", 2.0, T2, T3), ("x", 1.0, T3, None)]
    assert_rows(
        versions(warehouse), [*x_versions, ("y", 5.0, T1, None), ("z", 3.0, T2, None)]
    )
    assert_rows(
        warehouse.read("stg_prices"),
        [("a", "x", 1.0, 1, "North", T3, T3), ("a", "z", 3.0, 1, "North", T3, T3)],
    )
    audit_df = warehouse.read("etl_audit_log")
    assert_rows(
        audit_df.select(*AUDIT_COUNT_COLUMNS),
        [
            (1, "SUCCESS", 3, 2, 0),
            (2, "ERROR", 0, 0, 0),
            (3, "SUCCESS", 2, 1, 1),
            (4, "SUCCESS", 2, 0, 1),
        ],
    )
    for row in audit_df.collect():
        assert (row.table_name, row.operation) == ("prices", "MERGE")
        assert row.start_time < row.end_time < row.start_time + timedelta(hours=1)
        assert bool(row.error_message) == (row.status == "ERROR")


def test_run_aborts_and_raises_on_first_failure(warehouse, price_list, tmp_path):
    feeds = [
        price_list(1, "a,x,1,1", T1),
        (str(tmp_path / "absent.csv"), "South"),
        price_list(3, "a,y,1,1"),
    ]
    with pytest.raises(FeedError, match="absent.csv"):
        merge_price_feeds(warehouse, feeds)
    assert_rows(versions(warehouse), [("x", 1.0, T1, None)])
    assert_rows(
        warehouse.read("etl_audit_log").select("status"), [("SUCCESS",), ("ERROR",)]
    )


def test_merge_rewrites_only_affected_distributor(warehouse, price_list):
    merge_price_feeds(
        warehouse, [price_list(1, "a,x,1,1", T1), price_list(2, "a,x,1,1", T1, "South")]
    )
    merge_price_feeds(warehouse, [price_list(3, "a,x,2,1", T2, "South")])
    history = warehouse.table("price_history")
    rewritten_df = history.scan(
        {
            name: added
            for name, added in history.marker().added.items()
            if name != LEDGER
        }
    )
    assert_rows(rewritten_df.select("distributor"), [("South",)] * 2)
    assert_rows(
        history.current().select("distributor", "price"),
        [("North", 1.0), ("South", 2.0)],
    )


@pytest.mark.parametrize("files_per_commit", [1, 32])
def test_total_audit_duration_does_not_exceed_elapsed_time(
    warehouse, price_list, files_per_commit
):
    start_time = utc_now()
    merge_price_feeds(
        warehouse,
        [price_list(n, f"a,x,{n},1") for n in range(3)],
        files_per_commit=files_per_commit,
    )
    elapsed = utc_now() - start_time
    rows = sorted(warehouse.read("etl_audit_log").collect())
    assert sum((row.end_time - row.start_time for row in rows), timedelta()) <= elapsed
    assert files_per_commit > 1 or all(
        prev.end_time <= curr.start_time for prev, curr in pairwise(rows)
    )


def test_backdated_feed_is_rejected_without_failing_others(
    warehouse, price_list, caplog
):
    feeds = [price_list(1, "a,x,1,1", T2), price_list(2, "a,x,2,1", T1)]
    results = merge_price_feeds(warehouse, feeds, check=False)
    assert [result.status for result in results] == ["SUCCESS", "ERROR"]
    assert "each is tried alone" in caplog.text
    assert_rows(versions(warehouse), [("x", 1.0, T2, None)])


def test_reordered_json_keys_do_not_create_new_version(warehouse, write_file):
    feeds = [
        write_file(f"{index}.json", product_feed(make_product_record(details=details)))
        for index, details in enumerate(
            [{"a": 1, "b": 2}, {"b": 2.0, "a": 1}, {"a": 0}]
        )
    ]
    merge_product_feeds(warehouse, feeds)
    assert_rows(
        warehouse.read("product_history").select("details", "is_current"),
        [('{"a":1,"b":2}', False), ('{"a":0}', True)],
    )
    assert_rows(
        warehouse.read("etl_audit_log")
        .filter("table_name = 'products_v2'")
        .select(*AUDIT_COUNT_COLUMNS),
        [(1, "SUCCESS", 1, 1, 0), (2, "SUCCESS", 1, 0, 0), (3, "SUCCESS", 1, 0, 1)],
    )


def test_number_formats_are_normalized_and_long_numeric_skus_stay_distinct(
    warehouse, write_file
):
    template = product_feed(
        *(make_product_record(10**39 + n, details={"watts": "?"}) for n in (1, 2))
    )
    numeric_literals = ["1500", "1.5E3", "1500.00", "15000e-1"]
    merge_product_feeds(
        warehouse,
        [
            write_file(f"{text}.json", template.replace('"?"', text))
            for text in numeric_literals
        ],
    )
    expected = [(str(10**39 + n), '{"watts":1500}') for n in (1, 2)]
    assert_rows(warehouse.read("product_history").select("sku", "details"), expected)


def test_merge_failure_is_audited_and_reraised(warehouse, write_file, monkeypatch):
    monkeypatch.setattr(HistoryTable, "write", fail)
    with pytest.raises(OSError, match="disk is full"):
        merge_product_feeds(
            warehouse, write_file("catalog.json", samples.PRODUCT_FEED), check=False
        )
    assert warehouse.read("product_history").isEmpty()
    assert_rows(
        warehouse.read("etl_audit_log").select(*AUDIT_COUNT_COLUMNS, "error_message"),
        [(1, "ERROR", 0, 0, 0, "the disk is full")],
    )


def test_failed_audit_write_preserves_load_and_is_backfilled(
    warehouse, price_list, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(warehouse.table("etl_audit_log"), "write_few", fail)
        (result,) = merge_price_feeds(warehouse, [price_list(1, "a,x,1,1", T1)])
    assert (result.status, result.audit_id) == ("SUCCESS", None)
    assert_rows(versions(warehouse), [("x", 1.0, T1, None)])
    assert warehouse.read("etl_audit_log").isEmpty()

    merge_price_feeds(warehouse, [])
    assert_rows(
        warehouse.read("etl_audit_log").select(*AUDIT_COUNT_COLUMNS),
        [(1, "SUCCESS", 1, 1, 0)],
    )


def test_loads_are_atomic_across_crashes(spark, warehouse, price_list):
    feeds = [
        price_list(n, f"a,x,{n},1", load_ts)
        for n, load_ts in enumerate((T1, T2, T3), start=1)
    ]
    merge_price_feeds(warehouse, feeds[:1])
    counts_at_startup = []

    def open_warehouse():
        reopened = Warehouse(spark, warehouse.location)
        counts_at_startup.append(
            (versions(reopened).count(), reopened.read("etl_audit_log").count())
        )
        return reopened

    assert simulate_price_load_crashes(open_warehouse, feeds) == 2
    assert counts_at_startup == [(1, 1), (1, 1), (2, 1), (3, 3)]
    assert_rows(
        versions(warehouse),
        [("x", 1.0, T1, T2), ("x", 2.0, T2, T3), ("x", 3.0, T3, None)],
    )
    assert_rows(
        warehouse.read("etl_audit_log").select("start_time"), [(T1,), (T2,), (T3,)]
    )
