"""Tests for refreshing all tables from product and price feeds, using synthetic feeds and failures."""

import json
import random
import re
from datetime import timedelta
from itertools import chain, pairwise
from pathlib import Path

import pytest

from shelfmark import Feed, Warehouse, read_report, refresh_warehouse
from shelfmark.functions.times import utc_now
from shelfmark.plans.loads import refresh
from shelfmark.plans.loads.audit import AuditLog
from shelfmark.sources.inbox import land_feeds
from shelfmark.sources.tables import HistoryTable
from tests.samples import HEADER, NORTH_LIST, T1, make_product_record
from tests.support import assert_matches_statement, get_test_data_dir, write_tables


def inbox(data_dir, *files):
    """Write inbox tables from (feed kind, records) pairs. Pass None as the records to simulate a missing file."""
    tables = {"feed_files": [], "product_records": [], "price_lines": []}
    for file_id, (kind, records) in enumerate(files, start=1):
        file_metadata = (
            file_id,
            1,
            kind,
            "feed",
            "North",
            HEADER.strip(),
            records is not None,
        )
        tables["feed_files"].append((*file_metadata, T1 + timedelta(days=file_id)))
        feed_rows = tables["product_records" if kind == "products" else "price_lines"]
        feed_rows += [
            (100 * file_id + index, file_id, text)
            for index, text in enumerate(records or [])
        ]
    tables["stg_prices"] = [("Acme", "left over", 1.0, 1, "North", T1, T1)]
    return write_tables(data_dir, tables)


def record(*values):
    return json.dumps(make_product_record(*values), indent=1)


def stop(*arguments):
    raise KeyboardInterrupt


def test_refresh_reports_row_counts_audit_ids_and_timestamps_per_file(spark, tmp_path):
    duplicate_key_record = record(
        "B", "Axe", "2024-01-01", {"a": {"x": 1, "y": 2}}
    ).replace('"y"', '"x"')
    data_dir = inbox(
        tmp_path / "inbox",
        ("prices", None),
        (
            "products",
            [
                record("A", "Old"),
                record("A", "Saw", "2024-01-02"),
                duplicate_key_record,
                "7",
            ],
        ),
        ("prices", ["Acme,A,1,1", "Acme,A,1,1", "Acme,B,2,2"]),
        ("products", [record("C"), "[1", "2]"]),
        ("products", []),
        ("prices", ["Acme,A,3,1"]),
    )
    start_time = utc_now()
    location = str(tmp_path / "warehouse")
    steps = sorted(refresh.warehouse_refresh(spark, data_dir, location).collect())
    assert [step[:7] for step in steps] == [
        (1, "ERROR", 0, 0, 0, 0, 1),
        (2, "SUCCESS", 3, 3, 3, 2, 2),
        (3, "SUCCESS", 3, 3, 2, 2, 3),
        (4, "ERROR", 3, 3, 3, 2, 4),
        (5, "EMPTY", 3, 3, 3, 2, None),
        (6, "SUCCESS", 4, 1, 3, 2, 5),
    ]
    assert steps.pop(4)[7:] == (None, None)
    timestamps = [start_time, *chain(*(step[7:] for step in steps)), utc_now()]
    assert all(earlier < later for earlier, later in pairwise(timestamps))
    assert spark.sql(
        "SELECT count(*), count_if(is_current) FROM price_history"
    ).first() == (3, 2)
    assert spark.sql("SELECT details FROM raw_products WHERE sku = 'B'").first() == (
        '{"a":{"x":2}}',
    )
    assert read_report(Warehouse(spark, location))["unique_distributors"] == 1


def test_sample_inbox_refresh_matches_reference_sql(spark):
    data_dir = get_test_data_dir("sf0.01")
    steps_df = refresh.warehouse_refresh(spark, data_dir)
    assert_matches_statement(
        steps_df.drop("start_time", "end_time"), "table_sizes_per_file", data_dir
    )


def test_product_feed_lands_as_single_json_array(spark, tmp_path, configure):
    configure({"spark.sql.files.maxRecordsPerFile": 2})
    records = [record(str(sku)) for sku in range(30)]
    (feed,) = land_feeds(
        spark, inbox(tmp_path, ("products", records)), "products", json_arrays=True
    )
    (part_file,) = Path(feed.path.removeprefix("file:")).glob("part-*")
    assert json.loads(part_file.read_text()) == list(map(json.loads, records))


def test_json_array_parts_are_range_partitioned_and_concatenated_in_order(
    spark, tmp_path, configure, written_plans
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ids_by_file = {1: range(300), 2: range(300, 301), 3: range(0), 4: range(301, 400)}
    records = [
        (n, file_id, record(f"Säge {n}"))
        for file_id in ids_by_file
        for n in ids_by_file[file_id]
    ]
    random.Random(1).shuffle(records)
    feed_files = [
        (file_id, 1, "products", "feed", None, None, True, T1)
        for file_id in ids_by_file
    ]
    data_dir = write_tables(
        tmp_path, {"feed_files": feed_files, "product_records": records}
    )
    feeds = land_feeds(spark, data_dir, "products", json_arrays=True)
    for feed, ids in zip(feeds, ids_by_file.values(), strict=True):
        (part_file,) = Path(feed.path.removeprefix("file:")).glob("[!._]*")
        assert (
            part_file.read_text("utf-8")
            == "[" + ",\n".join(record(f"Säge {n}") for n in ids) + "]\n"
        )
    (plan,) = written_plans
    assert (
        re.search(r"rangepartitioning\(file_id[^)]*record_id", plan)
        and "Window" not in plan
    )


def test_load_is_idempotent_after_interrupt_or_audit_write_failure(
    spark, warehouse, write_file, monkeypatch
):
    feeds = [Feed("prices", write_file("north.csv", NORTH_LIST), "North", file_id=1)]

    def get_row_counts():
        return [
            spark.table(name).count()
            for name in ("raw_prices", "price_history", "etl_audit_log")
        ]

    warehouse.register_views()
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(HistoryTable, "publish", stop)
        refresh_warehouse(warehouse, feeds)
    assert get_row_counts() == [3, 0, 0]
    with monkeypatch.context() as patch:
        patch.setattr(AuditLog, "_append", lambda *arguments: 1 / 0)
        assert [result.audit_id for result in refresh_warehouse(warehouse, feeds)] == [
            None
        ]
    assert get_row_counts() == [3, 3, 0]
    assert refresh_warehouse(warehouse, feeds) == []
    assert get_row_counts() == [3, 3, 1]


def test_monotonic_clock_advances_when_system_time_is_frozen(monkeypatch):
    monkeypatch.setattr(refresh, "utc_now", lambda: T1)
    clock = refresh._MonotonicClock()
    assert T1 == clock.read() < clock.read()
