"""Tests for table storage, the warehouse and scratch directories."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from shelfmark import Warehouse, read_table
from shelfmark.schemas import BOOLEAN, LONG, TABLE_SCHEMAS, TEXT, columns
from shelfmark.session import (
    materialize,
    materialize_with_cleanup,
    create_scratch_folder,
)
from shelfmark.sources.files import Files
from shelfmark.sources.tables import HistoryTable, Table
from tests.samples import T1
from tests.support import assert_rows, create_df, get_physical_plan, write_tables

SCHEMA = columns(sender=TEXT, amount=LONG)
VERSIONED_SCHEMA = columns(SCHEMA, is_current=BOOLEAN)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table [1]"), SCHEMA).create()


def reopen_table(table):
    return Table(table.spark, table.location, table.schema)


def test_append_resolves_columns_by_name_and_accumulates_rows(spark, table):
    assert table.read().schema == SCHEMA
    table.append(
        create_df(spark, "amount INT, extra INT, sender STRING", [(1, 0, "a")])
    )
    table.append(create_df(spark, SCHEMA, [("a", 1)]), batch=7)
    assert_rows(reopen_table(table).create().read(), [("a", 1), ("a", 1)])
    assert reopen_table(table).marker().batch == 7
    with pytest.raises(AnalysisException):
        table.append(create_df(spark, "sender STRING", [("a",)]))


def test_uncommitted_write_is_not_visible(spark, table):
    table.append(create_df(spark, SCHEMA, [("a", 1)]))
    table.write(create_df(spark, SCHEMA, [("b", 2)]))
    assert_rows(reopen_table(table).read(), [("a", 1)])


def test_self_referencing_overwrite_replaces_rows_and_preserves_ledger(spark, table):
    ledger_schema = columns(file=LONG)
    table.publish(
        table.write(create_df(spark, SCHEMA, [("a", 1), ("b", 2)]))
        | table.write_few([{"file": 7}], ledger_schema)
    )
    table.replace(table.read().filter("amount > 1"))
    assert_rows(table.read(), [("b", 2)])
    assert_rows(reopen_table(table).ledger(ledger_schema), [(7,)])


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), SCHEMA, col("sender"))
    table.append(create_df(spark, SCHEMA, [("a", 1), ("b", 1), ("c", 1)]))
    table.publish(
        table.write(create_df(spark, SCHEMA, [("a", 2), ("b", 2)])), replaced=["a", "c"]
    )
    assert_rows(table.read(), [("a", 2), ("b", 1), ("b", 2)])
    assert len(table.read(["a"]).inputFiles()) == 1


def test_current_rows_come_only_from_latest_merge_per_scope(spark, tmp_path):
    history = HistoryTable(spark, str(tmp_path / "history"), VERSIONED_SCHEMA, "sender")
    history.append(
        create_df(
            spark, VERSIONED_SCHEMA, [("a", 1, True), (None, 1, True), ("", 1, True)]
        )
    )
    for rows in (
        [("a", 1, False), ("a", 2, True)],
        [("é/b", 1, True)],
        [(None, 1, False)],
    ):
        history.publish(
            *history.write_merge(create_df(spark, VERSIONED_SCHEMA, rows), [rows[0][0]])
        )
    assert_rows(history.current(), [("", 1, True), ("a", 2, True), ("é/b", 1, True)])
    assert_rows(history.closed(), [("a", 1, False), (None, 1, False)])
    assert len(history.current(["é/b"]).inputFiles()) == 1


def test_current_rows_use_single_scan_after_many_scoped_merges(spark, tmp_path):
    history = HistoryTable(spark, str(tmp_path / "history"), VERSIONED_SCHEMA, "sender")
    for sender in map(str, range(200)):
        history.publish(
            *history.write_merge(
                create_df(spark, VERSIONED_SCHEMA, [(sender, 1, True)]), [sender]
            )
        )
    assert get_physical_plan(history.current()).count("FileScan") == 1
    assert history.current().count() == 200


def test_opening_table_reads_single_commit_marker(table, monkeypatch):
    read_paths, original_read = [], Files.read
    monkeypatch.setattr(
        Files,
        "read",
        lambda files, path: read_paths.append(path) or original_read(files, path),
    )
    for batch_id in range(20):
        table.publish({}, batch=batch_id)
        assert reopen_table(table).marker().batch == batch_id
    assert len(read_paths) == 20


def test_concurrent_writer_cannot_overwrite_commit_marker(table, monkeypatch):
    concurrent_writer = reopen_table(table)
    stale_marker = concurrent_writer.marker()
    table.publish({})
    monkeypatch.setattr(concurrent_writer, "marker", lambda: stale_marker)
    with pytest.raises(FileExistsError):
        concurrent_writer.publish({})


def test_new_warehouse_has_empty_tables_with_expected_schemas(warehouse):
    for name, schema in TABLE_SCHEMAS.items():
        assert warehouse.read(name).schema == schema
        assert warehouse.read(name).isEmpty()


def test_sql_views_reflect_latest_load(spark, warehouse):
    rows = [("Acme", sku, 1.0, 1, "North", T1) for sku in ("A-1", "A-1", None)]
    warehouse.register_views()
    Warehouse(spark, warehouse.location).table("raw_prices").append(
        create_df(spark, "raw_prices", rows)
    )
    Warehouse(spark).table("raw_prices").append(create_df(spark, "raw_prices", []))
    assert (
        spark.sql("SELECT count(DISTINCT sku, distributor) FROM raw_prices").first()[0]
        == 1
    )


def test_seed_data_is_not_copied_or_modified(spark, tmp_path):
    row = ("Acme", "A-1", 1.0, 1, "North", T1)
    data_dir = write_tables(tmp_path / "data", {"raw_prices": [row]})
    first_warehouse = Warehouse(spark, str(tmp_path / "first"), seed=data_dir)
    assert_rows(first_warehouse.read("raw_prices"), [row])
    assert list((tmp_path / "first").rglob("*.parquet")) == []

    first_warehouse.table("raw_prices").append(create_df(spark, "raw_prices", [row]))
    second_warehouse = Warehouse(
        spark, str(tmp_path / "second"), seed=first_warehouse.location
    )
    second_warehouse.table("raw_prices").append(create_df(spark, "raw_prices", [row]))
    locations = (data_dir, first_warehouse.location, second_warehouse.location)
    assert [
        read_table(spark, location, "raw_prices").count() for location in locations
    ] == [1, 2, 3]
    assert (
        Warehouse(spark, first_warehouse.location, seed=data_dir)
        .read("raw_prices")
        .count()
        == 2
    )


def test_partitioned_seed_preserves_partition_columns(spark, tmp_path):
    rows = [
        ("Acme", "A-1", 1.0, 1, distributor, T1) for distributor in ("North", "007")
    ]
    prices_df = create_df(spark, "raw_prices", rows)
    prices_df.write.partitionBy("distributor").parquet(f"{tmp_path}/raw_prices.parquet")
    assert_rows(read_table(spark, str(tmp_path), "raw_prices"), rows)
    table = Warehouse(spark, seed=str(tmp_path)).table("raw_prices")
    table.append(prices_df)
    assert_rows(table.read(), rows * 2)


def test_copied_warehouse_reads_files_from_new_location(spark, warehouse, tmp_path):
    warehouse.table("raw_prices").append(
        create_df(spark, "raw_prices", [("a", "b", 1.0, 1, "c", T1)])
    )
    copy_dir = shutil.copytree(warehouse.location, tmp_path / "elsewhere")
    assert all(
        "/elsewhere/" in path
        for path in read_table(spark, str(copy_dir), "raw_prices").inputFiles()
    )
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(copy_dir), "feed_files")


def test_scratch_dirs_are_created_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Path(create_scratch_folder(spark, "test")).parent == Path(checkpoint_dir)
    assert all(
        checkpoint_dir in path
        for path in materialize(spark.range(3), "test").inputFiles()
    )


def test_cleanup_deletes_only_scratch_dirs_created_during_computation(spark, tmp_path):
    existing_df = materialize(spark.range(3), "earlier")
    created_dirs = []

    def compute():
        created_dirs.append(Path(create_scratch_folder(spark, "step")))
        return materialize(existing_df, "step")

    assert_rows(materialize_with_cleanup(compute, "result"), existing_df)
    Files(spark).free_temporary(str(tmp_path))
    assert tmp_path.exists() and not created_dirs[0].exists()


def test_scratch_dir_on_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "test"
        )
