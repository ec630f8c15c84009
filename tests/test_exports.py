"""Tests that exported files are readable by external programs and the feed loaders."""

import csv
import json
from pathlib import Path

from shelfmark import read_price_feed
from shelfmark.plans.exports import files
from shelfmark.sources.editions import VersionedFolder
from tests import samples
from tests.samples import T1
from tests.support import assert_rows, create_df


def test_price_lists_round_trip_and_replace_previous_export(spark, tmp_path):
    rows = [
        (' "a",\r\nb ', "007", 0.1 + 0.2, -1),
        ("NA", None, None, None),
        ("工房", "#", 1e-7, 0),
    ]
    export = VersionedFolder(spark, str(tmp_path))
    for distributor in ("Earlier", "Süd/Ost"):
        files.write_price_lists(
            create_df(spark, "raw_prices", [(*row, distributor, T1) for row in rows]),
            export,
        )

    (partition_dir,) = Path(export.folder()).glob("list=*")
    assert partition_dir.name.isascii()
    for part in partition_dir.glob("*.csv"):
        with part.open(encoding="utf-8", newline="") as csv_file:
            assert next(csv.reader(csv_file)) == [
                "manufacturer",
                "sku",
                "price",
                "quantity",
            ]
    assert_rows(
        read_price_feed(spark, str(partition_dir), "X", T1),
        [(*row, "X", T1) for row in rows],
    )
    assert_rows(files.read_price_lists(export), [(*row, "Süd/Ost") for row in rows])


def test_feed_records_have_all_six_keys_and_nested_details(spark, tmp_path):
    export = VersionedFolder(spark, str(tmp_path))
    rows = [
        (None, "1", None, "é", '{"a":[null]}', T1),
        ("m", "2", "c", "t", "not json", T1),
    ]
    files.write_product_feed(create_df(spark, "raw_products", rows), export)
    text = "".join(
        part.read_text(encoding="utf-8")
        for part in Path(export.folder()).glob("part-*")
    )
    assert json.loads(text) == {
        "Manufacturer": None,
        "SKU": "1",
        "Category": None,
        "Title": "é",
        "Details": {"a": [None]},
        "UpdatedOnUTC": "2024-02-01T00:00:00.000000Z",
    }


def test_each_array_file_is_one_json_document(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "BYTES_PER_ARRAY", 100)
    export = VersionedFolder(spark, str(tmp_path))
    files.write_product_arrays(
        create_df(spark, "raw_products", samples.PRODUCT_ROWS), export
    )
    arrays = [
        json.loads(part.read_text()) for part in Path(export.folder()).glob("part-*")
    ]
    assert len(arrays) > 1 and sum(map(len, arrays)) == len(samples.PRODUCT_ROWS)
    assert_rows(files.read_exported_products(export), samples.PRODUCT_ROWS)
