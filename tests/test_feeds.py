"""Tests for the feed readers. The corrupt files are synthetic."""

import csv
import gzip
import io
import json
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from shelfmark import (
    Feed,
    FeedError,
    Warehouse,
    check_feeds,
    read_price_feed,
    read_product_feed,
    settings,
)
from shelfmark.plans.loads.dry_run import feed_dry_run
from shelfmark.plans.loads.quarantine import price_feed_quarantine
from shelfmark.plans.loads.raw import RAW_TABLES, RawLoader, load_prices, load_products
from shelfmark.sources import chunks, inbox
from tests import samples
from tests.samples import HEADER, T1, product_feed, make_product_record
from tests.support import assert_rows, write_tables


def with_load_metadata(rows, distributor="North"):
    return [(*row, distributor, T1) for row in rows]


def get_feed_statuses(spark, write_file, kind, contents):
    feeds = [
        Feed(kind, write_file(f"feed-{n}", text), "North")
        for n, text in enumerate(contents)
    ]
    return dict(zip(contents, (result.status for result in check_feeds(spark, feeds))))


@pytest.fixture
def split_files(configure):
    """Force the large-file read path, with input splits of only a few records each."""
    configure(
        {settings.WHOLE_FILE_BYTES.key: 1, "spark.sql.files.maxPartitionBytes": 700}
    )


def test_product_array_is_validated_and_mapped_to_schema(spark, write_file):
    path = write_file(
        "catalog [1] 100%.json", "\N{BYTE ORDER MARK}" + samples.PRODUCT_FEED
    )
    assert_rows(read_product_feed(spark, path), samples.PRODUCT_ROWS)


def test_reads_json_lines_from_compressed_part_files(spark, write_file, tmp_path):
    lines = [json.dumps(element) for element in json.loads(samples.PRODUCT_FEED)]
    write_file("feed/a.json.gz", gzip.compress("\r\n".join(lines[:2]).encode()))
    write_file("feed/b.json", "\n\n".join(lines[2:]) + "\n\n")
    write_file("feed/_SUCCESS", "")
    assert_rows(read_product_feed(spark, str(tmp_path / "feed")), samples.PRODUCT_ROWS)


def test_duplicate_json_key_keeps_last_value_regardless_of_session_config(
    spark, write_file, configure
):
    configure({"spark.sql.variant.allowDuplicateKeys": False})
    record = '{"Title": "First", ' + json.dumps(make_product_record(title="Last"))[1:]
    for name, text in {"lines.json": record, "array.json": f"[{record}]"}.items():
        assert_rows(
            read_product_feed(spark, write_file(name, text)).select("title"),
            [("Last",)],
        )


def test_product_feed_validation_statuses(spark, write_file):
    valid_feed = product_feed(make_product_record())
    expected = {
        valid_feed: "SUCCESS",
        "[]": "EMPTY",
        '[{"SKU": 1}, 2]': "EMPTY",
        "": "ERROR",
        " \n": "ERROR",
        valid_feed[:-1]: "ERROR",
        valid_feed + " x": "ERROR",
        product_feed(make_product_record(), make_product_record(updated=None)): "ERROR",
        product_feed(make_product_record(updated="last week")): "ERROR",
        valid_feed.replace("Saw", "Säge").encode("latin-1"): "ERROR",
    }
    assert get_feed_statuses(spark, write_file, "products", list(expected)) == expected


def test_price_columns_are_resolved_by_name(spark, write_file):
    north_df = read_price_feed(
        spark, write_file("north.csv", samples.NORTH_LIST), "North", T1
    )
    south_df = read_price_feed(
        spark, write_file("süd.csv", samples.SOUTH_LIST), "South", T1
    )
    assert_rows(north_df, with_load_metadata(samples.NORTH_ROWS))
    assert_rows(south_df, with_load_metadata(samples.SOUTH_ROWS, "South"))


def test_handles_line_endings_and_null_markers(spark, write_file):
    text = (
        '\N{BYTE ORDER MARK}\r\n"a\nnote",Price,SKU,price,distributor,quantity,manufacturer\r\n\r\n'
        ',NA,NA,x,ignored,null," two\r\nlines"\r\n'
        ', 1e1 ,"",x,ignored,N/A,NaN'
    )
    prices_df = read_price_feed(
        spark, write_file("list.csv.gz", gzip.compress(text.encode())), "North", T1
    )
    assert_rows(
        prices_df,
        with_load_metadata(
            [(" two\r\nlines", "NA", None, None), ("NaN", None, 10.0, None)]
        ),
    )


def test_each_csv_part_file_may_repeat_header(spark, write_file, tmp_path):
    write_file("list/0.csv", "")
    write_file("list/1.csv", HEADER)
    write_file("list/2.csv", samples.NORTH_LIST)
    write_file("list/3.csv", samples.NORTH_LIST)
    prices_df = read_price_feed(spark, str(tmp_path / "list"), "North", T1)
    assert_rows(prices_df, with_load_metadata(samples.NORTH_ROWS * 2))


def test_price_feed_validation_statuses(spark, write_file):
    expected = {
        HEADER + "a,b,-1,-1": "SUCCESS",
        HEADER + "\n": "EMPTY",
        "": "ERROR",
        "manufacturer,sku,cost,quantity\n": "ERROR",
        HEADER + "a,b,1": "ERROR",
        HEADER + "a,b,1,1,": "ERROR",
        HEADER + 'a,b,1,"1': "ERROR",
        HEADER + "a,b,1.2.3,1": "ERROR",
        HEADER + "a,b,1,1e19": "ERROR",
        HEADER + HEADER: "ERROR",
        (HEADER + "Säge,b,1,1").encode("latin-1"): "ERROR",
    }
    assert get_feed_statuses(spark, write_file, "prices", list(expected)) == expected


def test_readers_raise_on_missing_or_invalid_feed(spark, write_file, tmp_path):
    with pytest.raises(FeedError, match="missing"):
        read_product_feed(spark, str(tmp_path / "absent.json"))
    with pytest.raises(PySparkException, match="bad_price"):
        read_price_feed(
            spark, write_file("bad.csv", HEADER + "a,b,x,1"), "North"
        ).count()


def test_same_file_can_appear_in_multiple_feeds(spark, write_file, tmp_path):
    path = write_file("list/north.csv", samples.NORTH_LIST)
    feeds = [
        Feed("prices", feed_path, "North")
        for feed_path in (path, path, str(tmp_path / "list"))
    ]
    assert [result.records_processed for result in check_feeds(spark, feeds)] == [
        3,
        3,
        3,
    ]


def test_reads_large_csv_with_single_line_records(spark, write_file, split_files):
    path = write_file(
        "large.csv", HEADER + samples.NORTH_LIST.removeprefix(HEADER) * 50
    )
    assert_rows(
        read_price_feed(spark, path, "North", T1),
        with_load_metadata(samples.NORTH_ROWS * 50),
    )


def test_reads_multiline_records_when_splits_change_between_scans(
    spark, write_file, split_files, configure
):
    rng = random.Random(1)
    names = [
        "plain",
        'say "hi"',
        "two\nlines",
        "a\r\n\r\nb",
        '"\n"',
        "long\n" + "x,1,1,1\n" * 200,
    ]
    rows = [(rng.choice(names[:5]), str(n), float(n), n) for n in range(120)]
    rows += [(names[5], "tall", 1.0, 1)] + [
        ("plain", str(n), 2.0, n) for n in range(150)
    ]
    csv.writer(buffer := io.StringIO()).writerows(rows)
    path = write_file("large.csv", "\n" + HEADER + buffer.getvalue())
    prices_df = read_price_feed(spark, path, "North", T1)
    configure({"spark.sql.files.maxPartitionBytes": 900})
    assert_rows(prices_df, with_load_metadata(rows))


def test_unclosed_quote_does_not_buffer_entire_large_csv(
    spark, write_file, split_files
):
    path = write_file("open.csv", HEADER + '"' + "a,b,1,1\n" * 500)
    assert [
        chunk.text for chunk in chunks.read_csv_chunks(spark, [path]).collect()
    ] == ['"']


def product_samples():
    one_record = product_feed(make_product_record())
    two_records = product_feed(make_product_record(), make_product_record("}"))
    valid_feeds = [
        one_record,
        two_records,
        one_record + " \n",
        "\ufeff" + two_records,
        " " * 70_000 + one_record,
        samples.PRODUCT_FEED,
    ]
    invalid_feeds = [
        one_record + suffix
        for suffix in ("}", "}\n", "}}", ",", "]", "{", '"', one_record)
    ]
    invalid_feeds += [
        "\ufeff" + one_record + "}",
        one_record[:-1],
        one_record[:-2],
        two_records.replace("}, {", "}{"),
        "[}",
        "[",
    ]
    invalid_feeds.append(one_record.replace("Saw", "Säge").encode("latin-1"))
    return {
        "SUCCESS": valid_feeds,
        "EMPTY": ["[]", f"[{two_records}]", "[{}]"],
        "ERROR": invalid_feeds,
    }


def price_samples():
    multiline_feed = HEADER + 'a,"' + "x\n" * 100_100 + '",1,1'
    long_header_feed = "x" * 70_000 + "," + HEADER + ",a,b,1,1"
    valid_feeds = [
        samples.NORTH_LIST,
        multiline_feed,
        long_header_feed,
        "\n" * 70_000 + samples.NORTH_LIST,
        '"a\nb",' + HEADER + ",a,b,1,1",
    ]
    valid_feeds += [
        "\ufeff" + samples.NORTH_LIST.replace("\n", newline)
        for newline in ("\r", "\r\n")
    ]
    invalid_feeds = [
        HEADER + lines
        for lines in ('a,"b,1,1\nc,d,1,1', 'a,5",1,1\na,6",1,1', "a,b,1", HEADER)
    ]
    invalid_feeds += ['"' + HEADER * 3000, (HEADER + "Säge,b,1,1").encode("latin-1")]
    return {
        "SUCCESS": valid_feeds,
        "EMPTY": [HEADER, HEADER.strip()],
        "ERROR": invalid_feeds,
    }


@pytest.mark.parametrize(
    "kind, by_status", [("products", product_samples()), ("prices", price_samples())]
)
def test_whole_file_and_split_reads_match(
    spark, write_file, configure, kind, by_status
):
    expected, contents = zip(
        *((status, text) for status, texts in by_status.items() for text in texts)
    )
    feeds = [
        Feed(kind, write_file(f"feed-{n}", text), "North", T1)
        for n, text in enumerate(contents)
    ]
    loaded_dfs = []
    for threshold in (1 << 30, 0):
        configure(
            {
                settings.WHOLE_FILE_BYTES.key: threshold,
                "spark.sql.files.maxPartitionBytes": 30_000,
            }
        )
        loader = RawLoader(Warehouse(spark))
        assert tuple(result.status for result in loader.load(feeds)) == expected
        loaded_dfs.append(loader.tables[kind].read())
    assert_rows(*loaded_dfs)


CAPTURED_LINES = st.sampled_from(
    [
        "a,b,1,1",
        'a,"b\n",1,1',
        "",
        'a,"b,1,1',
        'c",2,2',
        "a,b,1,1\nc,d,2,2",
        "\n",
        "a,b,1,1\r",
        "\ufeffa,b,1,1",
    ]
)


@given(
    st.lists(
        st.lists(CAPTURED_LINES | st.text('a,1"\n\ufeff', max_size=8), max_size=3),
        min_size=25,
    )
)
def test_landed_price_list_fails_iff_any_line_is_quarantined(
    spark, tmp_path_factory, price_lists
):
    price_lists = [['a,"b,1,1', 'c",2,2'], ["a,b,1,1\nc,d,2,2"], *price_lists]
    lines = [
        (file_id, text) for file_id, texts in enumerate(price_lists) for text in texts
    ]
    tables = {
        "feed_files": [
            (n, n, "prices", "list", "North", HEADER.strip(), True, T1)
            for n in range(len(price_lists))
        ],
        "price_lines": [(line_id, *line) for line_id, line in enumerate(lines)],
    }
    data_dir = write_tables(tmp_path_factory.mktemp("inbox"), tables)
    failed_df = (
        feed_dry_run(spark, data_dir).filter("status = 'ERROR'").select("file_id")
    )
    assert_rows(
        failed_df, price_feed_quarantine(spark, data_dir).select("file_id").distinct()
    )


@pytest.mark.parametrize("records_per_part", [1, 100])
def test_landing_preserves_byte_order_mark_in_record(
    spark, tmp_path, monkeypatch, records_per_part
):
    monkeypatch.setattr(inbox, "RECORDS_PER_PART", records_per_part)
    tables = {
        "feed_files": [
            (n, n, kind, "f", "North", HEADER.strip(), True, T1)
            for n, kind in enumerate(RAW_TABLES)
        ],
        "product_records": [(0, 0, "\ufeff" + json.dumps(make_product_record()))],
        "price_lines": [(n, 1, "\ufeffa,b,1,1") for n in range(3)],
    }
    data_dir = write_tables(tmp_path, tables)
    assert_rows(
        load_prices(spark, data_dir), with_load_metadata([("\ufeffa", "b", 1.0, 1)] * 3)
    )
    assert load_products(spark, data_dir).isEmpty()


def test_reads_large_json_array_across_multiple_tasks(
    spark, write_file, split_files, monkeypatch
):
    monkeypatch.setattr(chunks, "ELEMENTS_PER_CHUNK", 3)
    titles = ["}", '"}]', "\\", '\\"},{', "{[" * 500, "é}" * 300]
    records = [
        make_product_record(str(n), titles[n % 6], details={"a": [{}, "]"]})
        for n in range(24)
    ]
    text = json.dumps([1, *records[:9], "}", [{"a": {}}], *records[9:], None])
    expected_df = read_product_feed(
        spark, write_file("lines.json", "\n".join(map(json.dumps, records)))
    )
    assert expected_df.count() == len(records)
    assert_rows(
        read_product_feed(spark, write_file("large.json", text + "\n")), expected_df
    )


def test_unclosed_bracket_does_not_buffer_entire_large_json_array(
    spark, write_file, split_files
):
    path = write_file("open.json", "[" + product_feed(*[make_product_record()] * 20))
    assert [
        chunk.text for chunk in chunks.read_json_array_chunks(spark, [path]).collect()
    ] == ["["]


def test_large_json_array_must_be_well_formed(
    spark, write_file, split_files, monkeypatch
):
    monkeypatch.setattr(chunks, "ELEMENTS_PER_CHUNK", 1)
    valid = product_feed(make_product_record(), make_product_record())
    malformed = [
        valid[:-1],
        valid[:-2],
        valid[:-9],
        valid + "x",
        valid + valid,
        valid.replace("}, {", "} {"),
    ]
    malformed += [valid.replace("}, {", "}.5, {"), valid.replace("}, {", "},, {")]
    expected = {valid: "SUCCESS", "[ ]": "EMPTY"} | dict.fromkeys(malformed, "ERROR")
    assert get_feed_statuses(spark, write_file, "products", list(expected)) == expected
