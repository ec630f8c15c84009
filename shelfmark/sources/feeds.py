"""Read product feeds (JSON) and price lists (CSV) into DataFrames.

A feed is a single file or a folder of part files, optionally compressed. Product files contain a JSON
array or JSON Lines. A price list either repeats its header in every part file or stores it once in a
file named `_header`. All feeds of the same kind are read in one scan, regardless of how many there are.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    assert_true,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    try_validate_utf8,
    when,
)

from shelfmark import settings
from shelfmark.functions.json_values import (
    to_canonical_json,
    parse_json,
    parse_json_array,
)
from shelfmark.functions.times import as_utc, utc_now
from shelfmark.functions.values import null_safe_isin
from shelfmark.operators.keyed import union_by_name
from shelfmark.operators.records import (
    DROPPED_PRODUCT_REASONS,
    PriceLayouts,
    parse_price_records,
    parse_product_records,
)
from shelfmark.schemas import (
    LONG,
    PRICE_LIST_SCHEMA,
    PRICES_SCHEMA,
    PRODUCTS_SCHEMA,
    TEXT,
    TIMESTAMP,
    columns,
)
from shelfmark.session import allow_duplicate_json_keys, create_local_df
from shelfmark.sources import chunks
from shelfmark.sources.files import Files

PRODUCT_FEED, PRICE_FEED = "products", "prices"
HEADER_FILE = "_header"

_CSV_RECORD = r'(?:[^"\r\n]++|"[^"]*+"?)++'
_MISSING_FILE_MESSAGE = "the file is missing or has no content"


class FeedError(Exception):
    """Raised when a feed cannot be loaded because its content is missing or invalid."""

    def __init__(self, path: str, problem: str):
        super().__init__(f"{path}: {problem}")
        self.path = path
        self.problem = problem


@dataclass(frozen=True)
class Feed:
    """A feed file to load.

    `load_ts` is the timestamp for the entire load and defaults to now. A feed with a `file_id` is
    loaded at most once, even if passed repeatedly. Feeds with the same `run_id` form a run, which
    a failure may abort. If `json_lines` is not set, it is inferred from the first non-whitespace character.
    """

    kind: str
    path: str
    distributor: str | None = None
    load_ts: datetime | None = None
    file_id: int | str | None = None
    run_id: int | str | None = None
    json_lines: bool | None = None

    def __post_init__(self):
        if self.kind not in (PRODUCT_FEED, PRICE_FEED):
            raise ValueError(
                f"A feed holds {PRODUCT_FEED!r} or {PRICE_FEED!r}, not {self.kind!r}."
            )


@dataclass(frozen=True)
class FeedRows:
    """Parsed feed rows, plus error messages for unreadable feeds keyed by batch number.

    `rows` has the table's columns plus `batch` and `load_ts`, or is None if no feed is readable. A row that
    invalidates its file also has a `reason` and, if the record could be isolated, the `faulty_record`.
    """

    rows: DataFrame | None
    unreadable: dict[int, str]


def read_product_feed(
    spark: SparkSession, path: str, json_lines: bool | None = None
) -> DataFrame:
    """Read a product feed, excluding dropped records. An invalid record fails the action that evaluates it."""
    feed = Feed(PRODUCT_FEED, path, json_lines=json_lines)
    return _read_or_fail(spark, feed).select(*PRODUCTS_SCHEMA.names)


def read_price_feed(
    spark: SparkSession, path: str, distributor: str, load_ts: datetime | None = None
) -> DataFrame:
    """Read a price list as typed rows with load metadata. An invalid line fails the action that evaluates it."""
    feed = Feed(PRICE_FEED, path, distributor, as_utc(load_ts or utc_now()))
    return _read_or_fail(spark, feed).select(*PRICES_SCHEMA.names)


def _read_or_fail(spark: SparkSession, feed: Feed) -> DataFrame:
    result = read_feeds(spark, {0: feed})
    if result.rows is None:
        raise FeedError(feed.path, result.unreadable[0])
    message = concat(lit(f"{feed.path}: "), "reason")
    return result.rows.filter(assert_true(isnull("reason"), message).isNull())


def read_feeds(spark: SparkSession, feeds: Mapping[int, Feed]) -> FeedRows:
    """Read feeds of a single kind, keyed by batch number."""
    (kind,) = {feed.kind for feed in feeds.values()}
    read_fn = _read_products if kind == PRODUCT_FEED else _read_prices
    return read_fn(spark, Files(spark), feeds)


def _read_products(
    spark: SparkSession, files: Files, feeds: Mapping[int, Feed]
) -> FeedRows:
    first_parts = {batch: files.first_part(feed.path) for batch, feed in feeds.items()}
    unreadable = {
        batch: _MISSING_FILE_MESSAGE
        for batch, part in first_parts.items()
        if part is None
    }
    jsonl_feeds, array_feeds = {}, {}
    for batch in feeds.keys() - unreadable.keys():
        json_lines = feeds[batch].json_lines
        if json_lines is None:
            json_lines = _read_first_nonblank_char(files, first_parts[batch]) != "["
        (jsonl_feeds if json_lines else array_feeds)[batch] = feeds[batch]

    allow_duplicate_json_keys(spark)
    element_dfs = []
    text = try_validate_utf8("text")
    if jsonl_feeds:
        lines_df = _read_with_batch_metadata(
            chunks.read_lines, spark, files, jsonl_feeds
        )
        element_dfs.append(
            lines_df.select("batch", "load_ts", parse_json(text).alias("element"))
        )
    if array_feeds:
        arrays_df = _read_with_batch_metadata(
            chunks.read_json_array_chunks, spark, files, array_feeds
        )
        elements = coalesce(parse_json_array(text), array(lit(None).cast("variant")))
        element_dfs.append(
            arrays_df.select("batch", "load_ts", explode(elements).alias("element"))
        )
    if not element_dfs:
        return FeedRows(None, unreadable)
    parsed_df = parse_product_records(union_by_name(*element_dfs), col("element"))
    filtered_df = parsed_df.filter(~null_safe_isin("reason", DROPPED_PRODUCT_REASONS))
    products_df = filtered_df.select(
        *PRODUCTS_SCHEMA.names,
        "batch",
        "load_ts",
        *_error_columns(to_canonical_json("element")),
    )
    return FeedRows(products_df, unreadable)


def _read_prices(
    spark: SparkSession, files: Files, feeds: Mapping[int, Feed]
) -> FeedRows:
    unreadable, feed_metadata = {}, []
    for batch, feed in feeds.items():
        header_file = f"{feed.path}/{HEADER_FILE}"
        has_header_file = files.is_folder(feed.path) and files.exists(header_file)
        header_source = header_file if has_header_file else files.first_part(feed.path)
        if header_source is None:
            unreadable[batch] = _MISSING_FILE_MESSAGE
            continue
        header = _header(files, header_source)
        inline_header = None if header_source == header_file else header
        feed_metadata.append(
            {**vars(feed), "batch": batch, "header": header, "repeated": inline_header}
        )

    schema = columns(
        batch=LONG, distributor=TEXT, load_ts=TIMESTAMP, header=TEXT, repeated=TEXT
    )
    layouts = PriceLayouts.of(create_local_df(spark, feed_metadata, schema))
    required_columns = ", ".join(PRICE_LIST_SCHEMA.names)
    for row in (
        layouts.files.filter("NOT usable_header").select("batch", "header").collect()
    ):
        unreadable[row.batch] = (
            f"the header {row.header!r} lacks one of {required_columns}"
        )
    readable_feeds = {
        batch: feed for batch, feed in feeds.items() if batch not in unreadable
    }
    if not readable_feeds:
        return FeedRows(None, unreadable)

    # Replace invalid UTF-8 text with an unmatched quote so that it parses as a malformed line.
    text = coalesce(try_validate_utf8("text"), lit('"'))
    records = posexplode(regexp_extract_all(text, lit(_CSV_RECORD), 0))
    lines_df = (
        _read_with_batch_metadata(chunks.read_csv_chunks, spark, files, readable_feeds)
        .join(layouts.files.select("batch", "repeated"), "batch")
        .select("batch", "is_first", "repeated", records.alias("position", "csv_text"))
        .filter("NOT (is_first AND position = 0 AND csv_text <=> repeated)")
    )
    parsed_df = parse_price_records(
        lines_df.select("batch", "csv_text"), layouts, "batch"
    )
    load_ts = col("updated_on").alias("load_ts")
    return FeedRows(
        parsed_df.select(
            *PRICES_SCHEMA.names, "batch", load_ts, *_error_columns(col("csv_text"))
        ),
        unreadable,
    )


def _error_columns(record: Column) -> tuple[str, Column]:
    return "reason", when(isnotnull("reason"), record).alias("faulty_record")


def _read_first_nonblank_char(files: Files, path: str) -> str:
    """Return a file's first non-whitespace character, at any offset, or an empty string if there is none."""
    return next(filter(None, map(str.lstrip, files.read_text_blocks(path))), "")[:1]


def _header(files: Files, path: str) -> str | None:
    """Return a file's first CSV record, of any length, or just a quote if it has an unterminated quoted field."""
    block_count, carryover = 0, ""
    for block_count, text in enumerate(files.read_text_blocks(path), start=1):
        if match := re.search(_CSV_RECORD, carryover + text):
            carryover = '"' if match[0].count('"') % 2 else ","
            if match.end() < len(match.string):
                break
    if carryover != ",":
        return carryover or None
    if block_count > 1:
        match = re.search(
            _CSV_RECORD, "".join(islice(files.read_text_blocks(path), block_count))
        )
    return match[0]


def _read_with_batch_metadata(
    read_fn, spark: SparkSession, files: Files, feeds: Mapping[int, Feed]
) -> DataFrame:
    """Read all feeds at once and tag each row with its feed's `batch` and `load_ts`."""
    uri_by_path = {feed.path: files.uri(feed.path) for feed in feeds.values()}
    path_by_uri = {uri: path for path, uri in uri_by_path.items()}
    df = read_fn(
        spark,
        [
            path
            for uri, path in path_by_uri.items()
            if uri.rpartition("/")[0] not in path_by_uri
        ],
    )
    metadata_df = create_local_df(
        spark,
        (
            {"uri": uri_by_path[feed.path], "batch": batch, "load_ts": feed.load_ts}
            for batch, feed in feeds.items()
        ),
        columns(uri=TEXT, batch=LONG, load_ts=TIMESTAMP),
    )
    parent_folder = expr(
        "left(file, length(file) - length(substring_index(file, '/', -1)) - 1)"
    )
    if sum(
        len(uri_by_path[feed.path]) for feed in feeds.values()
    ) <= settings.BROADCAST_BYTES.of(spark):
        metadata_df = broadcast(metadata_df)
    return df.withColumn("uri", explode(array("file", parent_folder))).join(
        metadata_df, "uri"
    )
