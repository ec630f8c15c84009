"""Write feeds captured record by record in tables to landing files for the loaders.

`feed_files` is the manifest, with one row per expected file. `product_records` and `price_lines`
contain the raw file contents.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_replace, url_encode, when

from shelfmark.functions.csv_values import field_count
from shelfmark.functions.json_values import parse_json
from shelfmark.operators.keyed import union_by_name
from shelfmark.session import allow_duplicate_json_keys, create_scratch_folder
from shelfmark.sources.feeds import HEADER_FILE, PRICE_FEED, PRODUCT_FEED, Feed
from shelfmark.sources.files import Files
from shelfmark.sources.warehouse import read_table

RECORDS_PER_PART = 100_000

_CAPTURE_TABLES = {PRODUCT_FEED: "product_records", PRICE_FEED: "price_lines"}


def land_feeds(
    spark: SparkSession, data_dir: str, *kinds: str, json_arrays: bool = False
) -> list[Feed]:
    """Write the captured feeds of the given kinds to files and return them in load order.

    Each feed becomes a folder of JSON Lines or CSV part files. Each task writes the records it reads,
    so there is no shuffle and a large feed has many part files. Undelivered feeds get no folder. Only
    the manifest is collected to the driver, since the loaders need the file list anyway.

    With `json_arrays`, each product feed is instead a single JSON array file, matching the supplier's format.
    Its records are sorted and written as part files in parallel, then concatenated into one file.
    """
    manifest_df = read_table(spark, data_dir, "feed_files").filter(
        col("feed").isin(*kinds)
    )
    manifest_rows = manifest_df.withColumn(
        "header", _escape_csv_record(col("header"))
    ).collect()
    landing_folder = create_scratch_folder(spark, "landing")
    line_based_kinds = [
        kind for kind in kinds if kind != PRODUCT_FEED or not json_arrays
    ]
    folders = {
        kind: f"{landing_folder}/{'feeds' if kind in line_based_kinds else 'arrays'}"
        for kind in kinds
    }

    def read_delivered_records(kind: str) -> DataFrame:
        file_ids = [
            row.file_id for row in manifest_rows if row.delivered and row.feed == kind
        ]
        return read_table(spark, data_dir, _CAPTURE_TABLES[kind]).filter(
            col("file_id").isin(file_ids)
        )

    if line_based_kinds:
        lines_df = union_by_name(
            *(
                _to_feed_lines(read_delivered_records(kind), kind)
                for kind in line_based_kinds
            )
        )
        _write_by_file(lines_df, folders[line_based_kinds[0]], RECORDS_PER_PART)
    if json_arrays and PRODUCT_FEED in kinds:
        _write_arrays(read_delivered_records(PRODUCT_FEED), folders[PRODUCT_FEED])

    files = Files(spark)
    written_partitions = {
        name for folder in set(folders.values()) for name in files.names(folder)
    }
    feeds = []
    for row in sorted(manifest_rows, key=lambda row: (row.load_ts, row.file_id)):
        name = f"file_id={row.file_id}"
        path = f"{folders[row.feed]}/{name}"
        if row.delivered and row.feed == PRICE_FEED:
            files.write(f"{path}/{HEADER_FILE}", f"\n{row.header or ''}\n")
        elif row.delivered and name not in written_partitions:
            files.write(f"{path}/empty.json", "[]\n")
        json_lines = row.feed in line_based_kinds
        feeds.append(
            Feed(
                row.feed,
                path,
                row.distributor,
                row.load_ts,
                row.file_id,
                row.run_id,
                json_lines,
            )
        )
    return feeds


def _write_by_file(lines_df: DataFrame, folder: str, records_per_part: int) -> None:
    lines_df.write.option("maxRecordsPerFile", records_per_part).partitionBy(
        "file_id"
    ).text(folder)


def _write_arrays(records: DataFrame, folder: str) -> None:
    """Write each feed as part files, then concatenate them into a JSON array without the trailing comma."""
    files = Files(records.sparkSession)
    scratch_folder = create_scratch_folder(records.sparkSession, "array-pieces")
    parts_folder = f"{scratch_folder}/pieces"
    _write_by_file(_to_json_array_lines(records), parts_folder, records_per_part=0)
    files.make_folder(folder)
    for name in files.names(parts_folder):
        if name.startswith("file_id="):
            part_files = [
                part
                for part in files.names(f"{parts_folder}/{name}")
                if part.startswith("part-")
            ]
            part_files.sort(key=lambda part: int(part.split("-")[1]))
            paths = [f"{parts_folder}/{name}/{part}" for part in part_files]
            byte_counts = {path: files.size(path) for path in paths}
            byte_counts[paths[-1]] -= len(",\n")
            files.concatenate(
                byte_counts, f"{folder}/{name}/part-00000.json", before="[", after="]\n"
            )
    files.free_temporary(scratch_folder)


def _to_json_array_lines(records: DataFrame) -> DataFrame:
    """Format records as comma-terminated JSON array elements, sorted within and across partitions.

    A malformed element could combine with adjacent elements to form valid JSON. URL-encoding it and
    prefixing a percent sign prevents this and ensures that it still invalidates its file.
    """
    allow_duplicate_json_keys(records.sparkSession)
    encoded_text = concat(lit("%"), url_encode("json_text"))
    element = when(parse_json("json_text").isNull(), encoded_text).otherwise(
        col("json_text")
    )
    return (
        records.repartitionByRange("file_id", "record_id")
        .sortWithinPartitions("file_id", "record_id")
        .select("file_id", concat(element, lit(",")).alias("text"))
    )


def _to_feed_lines(records: DataFrame, kind: str) -> DataFrame:
    if kind == PRODUCT_FEED:
        # Replace line breaks with tabs: both are whitespace between JSON tokens and illegal inside strings.
        # An empty element is invalid, so it also becomes a tab to avoid being skipped as an empty line.
        text = regexp_replace("json_text", r"[\r\n]|\A\z", "\t")
    else:
        text = _escape_csv_record(col("csv_text"))
    # Any record may start a part file, so put a newline before a leading U+FEFF to stop it being read as a BOM.
    bom_safe_text = regexp_replace(text, r"\A(?=\uFEFF)", "\n")
    return records.select("file_id", bom_safe_text.alias("text"))


def _escape_csv_record(text: Column) -> Column:
    """Escape a captured CSV line so that it is read back as exactly one record.

    A line with invalid quoting or an unquoted line break could merge with adjacent records or split into
    several. URL-encoding turns it into a single field, which is still malformed under any valid header.
    """
    is_plain = ~(text.contains('"') | text.contains("\n") | text.contains("\r"))
    return when(is_plain | field_count(text).isNotNull(), text).otherwise(
        url_encode(text)
    )
