"""Exports of the current prices and catalog, and a stringified view of raw prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    concat,
    format_string,
    isnotnull,
    lit,
    octet_length,
    pmod,
    substr,
    to_json,
    url_decode,
    url_encode,
    xxhash64,
)
from pyspark.sql.types import NumericType, TimestampNTZType, TimestampType

from shelfmark.functions.csv_values import CSV_DIALECT
from shelfmark.functions.json_values import to_canonical_json, parse_json
from shelfmark.functions.times import format_iso_timestamp, format_micros
from shelfmark.operators.keyed import with_column_once
from shelfmark.operators.versions import get_current_offers, get_current_products
from shelfmark.schemas import (
    PRICE_LIST_SCHEMA,
    PRODUCT_RECORD_SCHEMA,
    PRODUCTS_SCHEMA,
    TEXT,
    columns,
)
from shelfmark.session import create_local_df, materialize
from shelfmark.sources.editions import VersionedFolder
from shelfmark.sources.feeds import read_product_feed
from shelfmark.sources.files import Files, escape_glob_path
from shelfmark.sources.warehouse import Warehouse, read_table

ROWS_PER_FILE = 250_000
BYTES_PER_ARRAY = 4 * 1024 * 1024

_CSV_OPTIONS = {**CSV_DIALECT, "header": True, "encoding": "UTF-8"}
_LIST_PREFIX = "of-"


def write_price_lists(offers: DataFrame, export_dir: VersionedFolder) -> None:
    """Write CSV files partitioned by distributor, in directories named `list=of-<URL-encoded name>`."""
    partition_col = concat(lit(_LIST_PREFIX), url_encode("distributor")).alias("list")
    # Rebalance so that small distributors get one file and large ones are split across tasks.
    writer = (
        offers.select(*PRICE_LIST_SCHEMA.names, partition_col)
        .hint("rebalance", "list")
        .write
    )
    writer = writer.partitionBy("list").options(
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        emptyValue="",
        maxRecordsPerFile=ROWS_PER_FILE,
    )
    export_dir.replace(writer.csv)


def read_price_lists(export_dir: VersionedFolder) -> DataFrame:
    reader = export_dir.spark.read.schema(columns(PRICE_LIST_SCHEMA, list=TEXT))
    prices = reader.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(
        escape_glob_path(export_dir.folder())
    )
    distributor = url_decode(substr("list", lit(len(_LIST_PREFIX) + 1)))
    return prices.select(*PRICE_LIST_SCHEMA.names, distributor.alias("distributor"))


def to_feed_records(products: DataFrame) -> DataFrame:
    """Serialize each product with valid JSON details as a feed record in the `text` column.

    Nulls are written explicitly because the loader drops records with missing keys.
    """
    parsed_df = with_column_once(products, "nested", parse_json("details")).filter(
        isnotnull("nested")
    )
    string_cols = [
        *map(F.col, ("manufacturer", "sku", "category", "title")),
        format_iso_timestamp("updated_on"),
    ]
    *json_cols, updated_on = (
        coalesce(to_json(col.cast("variant")), lit("null")) for col in string_cols
    )
    fields_template = ",".join(f'"{key}":%s' for key in PRODUCT_RECORD_SCHEMA.names)
    return parsed_df.select(
        format_string(
            f"{{{fields_template}}}",
            *json_cols,
            to_canonical_json("nested"),
            updated_on,
        ).alias("text")
    )


def write_product_feed(products: DataFrame, export_dir: VersionedFolder) -> None:
    """Write the products as JSON Lines."""
    export_dir.replace(
        to_feed_records(products).write.option("maxRecordsPerFile", ROWS_PER_FILE).text
    )


def write_product_arrays(products: DataFrame, export_dir: VersionedFolder) -> None:
    """Write one JSON array of about `BYTES_PER_ARRAY` bytes per file. Product keys must be unique."""
    records = materialize(to_feed_records(products), "feed-records")
    num_files = (
        1
        + (records.agg(F.sum(octet_length("text"))).first()[0] or 0) // BYTES_PER_ARRAY
    )
    elements = array_join(collect_list("text"), ",\n")
    arrays = records.groupBy(pmod(xxhash64("text"), num_files).alias("file")).agg(
        concat(lit("[\n"), elements, lit("\n]"))
    )
    export_dir.replace(arrays.drop("file").write.option("maxRecordsPerFile", 1).text)


def read_exported_products(export_dir: VersionedFolder) -> DataFrame:
    if Files(export_dir.spark).first_part(export_dir.folder()) is None:
        return create_local_df(export_dir.spark, [], PRODUCTS_SCHEMA)
    return read_product_feed(export_dir.spark, export_dir.folder())


def stringify(rows: DataFrame) -> DataFrame:
    """Convert all non-numeric columns to strings, preserving nulls."""
    string_cols = {
        field.name: (
            format_micros(field.name)
            if isinstance(field.dataType, TimestampNTZType | TimestampType)
            else F.col(field.name).cast("string")
        )
        for field in rows.schema
        if not isinstance(field.dataType, NumericType)
    }
    return rows.withColumns(string_cols)


def export_price_lists(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export the current offers as CSV price lists per distributor and read them back."""
    export_dir = VersionedFolder(
        spark, f"{Warehouse(spark, location).location}/price_lists"
    )
    write_price_lists(
        get_current_offers(read_table(spark, data_dir, "price_history")), export_dir
    )
    return read_price_lists(export_dir)


def export_product_feed(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export the current catalog as a JSON feed and read it back with the product loader."""
    export_dir = VersionedFolder(
        spark, f"{Warehouse(spark, location).location}/product_feed"
    )
    write_product_feed(
        get_current_products(read_table(spark, data_dir, "product_history")), export_dir
    )
    return read_exported_products(export_dir)


def export_product_arrays(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export the current catalog as JSON arrays (the supplier feed format) and read it back."""
    export_dir = VersionedFolder(
        spark, f"{Warehouse(spark, location).location}/product_arrays"
    )
    write_product_arrays(
        get_current_products(read_table(spark, data_dir, "product_history")), export_dir
    )
    return read_exported_products(export_dir)


def stringify_price_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw prices for a sink that only supports string and numeric types."""
    return stringify(read_table(spark, data_dir, "raw_prices"))
