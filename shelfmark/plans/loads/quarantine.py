"""Quarantine invalid records so that the valid records in the same files can still be used."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.json_values import parse_json
from shelfmark.operators.records import (
    PriceLayouts,
    parse_price_records,
    parse_product_records,
)
from shelfmark.schemas import LONG, PRICES_SCHEMA, PRODUCTS_SCHEMA, TEXT, columns
from shelfmark.sources.tables import ValidatedTables
from shelfmark.sources.warehouse import Warehouse, read_table


def screened_products(spark: SparkSession, location: str) -> ValidatedTables:
    lineage_schema = columns(record_id=LONG, file_id=LONG)
    quarantine_schema = columns(
        lineage_schema, reason=TEXT, missing_keys=TEXT, json_text=TEXT
    )
    return ValidatedTables(
        spark,
        f"{location}/screened_products",
        columns(lineage_schema, PRODUCTS_SCHEMA),
        quarantine_schema,
    )


def screened_prices(spark: SparkSession, location: str) -> ValidatedTables:
    lineage_schema = columns(line_id=LONG, file_id=LONG)
    quarantine_schema = columns(lineage_schema, reason=TEXT, csv_text=TEXT)
    return ValidatedTables(
        spark,
        f"{location}/screened_prices",
        columns(lineage_schema, PRICES_SCHEMA),
        quarantine_schema,
    )


def product_feed_quarantine(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Split product records into clean and quarantine tables, and return the quarantined rows."""
    records = read_table(spark, data_dir, "product_records")
    tables = screened_products(spark, Warehouse(spark, location).location)
    tables.replace(parse_product_records(records, parse_json("json_text")))
    return tables.quarantine()


def price_feed_quarantine(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Split price lines into clean and quarantine tables, and return the quarantined rows."""
    lines = read_table(spark, data_dir, "price_lines")
    layouts = PriceLayouts.of(read_table(spark, data_dir, "feed_files"))
    tables = screened_prices(spark, Warehouse(spark, location).location)
    tables.replace(parse_price_records(lines, layouts, "file_id"))
    return tables.quarantine()
