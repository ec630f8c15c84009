"""Streaming ingestion of supplier feeds, parsed record by record."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnull, lit, pmod, xxhash64

from shelfmark.functions.json_values import parse_json
from shelfmark.operators.keyed import max_per_key
from shelfmark.operators.merge import PRODUCT_RULES
from shelfmark.operators.records import (
    PriceLayouts,
    parse_price_records,
    parse_product_records,
)
from shelfmark.plans.loads.quarantine import screened_prices
from shelfmark.schemas import LONG, PRODUCT_KEY, PRODUCTS_SCHEMA, columns
from shelfmark.session import materialize
from shelfmark.sources.tables import Table
from shelfmark.sources.warehouse import read_table
from shelfmark.streaming.job import StreamJob, drain_batch, replace_rows, has_batch
from shelfmark.streaming.replay import replay


class PriceIngest(StreamJob):
    """Appends valid price lines and quarantines invalid ones. `files` is the static manifest."""

    def __init__(self, spark: SparkSession, location: str, files: DataFrame):
        super().__init__(spark, location)
        self.files = files
        self.tables = screened_prices(spark, location)

    def transform(self, lines: DataFrame) -> DataFrame:
        return parse_price_records(lines, PriceLayouts.of(self.files), "file_id")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if not has_batch(self.tables.store, batch_id):
            self.tables.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self.tables.clean().drop("file_id")


class ProductUpsert(StreamJob):
    """Upserts each product's highest-ranked record and its record count. Invalid records are dropped.

    The state holds one row per product. The table is hash-partitioned by product key into `num_buckets`
    buckets, and a batch rewrites only the affected ones. `num_buckets` must not change for a location.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str, num_buckets: int = 8):
        super().__init__(spark, location)
        schema = columns(PRODUCTS_SCHEMA, records_seen=LONG)
        bucket = pmod(xxhash64(*PRODUCT_KEY), lit(num_buckets)).cast("string")
        self.products = Table(spark, f"{location}/latest_products", schema, bucket)

    def transform(self, records: DataFrame) -> DataFrame:
        valid_records = parse_product_records(records, parse_json("json_text")).filter(
            isnull("reason")
        )
        record_count = count("*").alias("records_seen")
        return max_per_key(valid_records, PRODUCT_KEY, PRODUCT_RULES.rank, record_count)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if has_batch(self.products, batch_id):
            drain_batch(batch)
        else:
            latest = materialize(batch, "latest")
            replace_rows(self.products, latest, latest, PRODUCT_KEY, batch_id)

    def result(self) -> DataFrame:
        return self.products.read()


def stream_price_ingest(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the inbox's price lines through `PriceIngest` and return the accepted rows."""
    job_factory = partial(PriceIngest, files=read_table(spark, data_dir, "feed_files"))
    return replay(
        job_factory,
        read_table(spark, data_dir, "price_lines"),
        location=location,
        order="line_id",
    )


def stream_product_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the inbox's product records through `ProductUpsert` and return each product's latest state."""
    records = read_table(spark, data_dir, "product_records")
    return replay(ProductUpsert, records, location=location, order="record_id")
