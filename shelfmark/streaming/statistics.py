"""Exact, incrementally updated statistics. Cost scales with batch size rather than history size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, try_divide, when

from shelfmark.functions.times import week_start
from shelfmark.functions.values import usable_price
from shelfmark.operators.keyed import union_by_name
from shelfmark.plans.reports.summary import (
    COUNTED_METRICS,
    METRIC_INPUT_COLUMNS,
    REPORT_SCHEMA,
    build_metric_inputs,
    metric_name,
    with_totals,
)
from shelfmark.schemas import DATE, DOUBLE, LONG, PRICES_SCHEMA, TEXT, columns
from shelfmark.sources.tables import Table
from shelfmark.sources.warehouse import read_table
from shelfmark.streaming.job import StreamJob, drain_batch, has_batch
from shelfmark.streaming.repeats import (
    build_time_range_filter,
    track_arrivals,
    find_new_rows,
)
from shelfmark.streaming.replay import replay


class LiveReport(StreamJob):
    """Maintains the summary report over streams of raw products and raw prices.

    The streaming state tracks every counted SKU. Each batch adds its new SKUs to the distinct
    counts and carries the updated running totals for the row counts it affects.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.report = Table(spark, f"{location}/summary_report", REPORT_SCHEMA)

    def transform(self, products: DataFrame, prices: DataFrame) -> DataFrame:
        return track_arrivals(
            build_metric_inputs(products, prices),
            METRIC_INPUT_COLUMNS,
            count_if("has_sku").alias("rows"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if has_batch(self.report, batch_id):
            drain_batch(batch)
            return
        updates = batch.select(
            metric_name(),
            "group_key",
            expr("IF(member IS NULL, rows, 0) AS value"),
            expr("is_new AND member IS NOT NULL AS is_added"),
        )
        counts = (
            union_by_name(
                self.report.read().filter(col("metric").isin(*COUNTED_METRICS)), updates
            )
            .groupBy("metric", "group_key")
            .agg((F.max("value") + count_if("is_added")).alias("value"))
        )
        self.report.replace(with_totals(counts), batch_id)

    def result(self) -> DataFrame:
        report = self.report.read()
        return report if self.report.exists() else with_totals(report)


class WeeklyPriceStats(StreamJob):
    """Maintains weekly price statistics per manufacturer, deduplicating redelivered rows.

    Duplicates can arrive at any time, so every distinct row is retained. That set is unbounded and is
    therefore kept in a table rather than in streaming state. A duplicate has the same timestamp as its
    original, so a batch reads only the files that overlap its time range. The stored windows hold sums
    and counts, which are updated incrementally with each batch's new rows.
    """

    WINDOWS = columns(
        manufacturer=TEXT,
        week_start=DATE,
        price_rows=LONG,
        out_of_stock_rows=LONG,
        min_price=DOUBLE,
        max_price=DOUBLE,
        priced_rows=LONG,
        price_sum=DOUBLE,
    )

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.seen = Table(spark, f"{location}/seen_prices", PRICES_SCHEMA)
        self.windows = Table(spark, f"{location}/weekly_price_stats", self.WINDOWS)

    def transform(self, prices: DataFrame) -> DataFrame:
        return prices

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if not has_batch(self.seen, batch_id):
            self.seen.append(
                find_new_rows(batch, self.seen, build_time_range_filter(batch)),
                batch_id,
            )
        if not has_batch(self.windows, batch_id):
            new_rows = self.seen.scan(self.seen.marker().added)
            self.windows.replace(self._with_rows_added(new_rows), batch_id)

    def _with_rows_added(self, new_rows: DataFrame) -> DataFrame:
        price = when(usable_price(), col("price"))
        sum_columns = {
            "price_rows": lit(1),
            "out_of_stock_rows": when(col("quantity") <= 0, 1).otherwise(0),
            "priced_rows": price.isNotNull().cast("int"),
            "price_sum": price,
        }
        increments = new_rows.withColumns(
            {
                **sum_columns,
                "week_start": week_start("updated_on"),
                "min_price": price,
                "max_price": price,
            }
        )
        return (
            union_by_name(self.windows.read(), increments)
            .groupBy("manufacturer", "week_start")
            .agg(
                *(F.sum(name).alias(name) for name in sum_columns),
                F.min("min_price").alias("min_price"),
                F.max("max_price").alias("max_price"),
            )
        )

    def result(self) -> DataFrame:
        avg_price = try_divide("price_sum", "priced_rows")
        return (
            self.windows.read()
            .withColumn("avg_price", avg_price)
            .drop("price_sum", "priced_rows")
        )


def stream_summary_report(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream both raw tables through `LiveReport` and return the report."""
    tables = (
        read_table(spark, data_dir, name) for name in ("raw_products", "raw_prices")
    )
    return replay(LiveReport, *tables, location=location)


def stream_weekly_price_stats(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the raw prices through `WeeklyPriceStats` and return the weekly statistics."""
    return replay(
        WeeklyPriceStats, read_table(spark, data_dir, "raw_prices"), location=location
    )
