"""The summary report: eight exact metrics, as (metric, group_key, value) rows and as JSON."""

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    count_if,
    expr,
    format_string,
    get,
    inline,
    isnotnull,
    lead,
    lit,
    struct,
    to_json,
    when,
)

from shelfmark.operators.keyed import union_by_name
from shelfmark.schemas import LONG, TEXT, columns
from shelfmark.session import create_local_df, create_scratch_folder
from shelfmark.sources.files import Files
from shelfmark.sources.warehouse import Warehouse, read_table

REPORT_SCHEMA = columns(metric=TEXT, group_key=TEXT, value=LONG)
REPORT_FILE = "summary_report.json"

# Report keys in output order: five totals, then three lists of [group, count] pairs.
TOTAL_METRICS = (
    "unique_product_records",
    "unique_manufacturers",
    "unique_categories",
    "unique_price_records",
    "unique_distributors",
)
BREAKDOWN_METRICS = (
    "product_records_per_category",
    "price_records_per_distributor",
    "product_records_per_manufacturer",
)

# Metrics aggregated directly from rows. The other four totals are derived from the breakdowns.
COUNTED_METRICS = ("unique_product_records", *BREAKDOWN_METRICS)
METRIC_INPUT_COLUMNS = ("counted", "group_key", "member")


def build_metric_inputs(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Explode each row into one row per applicable metric, identified by its index in `COUNTED_METRICS`.

    `member` is the SKU for metrics that count distinct SKUs, and null for those that count rows with a SKU.
    """
    null_string = lit(None).cast("string")

    def build_input(
        metric: str, group_key: Column = null_string, member: Column = null_string
    ) -> Column:
        values = (lit(COUNTED_METRICS.index(metric)), group_key, member)
        return struct(
            *(value.alias(name) for name, value in zip(METRIC_INPUT_COLUMNS, values))
        )

    sku = col("sku")
    has_sku = isnotnull("sku").alias("has_sku")
    product_inputs = array(
        build_input("unique_product_records", member=sku),
        build_input("product_records_per_category", col("category")),
        build_input("product_records_per_manufacturer", col("manufacturer")),
    )
    price_inputs = array(
        build_input("price_records_per_distributor", col("distributor"), sku)
    )
    return union_by_name(
        products.select(inline(product_inputs), has_sku),
        prices.select(inline(price_inputs), has_sku),
    )


def metric_name() -> Column:
    return get(lit(list(COUNTED_METRICS)), "counted").alias("metric")


def summarize(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the eight metrics. Each table is scanned once and pre-aggregated before the shuffle.

    Distinct counts ignore nulls and count a SKU once, even if multiple manufacturers use it. The
    per-category and per-manufacturer metrics count rows with a SKU and treat null as its own group.
    """
    counts = (
        build_metric_inputs(products, prices)
        .groupBy(*METRIC_INPUT_COLUMNS)
        .agg(count_if("has_sku").alias("rows"))
        .groupBy("counted", "group_key")
        .agg(expr("sum(IF(member IS NULL, rows, 1)) AS value"))
    )
    return with_totals(counts.select(metric_name(), "group_key", "value"))


def with_totals(counts: DataFrame) -> DataFrame:
    """Add the totals derived from the non-null breakdown groups. Missing totals default to 0."""

    def build_addend(
        total_metric: str, breakdown_metric: str, amount: Column
    ) -> Column:
        addend = struct(lit(total_metric), lit(None), amount).cast(REPORT_SCHEMA)
        return when(
            (col("metric") == breakdown_metric) & isnotnull("group_key"), addend
        )

    addends = array(
        struct(*REPORT_SCHEMA.names),
        build_addend("unique_categories", "product_records_per_category", lit(1)),
        build_addend(
            "unique_manufacturers", "product_records_per_manufacturer", lit(1)
        ),
        build_addend("unique_distributors", "price_records_per_distributor", lit(1)),
        build_addend(
            "unique_price_records", "price_records_per_distributor", col("value")
        ),
    )
    default_totals = create_local_df(
        counts.sparkSession,
        ({"metric": name, "value": 0} for name in TOTAL_METRICS),
        REPORT_SCHEMA,
    )
    return (
        union_by_name(
            default_totals, counts.select(inline(addends)).filter(isnotnull("metric"))
        )
        .groupBy("metric", "group_key")
        .agg(F.sum("value").alias("value"))
    )


def publish_report(warehouse: Warehouse, report: DataFrame) -> DataFrame:
    """Overwrite the warehouse's report table and its JSON document, and return the stored rows."""
    stored = warehouse.save("summary_report", report)
    write_json_report(stored, f"{warehouse.location}/{REPORT_FILE}")
    return stored


def read_report(warehouse: Warehouse) -> dict:
    """Read the latest published report as a dict of totals and lists of [group, count] pairs."""
    return json.loads(
        Files(warehouse.spark).read(f"{warehouse.location}/{REPORT_FILE}")
    )


def write_json_report(report: DataFrame, path: str) -> None:
    """Write a report as a single JSON object keyed by metric, overwriting the file.

    A single output file requires a single writer task. That task streams the aggregated counts as
    lines of text, so no list is ever held in memory.
    """
    spark = report.sparkSession
    metrics = [*TOTAL_METRICS, *BREAKDOWN_METRICS]
    structure_lines = [{"section": 0, "part": 0, "text": "{"}]
    for metric in BREAKDOWN_METRICS:
        section = metrics.index(metric) + 1
        closing = "  ]\n}" if metric == metrics[-1] else "  ],"
        structure_lines.append(
            {"section": section, "part": 0, "text": f'  "{metric}": ['}
        )
        structure_lines.append({"section": section, "part": 2, "text": closing})

    pair = to_json(
        array(col("group_key").cast("variant"), col("value").cast("variant"))
    )
    is_total = col("metric").isin(*TOTAL_METRICS)
    entries = report.select(
        array_position(lit(metrics), col("metric")).alias("section"),
        lit(1).alias("part"),
        when(is_total, format_string('  "%s": %s,', "metric", "value"))
        .otherwise(concat(lit("    "), pair))
        .alias("text"),
    )
    lines = union_by_name(
        entries,
        create_local_df(
            spark, structure_lines, columns(section=LONG, part=LONG, text=TEXT)
        ),
    )
    has_next = (
        lead("text")
        .over(Window.partitionBy("section", "part").orderBy("text"))
        .isNotNull()
    )
    document = (
        lines.coalesce(1)
        .withColumn("comma", when(has_next, ",").otherwise(""))
        .sortWithinPartitions("section", "part", "text")
        .select(concat("text", "comma"))
    )
    folder = f"{create_scratch_folder(spark, 'report')}/document"
    document.write.text(folder, compression="none")
    files = Files(spark)
    files.replace(files.first_part(folder), path)


def summary_report(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compute the report over the raw tables, write it as JSON and return its rows."""
    report = summarize(
        read_table(spark, data_dir, "raw_products"),
        read_table(spark, data_dir, "raw_prices"),
    )
    return publish_report(Warehouse(spark, location), report)
