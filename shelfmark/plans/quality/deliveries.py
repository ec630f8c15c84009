"""Checks for missing price lists and price lists delivered in the wrong unit."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    max_by,
    percentile_approx,
    when,
)

from shelfmark.functions.times import SECONDS_PER_DAY, seconds_between
from shelfmark.functions.values import usable_price
from shelfmark.operators.versions import filter_complete_product_keys
from shelfmark.schemas import OFFER_KEY, PRICE_LOAD_KEY, PRODUCT_KEY
from shelfmark.session import materialize
from shelfmark.sources.warehouse import read_table

# A load counts as a resend or correction if the gap since the previous load is below both FOLLOW_UP_DAYS
# and FOLLOW_UP_SHARE times the LONGER_PAUSES quantile of the distributor's gaps between loads.
FOLLOW_UP_DAYS = 2
FOLLOW_UP_SHARE = 0.25
LONGER_PAUSES = 0.875


def find_delivery_gaps(prices: DataFrame) -> DataFrame:
    """Find gaps in which a distributor missed a price list, based on its median delivery interval.

    Resends and corrections count as part of the preceding delivery. A gap with no `next_load` is
    measured up to the latest load from any distributor.
    """
    distributor_window = Window.partitionBy("distributor")
    ordered_window = distributor_window.orderBy("updated_on")
    loads = materialize(prices.select(*PRICE_LOAD_KEY).distinct(), "loads")
    gap_end = coalesce("next_load", loads.agg(F.max("updated_on")).scalar())
    return (
        loads.withColumn(
            "waited",
            _days_between(lag("updated_on").over(ordered_window), "updated_on"),
        )
        .withColumn(
            "longer",
            percentile_approx("waited", LONGER_PAUSES).over(distributor_window),
        )
        .filter(
            f"waited IS NULL OR waited >= least({FOLLOW_UP_DAYS}, {FOLLOW_UP_SHARE} * longer)"
        )
        .withColumn("next_load", lead("updated_on").over(ordered_window))
        .withColumn("days", _days_between("updated_on", gap_end))
        .withColumn(
            "usual_days",
            expr("percentile_approx(IF(next_load IS NULL, NULL, days), 0.5)").over(
                distributor_window
            ),
        )
        .selectExpr(
            "distributor",
            "updated_on AS last_load",
            "next_load",
            "usual_days",
            "floor(days / usual_days - 0.5) AS missed_loads",
        )
        .filter("missed_loads > 0")
    )


def find_misscaled_loads(prices: DataFrame) -> DataFrame:
    """Find loads in which most offers differ from their baseline price by the same power of ten.

    The baseline is the lower median across the product's distributors, so a distributor is detected even
    if it always used the wrong unit. Each distributor contributes the lower quartile of its own prices,
    as unit errors nearly always inflate them. Offers are deduplicated, so each counts once per load.
    """
    listings = (
        filter_complete_product_keys(prices)
        .filter(usable_price())
        .groupBy(*OFFER_KEY, "updated_on")
        .agg(F.max("price").alias("price"))
    )
    offer_window = Window.partitionBy(*OFFER_KEY)
    product_window = Window.partitionBy(*PRODUCT_KEY)
    is_first_listing = col("updated_on") == F.min("updated_on").over(offer_window)
    shift_counts = (
        listings.repartition(*PRODUCT_KEY)
        .withColumn(
            "own_price",
            when(is_first_listing, percentile_approx("price", 0.25).over(offer_window)),
        )
        .withColumn(
            "usual_price", percentile_approx("own_price", 0.5).over(product_window)
        )
        .groupBy(
            *PRICE_LOAD_KEY,
            expr("floor(log10(price) - log10(usual_price) + 0.5) AS shift"),
        )
        .count()
    )
    return (
        shift_counts.groupBy(*PRICE_LOAD_KEY)
        .agg(
            F.pow(lit(10), max_by("shift", "count")).alias("factor"),
            F.sum("count").alias("offers"),
            F.max("count").alias("shifted_offers"),
        )
        .filter("factor <> 1 AND shifted_offers > offers / 2")
    )


def _days_between(start: Column | str, end: Column | str) -> Column:
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY


def missed_price_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missed price list deliveries, including distributors that have stopped sending them."""
    return find_delivery_gaps(read_table(spark, data_dir, "raw_prices"))


def misscaled_price_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find whole price lists that were sent in cents or another multiple of the usual unit."""
    return find_misscaled_loads(read_table(spark, data_dir, "raw_prices"))
