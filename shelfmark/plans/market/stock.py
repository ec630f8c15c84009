"""Stock level analytics. A version is valid until the offer's next version; its stored end is ignored."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    explode,
    greatest,
    isnotnull,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from shelfmark.functions.times import instant
from shelfmark.functions.values import is_buyable, is_true
from shelfmark.operators.timeline import next_value, previous_non_null
from shelfmark.operators.versions import chain_versions, get_offer_versions
from shelfmark.schemas import OFFER_KEY
from shelfmark.sources.warehouse import read_table


def find_stockout_periods(price_history: DataFrame) -> DataFrame:
    """Merge each offer's consecutive out-of-stock versions into periods, ignoring null quantities."""
    versions, timeline = get_offer_versions(price_history)
    stock_levels = timeline.scan(
        versions.filter(isnotnull("quantity")),
        quantity_before=previous_non_null("quantity"),
    )
    is_out_of_stock = col("quantity") <= 0
    transitions = stock_levels.filter(
        is_out_of_stock != is_true(col("quantity_before") <= 0)
    )
    return (
        timeline.scan(transitions, restock=next_value(struct("valid_from", "quantity")))
        .filter(is_out_of_stock)
        .selectExpr(
            *OFFER_KEY,
            "valid_from AS started_at",
            "restock.valid_from AS ended_at",
            "quantity_before",
            "restock.quantity AS restock_quantity",
        )
    )


def compute_end_of_day_stock(
    price_history: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute offer counts, units in stock and stock value per distributor at the end of each day.

    Versions with the same first and last day are pre-aggregated, so only the totals are exploded into
    days, never individual offers. Nothing is subtracted, which avoids floating-point cancellation error.
    """
    changes = price_history.filter(
        col("valid_from") < instant(last_day + timedelta(days=1))
    )
    intervals = chain_versions(*get_offer_versions(changes)).withColumns(
        {
            "first": greatest(col("valid_from").cast("date"), lit(first_day)),
            "last": coalesce(date_sub(col("valid_to").cast("date"), 1), lit(last_day)),
        }
    )
    in_stock = col("quantity") > 0
    metrics = {
        "offers": lit(1),
        "in_stock_offers": when(in_stock, 1).otherwise(0),
        "units": when(in_stock, col("quantity")).otherwise(0),
        "stock_value": when(is_buyable(), col("price") * col("quantity")).otherwise(
            0.0
        ),
    }
    return (
        intervals.filter("first <= last")
        .groupBy("distributor", "first", "last")
        .agg(*(F.sum(metric).alias(name) for name, metric in metrics.items()))
        .withColumn("day", explode(sequence(unix_date("first"), unix_date("last"))))
        .groupBy("distributor", date_from_unix_date("day").alias("stock_date"))
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each period in which an offer was out of stock, and the restock that ended it."""
    return find_stockout_periods(read_table(spark, data_dir, "price_history"))


def daily_stock_value(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 6, 30),
) -> DataFrame:
    """Derive each distributor's daily offer counts, stock and stock value from the price history."""
    return compute_end_of_day_stock(
        read_table(spark, data_dir, "price_history"), first_day, last_day
    )
