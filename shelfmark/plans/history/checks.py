"""Data quality checks for the history tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    lit,
    when,
)

from shelfmark.functions.times import epoch_micros
from shelfmark.functions.values import is_true
from shelfmark.operators.intervals import as_of_join
from shelfmark.operators.keyed import union_by_name
from shelfmark.operators.skew import broadcast_or_skew_join
from shelfmark.operators.timeline import (
    Timeline,
    max_before,
    previous_non_null,
    sum_before,
)
from shelfmark.operators.versions import get_product_versions, was_valid
from shelfmark.schemas import OFFER_KEY, PRODUCT_KEY
from shelfmark.session import materialize
from shelfmark.sources.warehouse import read_table

HISTORY_KEYS = {"price_history": OFFER_KEY, "product_history": PRODUCT_KEY}

_UNBOUNDED_END = 2**62


def repeated_keys(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate primary keys, where the primary key is the business key plus `valid_from`."""
    return (
        history.groupBy(*keys, "valid_from")
        .agg(
            count("*").alias("row_count"), count_if("is_current").alias("current_rows")
        )
        .filter("row_count > 1")
    )


def broken_chains(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with gaps or overlaps between consecutive rows, or without exactly one current row.

    Rows sharing a `valid_from` are aggregated rather than sorted: all but the one that ends last have a
    successor with the same start. Only the latest end is compared with the next start. Rows that were
    never valid have no end and are excluded from the gap and overlap checks.
    """
    end = when(col("is_current"), _UNBOUNDED_END).otherwise(epoch_micros("valid_to"))
    timeline = Timeline(history, keys, "valid_from")
    grouped_by_start = timeline.group(
        history.withColumns({"start": epoch_micros("valid_from"), "end": end}),
        count_if("is_current").alias("current_rows"),
        expr("count_if(end < start) AS ends_before"),
        expr("count_if(end > start) AS ends_after"),
        F.min("start").alias("start"),
        F.max("end").alias("last_end"),
    )
    with_previous_end = timeline.scan(
        grouped_by_start, end_before=previous_non_null("last_end")
    )

    def flag_if(condition: str) -> Column:
        return (isnotnull("last_end") & is_true(expr(condition))).cast("long")

    gaps = (
        col("ends_before") - flag_if("last_end < start") + flag_if("end_before < start")
    )
    overlaps = (
        col("ends_after") - flag_if("last_end > start") + flag_if("end_before > start")
    )
    return (
        with_previous_end.groupBy(*keys)
        .agg(
            F.sum("current_rows").alias("current_rows"),
            F.sum(gaps).alias("gap_count"),
            F.sum(overlaps).alias("overlap_count"),
        )
        .filter("current_rows <> 1 OR gap_count > 0 OR overlap_count > 0")
    )


def find_late_overwrites(product_history: DataFrame) -> DataFrame:
    """Return product versions whose event time is earlier than that of a previously loaded version."""
    versions, timeline = get_product_versions(
        product_history.filter(was_valid()), rank=["updated_on", "is_current"]
    )
    return (
        timeline.scan(versions, newest_seen=max_before("updated_on"))
        .filter("updated_on < newest_seen")
        .select(*PRODUCT_KEY, "valid_from", "updated_on", "newest_seen", "is_current")
    )


def unlisted_offers(
    history: DataFrame, raw_prices: DataFrame, min_missed_loads: int = 2
) -> DataFrame:
    """Return current offers missing from at least the last `min_missed_loads` loads of their distributor."""
    offer_timestamps = union_by_name(
        history.filter("is_current").select(*OFFER_KEY, "valid_from"),
        raw_prices.select(*OFFER_KEY, "updated_on"),
    )
    current_offers = (
        offer_timestamps.groupBy(*OFFER_KEY)
        .agg(
            F.max("valid_from").alias("current_since"),
            F.max("updated_on").alias("last_listed"),
        )
        .filter(isnotnull("current_since"))
        .withColumn("last_seen", greatest("current_since", "last_listed"))
    )
    loads = materialize(
        raw_prices.select("distributor", "updated_on").distinct(), "loads"
    )
    numbered_loads = Timeline(loads, ["distributor"], "updated_on").scan(
        loads, loads_before=sum_before(lit(1))
    )
    load_stats = loads.groupBy("distributor").agg(
        count("*").alias("loads"), F.max("updated_on").alias("last_load")
    )
    candidates = broadcast_or_skew_join(
        current_offers, load_stats, ["distributor"], "inner"
    ).filter("last_seen < last_load")
    candidates = materialize(candidates, "unlisted-offers")
    return (
        as_of_join(
            candidates,
            numbered_loads,
            ["distributor"],
            at="last_seen",
            since="updated_on",
        )
        .withColumn("missed_loads", expr("loads - coalesce(loads_before + 1, 0)"))
        .filter(col("missed_loads") >= min_missed_loads)
        .select(*OFFER_KEY, "current_since", "last_listed", "missed_loads")
    )


def _check_both_histories(
    spark: SparkSession,
    data_dir: str,
    check: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    return union_by_name(
        *(
            check(read_table(spark, data_dir, name), keys).select(
                lit(name).alias("history"), "*"
            )
            for name, keys in HISTORY_KEYS.items()
        )
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the declared but unenforced primary keys of both history tables."""
    return _check_both_histories(spark, data_dir, repeated_keys)


def history_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys in either history table with gaps or overlaps, or without exactly one current row."""
    return _check_both_histories(spark, data_dir, broken_chains)


def late_product_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product versions where a late-arriving record overwrote newer data."""
    return find_late_overwrites(read_table(spark, data_dir, "product_history"))


def stale_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offers that are current only because merges never delete."""
    return unlisted_offers(
        read_table(spark, data_dir, "price_history"),
        read_table(spark, data_dir, "raw_prices"),
    )
