"""Data quality checks on price loads. A load is one (distributor, updated_on) group of raw prices."""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from shelfmark.functions.values import any_of, has_product_key, is_true, usable_price
from shelfmark.operators.intervals import SkewedIntervalKeys
from shelfmark.operators.keyed import union_by_name
from shelfmark.operators.skew import HotKeys, broadcast_or_skew_join, skew_join
from shelfmark.operators.timeline import Timeline, sum_before
from shelfmark.operators.versions import OFFER_VALUES, has_period, period_end
from shelfmark.schemas import OFFER_KEY, PRICE_LIST_SCHEMA, PRICE_LOAD_KEY, PRODUCT_KEY
from shelfmark.session import materialize
from shelfmark.sources.warehouse import read_table


def score_loads(prices: DataFrame, lookback: int = 4) -> DataFrame:
    """Count quality issues per load and compare its size with the median of the prior `lookback` loads."""

    def has_conflicting_values(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    count_conditions = {
        "row_count": lit(True),
        "keyless_rows": ~has_product_key(),
        "bad_price_rows": ~is_true(usable_price()),
        "bad_quantity_rows": ~is_true(col("quantity") >= 0),
    }
    per_key = HotKeys(prices, [*PRICE_LOAD_KEY, *PRODUCT_KEY]).group(
        prices,
        [],
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        any_of(has_conflicting_values(name) for name in OFFER_VALUES).alias(
            "is_conflicting"
        ),
    )
    loads = per_key.groupBy(*PRICE_LOAD_KEY).agg(
        *(F.sum(name).alias(name) for name in count_conditions),
        count_if("is_conflicting").alias("conflicting_keys"),
    )
    # The window runs over one row per load, regardless of the size of the price lists.
    lookback_window = (
        Window.partitionBy("distributor")
        .orderBy("updated_on")
        .rowsBetween(-lookback, -1)
    )
    prior_row_counts = sort_array(collect_list("row_count").over(lookback_window))
    median = "(get(lengths, INT((size(lengths) - 1) / 2)) + get(lengths, INT(size(lengths) / 2))) / 2"
    return (
        loads.withColumn("lengths", prior_row_counts)
        .withColumn("usual_rows", expr(median))
        .withColumn("is_short", is_true(expr("row_count < usual_rows / 2")))
        .drop("lengths")
    )


def row_hash(seed: int) -> Column:
    """Hash a price list row. `xxhash64` skips nulls, so a null flag is included for each column."""
    null_flags = (isnull(name) for name in PRICE_LIST_SCHEMA.names)
    return xxhash64(lit(seed), *null_flags, *PRICE_LIST_SCHEMA.names)


def repeated_loads(prices: DataFrame) -> DataFrame:
    """Find loads that exactly duplicate an earlier load, including how often each row occurs.

    Checksums (sums of row hashes) identify candidates in one scan without shuffling the raw rows. Only
    the candidates are compared row by row. On a checksum collision, the search retries with a new seed.
    """
    for seed in count():
        candidates = materialize(
            _find_loads_with_equal_checksums(prices, seed), "repeated-loads"
        )
        if _find_mismatched_rows(prices, candidates).isEmpty():
            return candidates


def _find_loads_with_equal_checksums(prices: DataFrame, seed: int) -> DataFrame:
    loads = prices.groupBy(*PRICE_LOAD_KEY).agg(
        F.count("*").alias("row_count"),
        F.sum(row_hash(seed).cast("decimal(28,0)")).alias("hash_sum"),
    )
    checksum_window = Window.partitionBy("distributor", "row_count", "hash_sum")
    return loads.select(
        *PRICE_LOAD_KEY,
        F.min("updated_on").over(checksum_window).alias("first_loaded_at"),
        "row_count",
    ).filter("updated_on > first_loaded_at")


def _find_mismatched_rows(prices: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find rows whose counts differ between a candidate duplicate load and the earlier load it matches."""
    signed_loads = candidates.selectExpr(
        "distributor",
        "updated_on AS suspect",
        "stack(2, updated_on, 1, first_loaded_at, -1) AS (updated_on, sign)",
    )
    return (
        broadcast_or_skew_join(prices, signed_loads, PRICE_LOAD_KEY, "inner")
        .groupBy("distributor", "suspect", *PRICE_LIST_SCHEMA.names)
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus <> 0")
    )


def reconcile(prices: DataFrame, history: DataFrame) -> DataFrame:
    """Count each load's rows that match, differ from or are missing from the history as of load time."""
    periods = history.filter(has_period()).withColumn("valid_to", period_end())
    counts = []
    if skewed_keys := SkewedIntervalKeys(periods, OFFER_KEY):
        (prices, periods), skewed_inputs = skewed_keys.split(prices, periods)
        counts.append(_count_within_periods(*skewed_inputs, [*OFFER_KEY], "covered"))
        counts.append(
            _count_within_periods(
                *skewed_inputs, [*OFFER_KEY, *OFFER_VALUES], "matched"
            ).drop("rows")
        )
    counts.append(_compare_with_each_period(prices, periods))
    totals = union_by_name(*counts).groupBy(*PRICE_LOAD_KEY)
    return totals.agg(
        F.sum("matched").alias("matched_rows"),
        (F.sum("covered") - F.sum("matched")).alias("differing_rows"),
        (F.sum("rows") - F.sum("covered")).alias("missing_rows"),
    )


def _compare_with_each_period(prices: DataFrame, periods: DataFrame) -> DataFrame:
    """Flag each price row as `covered` if it falls in a period, and `matched` if the values also match.

    Used for offers with few periods.
    """
    period = struct("valid_from", "valid_to", *OFFER_VALUES)
    per_offer = periods.groupBy(*OFFER_KEY).agg(collect_list(period).alias("periods"))
    match_expr = """array_max(transform(periods, p -> IF(
        p.valid_from <= updated_on AND (p.valid_to IS NULL OR updated_on < p.valid_to),
        p.price <=> price AND p.quantity <=> quantity,
        NULL
    )))"""
    compared = skew_join(prices, per_offer, OFFER_KEY).withColumn(
        "agrees", expr(match_expr)
    )
    return compared.selectExpr(
        *PRICE_LOAD_KEY,
        "1 AS rows",
        "INT(agrees IS NOT NULL) AS covered",
        "INT(agrees IS TRUE) AS matched",
    )


def _count_within_periods(
    prices: DataFrame, periods: DataFrame, keys: list[str], name: str
) -> DataFrame:
    """Count each load's rows that fall in a period, using a running count of open periods.

    Used for keys with many periods.
    """
    bounds = periods.selectExpr(
        *keys, "stack(2, valid_from, 1, valid_to, -1) AS (updated_on, opened)"
    )
    events = union_by_name(
        bounds.filter(isnotnull("updated_on")),
        prices.select(*keys, "updated_on", lit(0).alias("opened")),
    )
    per_timestamp = events.groupBy(*keys, "updated_on").agg(
        F.sum("opened").alias("opened"), count_if(col("opened") == 0).alias("rows")
    )
    running_counts = Timeline(events, keys, "updated_on").scan(
        per_timestamp, open_before=sum_before("opened")
    )
    rows_in_period = expr("IF(open_before + opened > 0, rows, 0)")
    loads = running_counts.filter("rows > 0").groupBy(*PRICE_LOAD_KEY)
    return loads.agg(F.sum("rows").alias("rows"), F.sum(rows_in_period).alias(name))


def price_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each price load for missing keys, invalid values, conflicts and a low row count."""
    return score_loads(read_table(spark, data_dir, "raw_prices"))


def repeated_price_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price loads that duplicate the content of an earlier load."""
    return repeated_loads(read_table(spark, data_dir, "raw_prices"))


def raw_history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each raw price load against the price history as of its load time."""
    return reconcile(
        read_table(spark, data_dir, "raw_prices"),
        read_table(spark, data_dir, "price_history"),
    )
