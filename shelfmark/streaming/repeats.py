"""Deduplication without a watermark, using either streaming state or a stored table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit

from shelfmark.functions.times import instant
from shelfmark.operators.keyed import union_by_name
from shelfmark.sources.tables import Table


def track_arrivals(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream by key for update mode, setting `is_new` for keys not seen in earlier batches.

    Unlike a streaming `dropDuplicates`, this aggregates before the shuffle, so a heavily duplicated key
    doesn't overload one task. In a stream, `current_timestamp` is fixed per batch and stable across retries.
    """
    timestamped = stream.withColumn("_arrived", current_timestamp())
    is_new = (F.min("_arrived") == F.max("_arrived")).alias("is_new")
    return timestamped.groupBy(*keys).agg(is_new, *aggregates)


def build_time_range_filter(batch: DataFrame) -> Column:
    """Build a predicate for the batch's `updated_on` range, with literal bounds to allow file pruning."""
    min_ts, max_ts = batch.agg(F.min("updated_on"), F.max("updated_on")).first()
    return (
        col("updated_on").between(instant(min_ts), instant(max_ts))
        if min_ts
        else lit(False)
    )


def find_new_rows(df: DataFrame, table: Table, range_filter: Column) -> DataFrame:
    """Return the distinct rows of `df` not already in `table`. `range_filter` must cover all possible matches."""
    combined = union_by_name(
        df, table.read().filter(range_filter).withColumn("_stored", lit(True))
    )
    stored_counts = combined.groupBy(*table.schema.names).agg(
        count("_stored").alias("_stored")
    )
    return stored_counts.filter("_stored = 0")
