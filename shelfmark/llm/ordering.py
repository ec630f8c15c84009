"""Global sorting and cumulative sums without moving the whole table to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from shelfmark.session import materialize

# `monotonically_increasing_id` stores the row number in these low bits and the partition ID above them.
_ROW_BITS = 33


def range_partition_and_sort(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Sort rows within and across partitions, spreading large groups of ties over several partitions."""
    partitioned_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *sort_cols, "_origin"
    )
    return partitioned_df.sortWithinPartitions(*sort_cols).drop("_origin")


def with_offsets(
    df: DataFrame, sort_cols: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Add `offset`: the sum of `weight_col` over all preceding rows, or their count if no weight is given.

    The sorted rows are materialized, and only one total per shuffle partition is gathered and broadcast.
    """
    numbered_df = range_partition_and_sort(df, sort_cols).withColumn(
        "_row", monotonically_increasing_id()
    )
    sorted_df = materialize(numbered_df, "sorted").withColumn(
        "_range", shiftright("_row", _ROW_BITS)
    )
    if weight_col:
        weight = col(weight_col)
        local_offset = (
            F.sum(weight).over(Window.partitionBy("_range").orderBy("_row")) - weight
        )
    else:
        weight = lit(1)
        local_offset = col("_row") % (1 << _ROW_BITS)
    totals_df = sorted_df.groupBy("_range").agg(F.sum(weight).alias("total"))
    base_offsets_df = totals_df.selectExpr(
        "_range", "sum(total) OVER (ORDER BY _range) - total AS _base"
    )
    joined_df = sorted_df.join(broadcast(base_offsets_df), "_range")
    return joined_df.select(*df.columns, (col("_base") + local_offset).alias("offset"))
