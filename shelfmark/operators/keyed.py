"""Grouping and join helpers for nullable, potentially skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    equal_null,
    explode,
    least,
    lit,
    sequence,
    struct,
)

from shelfmark import settings
from shelfmark.functions.values import all_of

COPIES_PER_TASK = 100_000


def gather(rows: DataFrame, keys: Sequence[str], total: int) -> DataFrame:
    """Repartition by key, with enough partitions for operators that hold `total` rows in memory.

    The session's shuffle partition count does not scale with the data, and AQE coalesces partitions
    by compressed size, which is a small fraction of the memory that sorts and hash tables need.
    """
    spark = rows.sparkSession
    min_partitions = math.ceil(total / settings.TASK_ROWS.of(spark))
    if min_partitions <= 1:
        return rows.repartition(*keys)
    cores = spark.sparkContext.defaultParallelism
    return rows.repartition(math.ceil(min_partitions / cores) * cores, *keys)


def max_per_key(
    rows: DataFrame, keys: Sequence[str], rank: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key with its greatest tuple of `rank` columns; nulls sort lowest.

    Unlike a ranking window, this aggregate shuffles only one row per key and task.
    """
    aggregated = rows.groupBy(*keys).agg(
        F.max(struct(*rank)).alias("_best"), *aggregates
    )
    return aggregated.select(*keys, "_best.*", *aggregated.columns[len(keys) + 1 :])


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Perform an inner or left (outer, semi, anti) equi-join with null-safe key equality.

    A null-safe join never shares its partitioning with an upstream or downstream aggregate. Both sides
    therefore read directly from a shuffle, which lets AQE split skewed partitions.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        equal_null(key, alias) for key, alias in right_aliases.items()
    )
    if condition is not None:
        join_condition &= condition
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def union_by_name(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Grouping the union acts as a full outer join with partial aggregation before its only shuffle.
    """
    for other in others:
        first = first.unionByName(other, allowMissingColumns=True)
    return first


def repeat_rows(rows: DataFrame, copies: str, keys: Sequence[str] = ()) -> DataFrame:
    """Replicate each row by the count in its `copies` column, partitioning chunks by `keys` or all columns."""
    start, count = col("_start"), col(copies)
    chunks = (
        rows.filter(count > 0)
        .withColumn(
            "_start", explode(sequence(lit(0), count - 1, lit(COPIES_PER_TASK)))
        )
        .repartition(*(keys or rows.columns), "_start")
    )
    copy_indices = sequence(start, least(count, start + COPIES_PER_TASK) - 1)
    return chunks.withColumn("_copy", explode(copy_indices)).drop(
        "_start", "_copy", copies
    )


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column while preventing Catalyst from inlining it into downstream filters."""
    return rows.withColumn(name, explode(array(value)))
