"""Pack rows into structs so that operators can pass them through regardless of column names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    lit,
    min_by,
    struct,
    xxhash64,
)

from shelfmark.operators.keyed import repeat_rows
from shelfmark.operators.skew import broadcast_or_skew_join


def pack_rows(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Pack each row into a `row` struct, alongside a `row_hash` of its content and any extra columns."""
    row = struct("*")
    return df.select(
        row.alias("row"), xxhash64(row.cast("string")).alias("row_hash"), *extra_cols
    )


def resample_packed_rows(
    packed_df: DataFrame, plan_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Resample the output of `pack_rows` to the planned row count for each key, then unpack it.

    `plan_df` gives each key's current count (`rows`) and target count (`copies`). The output rows are
    copies of the key's row with the smallest hash. Rows whose key is not in the plan are left unchanged.
    """
    joined_df = broadcast_or_skew_join(
        packed_df, plan_df.filter("rows > 1 OR copies <> 1"), keys
    ).fillna({"rows": 1, "copies": 1})
    single_row_df = joined_df.filter("rows = 1").select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    )
    deduplicated_df = (
        joined_df.filter("rows > 1")
        .groupBy(*keys, "copies")
        .agg(min_by("row", "row_hash").alias("row"))
    )
    return (
        single_row_df.select("row")
        .union(repeat_rows(deduplicated_df, "copies", keys).select("row"))
        .select("row.*")
    )
