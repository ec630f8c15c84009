"""Slot assignment for pivoting a column of any cardinality.

A regular pivot requires low cardinality. Here each distinct value maps to a `slot` in a `tile` of
bounded width, giving one column per slot and one row per tile. A few dozen distributors fit in one tile.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, monotonically_increasing_id

from shelfmark import settings
from shelfmark.operators.keyed import null_safe_join
from shelfmark.schemas import LONG, columns
from shelfmark.session import create_local_df, materialize

VALUES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Slots:
    """Pivot layout: `places` maps each distinct `column` value to a `tile` and a `slot` in [0, `width`)."""

    column: str
    places: DataFrame
    width: int
    single_tile: bool

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Slots":
        width = settings.SLOT_COLUMNS.of(df.sparkSession)
        distinct_df = df.select(column).distinct()
        head_rows = distinct_df.limit(width + 1).collect()
        single_tile = len(head_rows) <= width
        if single_tile:
            width = max(len(head_rows), 1)
            records = (
                {column: row[0], "number": index} for index, row in enumerate(head_rows)
            )
            indexed_df = create_local_df(
                df.sparkSession, records, columns(distinct_df.schema, number=LONG)
            )
        else:
            repartitioned_df = distinct_df.repartition(
                math.ceil(distinct_df.count() / VALUES_PER_TASK), column
            )
            indexed_df = materialize(
                repartitioned_df.withColumn("number", monotonically_increasing_id()),
                "slots",
            )
        mapping_df = indexed_df.selectExpr(
            f"`{column}`",
            f"number DIV {width} AS tile",
            f"INT(number % {width}) AS slot",
        )
        return cls(
            column,
            broadcast(mapping_df) if single_tile else mapping_df,
            width,
            single_tile,
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the `tile` and `slot` columns."""
        return null_safe_join(df, self.places, [self.column])
