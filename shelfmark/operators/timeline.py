"""Skew-aware window functions over each key's time-ordered rows.

A window sends all rows of a key to one task. `Timeline` first detects keys with too many distinct
timestamps for a single task. If there are none, all windows share one shuffle and one sort.
Otherwise it splits those keys into segments, evaluates the window per segment and propagates one
summary row per segment across the boundaries. Both plans produce the same result.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    coalesce,
    col,
    from_json,
    get,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from shelfmark.functions.values import as_column
from shelfmark.operators.keyed import max_per_key, null_safe_join, union_by_name
from shelfmark.operators.skew import (
    SAMPLES_PER_HOT_KEY,
    HotKeys,
    has_key_hash,
    key_hash,
)
from shelfmark.session import materialize


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation over a key's rows that can be evaluated in segments.

    `window` evaluates it over ordered values, `summary` aggregates a segment into the single value
    other segments need, and `combine` merges the within-segment and cross-segment results.
    """

    value: Column
    window: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows_frame(window_spec: WindowSpec) -> WindowSpec:
    return window_spec.rowsBetween(Window.unboundedPreceding, -1)


def previous_non_null(value: Column | str) -> WindowMeasure:
    """Return a measure for the last non-null value before the current row."""
    return WindowMeasure(
        as_column(value),
        window=lambda value, spec: last(value, ignorenulls=True).over(
            _preceding_rows_frame(spec)
        ),
        summary=lambda value, sort_key: max_by(
            value, when(value.isNotNull(), sort_key)
        ),
        combine=coalesce,
    )


def next_value(value: Column | str) -> WindowMeasure:
    """Return a measure for the next row's value. Values must not be null."""
    return WindowMeasure(
        as_column(value),
        window=lambda value, spec: lead(value).over(spec),
        summary=min_by,
        combine=coalesce,
    )


def max_before(value: Column | str) -> WindowMeasure:
    return WindowMeasure(
        as_column(value),
        window=lambda value, spec: F.max(value).over(_preceding_rows_frame(spec)),
        summary=lambda value, sort_key: F.max(value),
        combine=F.greatest,
    )


def sum_before(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum of all preceding rows, or 0 if there are none."""
    return WindowMeasure(
        as_column(value),
        window=lambda value, spec: zeroifnull(
            F.sum(value).over(_preceding_rows_frame(spec))
        ),
        summary=lambda value, sort_key: F.sum(value),
        combine=lambda segment_sum, offset: segment_sum + zeroifnull(offset),
    )


class Timeline:
    """Execution plan for time-ordered windows over rows derived from one materialized `source` table."""

    def __init__(self, source: DataFrame, keys: Sequence[str], time: str):
        self.keys = list(keys)
        self.time = time
        self._hot = hot_keys = HotKeys(source, keys, time)
        self.hot_keys = list(hot_keys.probes)
        self.cuts = self._find_cuts(source, hot_keys)

    def group(self, rows: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate by key and time. Without hot keys, subsequent windows reuse this shuffle."""
        aggregated_df = self._hot.group(rows, [self.time], *aggregates)
        return (
            self._hot.gather(aggregated_df)
            if self.hot_keys and not self.cuts
            else aggregated_df
        )

    def greatest(
        self, rows: DataFrame, rank: Sequence[str], *tiebreakers: str
    ) -> DataFrame:
        """Keep the top-ranked row per key, time and `tiebreakers`, reducing hot keys before the shuffle."""
        dedup_keys = [*self.keys, self.time, *tiebreakers]
        if self.cuts:
            return max_per_key(rows, dedup_keys, rank)
        if self.hot_keys:
            is_hot = has_key_hash(self.keys, self.hot_keys)
            rows = union_by_name(
                rows.filter(~is_hot), max_per_key(rows.filter(is_hot), dedup_keys, rank)
            )
        return max_per_key(self._hot.gather(rows), dedup_keys, rank)

    def scan(
        self, rows: DataFrame, *tiebreakers: str, **measures: WindowMeasure
    ) -> DataFrame:
        """Add a column for each measure. Rows must be unique by key, time and `tiebreakers`."""
        order_cols = [self.time, *tiebreakers]
        if not self.cuts:
            return self._within(rows, self.keys, order_cols, measures)

        segment_key = [*self.keys, "_segment"]
        is_split_key = has_key_hash(self.keys, {key for key, _ in self.cuts})
        segmented_df = rows.withColumn("_segment", when(is_split_key, self._segment()))
        summary_df = (
            segmented_df.filter(is_split_key)
            .groupBy(*segment_key)
            .agg(
                *(
                    m.summary(m.value, struct(*order_cols)).alias(n)
                    for n, m in measures.items()
                )
            )
        )
        cross_segment_window = Window.partitionBy(*self.keys).orderBy("_segment")
        carryover_df = summary_df.select(
            *segment_key,
            *(
                m.window(col(n), cross_segment_window).alias(f"_carried_{n}")
                for n, m in measures.items()
            ),
        )
        windowed_df = self._within(
            self._hot.gather(segmented_df, "_segment"),
            segment_key,
            order_cols,
            measures,
        )
        joined_df = null_safe_join(
            windowed_df, materialize(carryover_df, "carried"), segment_key, "left"
        )
        combined_cols = {
            n: m.combine(col(n), col(f"_carried_{n}")) for n, m in measures.items()
        }
        return joined_df.withColumns(combined_cols).drop(
            "_segment", *(f"_carried_{n}" for n in measures)
        )

    @staticmethod
    def _within(
        rows: DataFrame,
        keys: list[str],
        order_cols: list[str],
        measures: dict[str, WindowMeasure],
    ) -> DataFrame:
        window_spec = Window.partitionBy(*keys).orderBy(*order_cols)
        return rows.withColumns(
            {name: m.window(m.value, window_spec) for name, m in measures.items()}
        )

    def _find_cuts(
        self, source: DataFrame, hot_keys: HotKeys
    ) -> list[tuple[int, datetime]]:
        """Return sorted (key hash, time) boundaries that split oversized keys into even segments.

        Most hot keys have many rows but few distinct timestamps, so distinct counts are only
        estimated for keys whose samples contain many.
        """
        sampled_times = {
            key: sorted(set(times)) for key, times in hot_keys.probes.items()
        }
        min_distinct_times = min(SAMPLES_PER_HOT_KEY, hot_keys.limit)
        candidate_keys = [
            key
            for key, times in sampled_times.items()
            if len(times) >= min_distinct_times
        ]
        if not candidate_keys:
            return []
        distinct_counts = (
            source.filter(has_key_hash(self.keys, candidate_keys))
            .groupBy(key_hash(self.keys))
            .agg(approx_count_distinct(self.time))
        )
        boundaries = []
        for key, distinct_count in distinct_counts.collect():
            stride = math.ceil(
                len(sampled_times[key]) * hot_keys.limit / distinct_count
            )
            boundaries += [(key, time) for time in sampled_times[key][stride::stride]]
        return sorted(boundaries)

    def _segment(self) -> Column:
        """Return the row's segment index, found by binary search in a literal array of boundaries."""
        boundaries = from_json(
            lit(
                json.dumps([{"key": key, "time": str(time)} for key, time in self.cuts])
            ),
            "array<struct<key:bigint,time:string>>",
        ).cast("array<struct<key:bigint,time:timestamp_ntz>>")
        search_key = struct(
            key_hash(self.keys).alias("key"), col(self.time).alias("time")
        )
        strides = [2**power for power in reversed(range(len(self.cuts).bit_length()))]
        return aggregate(
            lit(strides),
            lit(0),
            lambda index, stride: when(
                get(boundaries, index + stride - 1) <= search_key, index + stride
            ).otherwise(index),
        )
