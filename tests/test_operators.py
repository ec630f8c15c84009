"""Tests for the generic operators against brute-force results, with and without hot keys."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, to_json

from shelfmark import settings
from shelfmark.operators import intervals, keyed
from shelfmark.operators.graph import connected_components, resolve_pointer_chains
from shelfmark.operators.json_tree import flatten_json, nesting_depth
from shelfmark.operators.skew import HotKeys, broadcast_or_skew_join, skew_join
from shelfmark.operators.slots import Slots
from shelfmark.operators.timeline import (
    Timeline,
    next_value,
    max_before,
    previous_non_null,
    sum_before,
)
from tests.support import assert_rows, create_df, get_physical_plan, count_rows_per_task


def at(seconds):
    return (
        None
        if seconds is None
        else datetime(2024, 3, 10, 2) + timedelta(seconds=seconds)
    )


def make_skewed_keys(rng, count):
    return [rng.choice(["hot", None, str(rng.randrange(100))]) for _ in range(count)]


@pytest.mark.parametrize("task_rows", [40, 10_000])
def test_timeline_window_functions_match_brute_force(spark, configure, task_rows):
    configure({settings.HOT_KEY_ROWS.key: task_rows})
    rng = random.Random(1)
    rows = [
        (
            key,
            at(second),
            (
                None
                if 300 < second < 800
                else rng.choice([None, rng.randrange(second + 1)])
            ),
        )
        for second, key in enumerate(make_skewed_keys(rng, 1200))
    ]
    source_df = create_df(spark, "key STRING, time TIMESTAMP_NTZ, amount LONG", rows)
    timeline = Timeline(source_df, ["key"], "time")
    assert (len(timeline.cuts) > 10) == (task_rows == 40)

    expected = []
    for key, time, amount in rows:
        preceding = [a for k, t, a in rows if k == key and t < time and a is not None]
        next_time = min((t for k, t, _ in rows if k == key and t > time), default=None)
        last = preceding[-1] if preceding else None
        expected.append(
            (
                key,
                time,
                amount,
                last,
                max(preceding, default=None),
                sum(preceding),
                next_time,
            )
        )
    result_df = timeline.scan(
        source_df,
        last=previous_non_null("amount"),
        greatest=max_before("amount"),
        total=sum_before("amount"),
        next=next_value("time"),
    )
    assert_rows(result_df, expected)


def test_timeline_splits_hot_key_across_partitions(spark, configure):
    configure({settings.HOT_KEY_ROWS.key: 500, "spark.sql.adaptive.enabled": False})
    df = create_df(
        spark, "key STRING, time TIMESTAMP_NTZ", [("hot", at(n)) for n in range(20_000)]
    )
    result_df = Timeline(df, ["key"], "time").scan(df, next=next_value("time"))
    partition_counts = (
        result_df.groupBy(spark_partition_id()).agg(F.count("next")).collect()
    )
    assert sum(count for _, count in partition_counts) == 19_999
    assert max(count for _, count in partition_counts) < 7_000


def test_timeline_task_count_scales_with_row_count(spark, configure):
    configure({settings.TASK_ROWS.key: 100})
    rows = [(str(n // 2), at(n), n) for n in range(2000)]
    source_df = create_df(spark, "key STRING, time TIMESTAMP_NTZ, amount LONG", rows)
    timeline = Timeline(source_df, ["key"], "time")
    result_df = timeline.scan(
        timeline.greatest(source_df, ["amount"]), last=previous_non_null("amount")
    )
    assert_rows(
        result_df, [(key, time, n, n - 1 if n % 2 else None) for key, time, n in rows]
    )
    assert max(count_rows_per_task(result_df)) <= 2 * 100


def test_hot_key_with_few_distinct_timestamps_is_not_split(spark, configure):
    configure({settings.HOT_KEY_ROWS.key: 100})
    rows = [("hot", at(n % 30), n) for n in range(3000)] + [
        (str(n), at(n), n) for n in range(50)
    ]
    source_df = create_df(spark, "key STRING, time TIMESTAMP_NTZ, amount LONG", rows)
    timeline = Timeline(source_df, ["key"], "time")
    assert (len(timeline.hot_keys), timeline.cuts) == (1, [])
    assert_rows(timeline.greatest(source_df, ["amount"]), rows[2970:])


def test_skew_join_uses_broadcast_for_hot_keys(spark, configure):
    configure(
        {settings.HOT_KEY_ROWS.key: 100, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    keys = make_skewed_keys(random.Random(1), 900)
    labels = {key: f"label {key}" for key in ["hot", None, "1", "2"]}
    df = create_df(spark, "key STRING", [(key,) for key in keys])
    assert len(HotKeys(df, ["key"]).probes) == 2
    joined_df = skew_join(
        df, create_df(spark, "key STRING, label STRING", labels.items()), ["key"]
    )
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)
    assert_rows(joined_df, [(key, labels.get(key)) for key in keys])


def test_many_hot_keys_are_salted_when_lookup_is_too_large_to_broadcast(
    spark, configure, tiny_thresholds
):
    configure(
        {settings.BROADCAST_BYTES.key: 1000, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    df = spark.range(3000, numPartitions=7).selectExpr("id % 300 AS key")
    assert len(HotKeys(df, ["key"]).probes) == 300
    joined_df = broadcast_or_skew_join(
        df, spark.range(299).selectExpr("id AS key", "-id AS label"), ["key"]
    )
    assert "Broadcast" not in get_physical_plan(
        joined_df
    ) and "_hot_salt" in get_physical_plan(joined_df)
    assert_rows(
        joined_df, [(key, -key if key < 299 else None) for key in range(300)] * 10
    )


def test_rows_are_repeated_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(keyed, "COPIES_PER_TASK", 4)
    counts = [("none", 0), ("one", 1), ("even", 8), (None, 9)]
    repeated_df = keyed.repeat_rows(
        create_df(spark, "name STRING, copies LONG", counts), "copies"
    )
    assert_rows(
        repeated_df, [(name,) for name, copies in counts for _ in range(copies)]
    )


@pytest.mark.parametrize("salted", [False, True])
def test_range_join_handles_intervals_of_any_length(spark, monkeypatch, salted):
    monkeypatch.setattr(intervals, "POINTS_PER_GROUP", 5)
    rng = random.Random(1)
    points = [
        (rng.choice(["a", None]), rng.randrange(-300, 300)) for _ in range(200)
    ] + [("a", 0)] * 30
    ranges = [
        (rng.choice(["a", None]), start, None if length is None else start + length)
        for start in range(-300, 300, 20)
        for length in (-1, 0, 15, 16, 255, 10**17, None)
    ]
    joined_df = intervals.range_join(
        create_df(spark, "key STRING, at LONG", points),
        create_df(spark, "key STRING, first LONG, last LONG", ranges),
        ["key"],
        *map(col, ("at", "first", "last")),
        salted=salted,
    )
    expected = [
        (key, point, start, end)
        for key, point in points
        for range_key, start, end in ranges
        if key == range_key and start <= point and (end is None or point <= end)
    ]
    assert_rows(joined_df, expected)


def test_each_distinct_value_is_assigned_unique_slot(spark, configure):
    configure({settings.SLOT_COLUMNS.key: 4})
    slots = Slots.of(
        create_df(spark, "name STRING", [(n,) for n in [None, *"abcdefghi"] * 2]),
        "name",
    )
    assignments = {(row.tile, row.slot) for row in slots.places.collect()}
    assert not slots.single_tile
    assert len(assignments) == 10 and {slot for _, slot in assignments} == {0, 1, 2, 3}


def test_connected_components_handles_long_paths_stars_and_cycles(spark):
    nodes = random.Random(1).sample(range(10_000), 700)
    path = nodes[:300]
    star = nodes[300:650]
    cycle = nodes[650:]
    edges = [
        *zip(path, path[1:]),
        *((star[0], n) for n in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    expected = [
        (n, min(component))
        for component in (path, star, cycle)
        for n in component
        if n != min(component)
    ]
    assert_rows(
        connected_components(create_df(spark, "node LONG, other LONG", edges * 2)),
        expected,
    )


def test_pointer_chains_resolve_to_terminal_node_or_null_on_cycle(spark):
    chain = [("a", n, n + 1) for n in range(100)]
    cyclic_chains = [("b", n, n + 1) for n in range(20)] + [
        ("b", 20, 14),
        ("b", 50, 50),
    ]
    pointers_df = create_df(
        spark, "scope STRING, node LONG, target LONG", chain + cyclic_chains
    )
    assert_rows(
        resolve_pointer_chains(pointers_df, ["scope"]),
        [("a", n, 100, 99, 100 - n) for n in range(100)]
        + [("b", n, None, None, None) for _, n, _ in cyclic_chains],
    )


def test_json_is_flattened_at_any_depth(spark):
    nested_json = '{"a":[' * 10 + '"]]"' + "]}" * 10
    df = create_df(
        spark,
        "id INT, text STRING",
        [(1, nested_json), (2, "[[[[1"), (3, "7"), (4, None)],
    )
    assert nesting_depth(df, "text") == 20
    leaves_df = flatten_json(df, "text", 20).select(
        "id", "path", "json_type", to_json("value")
    )
    assert_rows(leaves_df, [(1, "/a/0" * 10, "string", '"]]"'), (3, "", "number", "7")])
