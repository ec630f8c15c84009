"""Tests for sharding against a reference that walks the hash ring one key at a time."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from shelfmark.llm.corpus import document_shards
from shelfmark.llm.sharding import Ring, assign_shards
from tests.llm.corpora import create_text_df, with_clashing_columns
from tests.support import assert_rows, create_df


def assert_balanced_without_gaps(rows, num_shards):
    loads = Counter(row.shard for row in rows)
    assert max(loads.values()) - min(loads[shard] for shard in range(num_shards)) <= 1
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot) for shard in range(num_shards) for slot in range(loads[shard])
    ]


def test_overflowing_keys_move_to_next_ring_node(spark):
    keys_df = spark.range(500).toDF("doc_id")
    ring = Ring.of(5, 4)
    hashes = keys_df.select(xxhash64("doc_id"), "doc_id").collect()
    queue = [(int(ring.arcs(key_hash)), key) for key_hash, key in sorted(hashes)]
    expected = []
    loads = Counter()
    while queue:
        node, key = queue.pop(0)
        shard = int(ring.owners[node % 20])
        if loads[shard] < 100:
            expected.append((key, shard, loads[shard]))
            loads[shard] += 1
        else:
            queue.append((node + 1, key))
    assert_rows(assign_shards(keys_df.repartition(3), 5, virtual_nodes=4), expected)


@pytest.mark.parametrize("slack, most_moved", [(0, 0.2), (0.25, 0.14)])
def test_adding_shard_reassigns_few_keys(spark, slack, most_moved):
    keys_df = spark.range(20_000).toDF("doc_id")
    before, after = (
        np.array(sorted(assign_shards(keys_df, n, slack=slack).collect()))[:, 1]
        for n in (8, 9)
    )
    assert (before != after).mean() < most_moved
    assert np.bincount(before).max() <= 2500 * (1 + slack)


def test_balances_shards_with_skewed_keys_and_edge_case_rows(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = (
        [(None, None)] * 300
        + [(1, "copy")] * 200
        + [(2, ""), (2, "x" * 10**6), (3, None)]
    )
    docs_df = with_clashing_columns(
        create_df(spark, "doc_id BIGINT, text STRING", rows)
    )
    sharded_rows = assign_shards(docs_df, 8).collect()
    assert_balanced_without_gaps(sharded_rows, 8)
    assert_rows(
        [(row.doc_id, row.text) for row in sharded_rows if row.offset == "offset"], rows
    )


def test_handles_fewer_rows_than_shards(spark, tmp_path):
    create_text_df(spark, [None, "é", "abc"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    sharded_df = document_shards(spark, str(tmp_path))
    assert_balanced_without_gaps(sharded_df.collect(), 8)
    expected = [
        (0, 1, 0, "rows", None),
        (1, 3, 235179326, "rows", None),
        (2, 4, 891568578, "rows", None),
    ]
    assert_rows(sharded_df.drop("shard", "slot"), expected)
    assert assign_shards(create_text_df(spark, []), 8).isEmpty()
