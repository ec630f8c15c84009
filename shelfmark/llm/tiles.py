"""Prune candidate pairs of sets by size and parity bitmap, comparing them in tiles of bounded size.

Each member row has a `bucket`, a `node`, the `size` and `parity` of its set, and its currently known
connected `component`. Pruning never drops a pair that could meet the similarity threshold.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfmark.llm.tasks import map_batches
from shelfmark.operators.skew import broadcast_or_skew_join

# Approximate number of nodes per block. A tile compares two blocks of a bucket.
BLOCK_NODES = 512

# Minimum number of bits per set element in a parity bitmap.
PARITY_BITS = 4


def parity_map(elements: np.ndarray) -> bytes:
    """Build a bitmap of power-of-two length, with each bit set if an odd number of elements map to it.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference (Sandes et al., 2020).
    """
    num_bits = max(256, 1 << (PARITY_BITS * len(elements)).bit_length())
    return np.packbits(
        np.bincount(elements & num_bits - 1, minlength=num_bits) & 1
    ).tobytes()


def with_bucket_stats(members_df: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, with per-bucket statistics.

    `united` flags members of the bucket's largest component. `united_nodes` and `open_nodes` count the
    members inside and outside that component.
    """
    component_sizes_df = members_df.groupBy("bucket", "component").count()
    stats_df = component_sizes_df.groupBy("bucket").agg(
        max_by("component", struct("count", "component")).alias("largest"),
        F.max("count").alias("united_nodes"),
        (F.sum("count") - F.max("count")).alias("open_nodes"),
    )
    joined_df = broadcast_or_skew_join(
        members_df, stats_df.filter("open_nodes > 0"), ["bucket"], "inner"
    )
    return joined_df.withColumn("united", expr("component = largest"))


def find_candidate_pairs(members_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct (`node`, `other`) pairs that may meet the similarity threshold.

    The two nodes share a bucket but belong to different components, and `other` is the smaller ID.
    """
    max_diff_ratio = (1 - threshold) / (1 + threshold)

    def search_batch(batch):
        for single_block, tile in zip(
            batch["single_block"].to_pylist(), batch["members"]
        ):
            if pairs := list(_search_tile(tile.values, single_block, max_diff_ratio)):
                yield {"node": np.max(pairs, axis=1), "other": np.min(pairs, axis=1)}

    return map_batches(
        _build_tiles(members_df), search_batch, "node BIGINT, other BIGINT"
    ).distinct()


def _build_tiles(members_df: DataFrame) -> DataFrame:
    """Split each bucket into blocks and collect the `members` of each pair of blocks.

    Members of the largest component go in the last blocks, which are not paired with each other.
    """
    in_largest = col("united")
    node_hash = xxhash64("node")
    num_largest_blocks = ceil(col("united_nodes") / BLOCK_NODES)
    num_other_blocks = ceil(col("open_nodes") / BLOCK_NODES)
    block = when(
        in_largest, num_other_blocks + pmod(node_hash, num_largest_blocks)
    ).otherwise(pmod(node_hash, num_other_blocks))
    partner_blocks = sequence(
        lit(0), num_other_blocks + when(in_largest, 0).otherwise(num_largest_blocks) - 1
    )
    return (
        members_df.withColumns({"block": block, "partner": explode(partner_blocks)})
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .groupBy("bucket", "low", "high")
        .agg(
            collect_list(struct("node", "size", "component", "block", "parity")).alias(
                "members"
            )
        )
        .filter("size(members) > 1")
        .selectExpr("low = high AS single_block", "members")
    )


def _search_tile(
    members: pa.StructArray, single_block: bool, max_diff_ratio: Fraction
) -> Iterator[tuple]:
    """Yield candidate pairs by comparing each bitmap with those at least as wide, folded to its width."""
    fields = [field.to_numpy(zero_copy_only=False) for field in members.flatten()]
    size_order = np.argsort(fields[1])
    nodes, sizes, components, blocks, parities = (field[size_order] for field in fields)
    for i in range(len(nodes) - 1):
        if not i or len(parities[i]) > len(parities[i - 1]):
            bitmaps = np.stack(
                [_fold_parity_map(parity, len(parities[i])) for parity in parities[i:]]
            )
        rest = slice(i + 1, None)
        bitmap = bitmaps[0]
        bitmaps = bitmaps[1:]
        hamming_distances = np.bitwise_count(bitmaps ^ bitmap).sum(
            axis=1, dtype=np.int64
        )
        max_distances = (
            (sizes[rest] + sizes[i])
            * max_diff_ratio.numerator
            // max_diff_ratio.denominator
        )
        is_within_bound = (
            np.maximum(hamming_distances, sizes[rest] - sizes[i]) <= max_distances
        )
        belongs_to_tile = single_block | (blocks[rest] != blocks[i])
        for other in nodes[rest][
            is_within_bound & belongs_to_tile & (components[rest] != components[i])
        ]:
            yield nodes[i], other


def _fold_parity_map(parity: bytes, size: int) -> np.ndarray:
    """XOR-fold a parity bitmap into the same set's bitmap of `size` bytes, returned as 64-bit words."""
    return np.bitwise_xor.reduce(
        np.frombuffer(parity, np.uint64).reshape(-1, size // 8)
    )
