"""Sharding by consistent hashing with bounded loads (based on Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring. A key is assigned to the first node clockwise from its
hash whose shard is not full. Keys between the same two nodes share a probe sequence, so overflow is
computed from one count per arc, and each row looks up its assignment by its rank on the ring.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from shelfmark.llm.ordering import with_offsets
from shelfmark.llm.rows import pack_rows
from shelfmark.llm.tasks import tree_aggregate
from shelfmark.llm.words import counts_to_offsets


@dataclass(frozen=True)
class Ring:
    """A consistent hash ring: the sorted `positions` of the virtual nodes and the shard that owns each."""

    positions: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, num_shards: int, virtual_nodes: int) -> "Ring":
        """Build a ring in which each shard's node positions are independent of the other shards."""
        names = (
            f"{shard}/{node}".encode()
            for shard in range(num_shards)
            for node in range(virtual_nodes)
        )
        positions = np.fromiter(map(xxhash.xxh3_64_intdigest, names), np.uint64).view(
            np.int64
        )
        order = np.argsort(positions, kind="stable")
        return cls(positions[order], order // virtual_nodes)

    def arcs(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of the next node for each hash, or the node count for hashes past the last node."""
        return np.searchsorted(self.positions, hashes)

    def runs(self, arc_counts: np.ndarray, capacities: np.ndarray) -> np.ndarray:
        """Assign keys from their per-arc counts, returning sorted runs of (first rank, shard, first slot).

        In each round, unassigned keys probe the next node, and each shard accepts them in ring order until
        it reaches capacity. A key can therefore only be displaced by keys with an equal or lower probe count.
        """
        offsets = counts_to_offsets(arc_counts).tolist()
        loads = [0] * len(capacities)
        runs = []
        pending = [
            (arc, offsets[arc], count)
            for arc, count in enumerate(arc_counts.tolist())
            if count
        ]
        while pending:
            probes, pending = pending, []
            for node, first_rank, count in probes:
                shard = self.owners[node % len(self.owners)]
                num_assigned = min(count, capacities[shard] - loads[shard])
                if num_assigned:
                    runs.append((first_rank, shard, loads[shard]))
                    loads[shard] += num_assigned
                if num_assigned < count:
                    pending.append(
                        (node + 1, first_rank + num_assigned, count - num_assigned)
                    )
        return np.array(sorted(runs), np.int64).reshape(-1, 3)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Add each row's zero-based `shard` and its `slot`, a contiguous zero-based index within that shard.

    No shard gets more than `1 + slack` times the average row count, rounded up. With no slack, shard sizes
    differ by at most one. More slack and more virtual nodes reduce data movement when a shard is added.

    All rows are preserved, and null is treated as a regular key. Rows with the same key are ordered by
    content hash and overflow like any other rows, so even a hot key cannot skew the shards. Text gets no
    special handling. Existing `shard` and `slot` columns are replaced, and empty input produces empty output.
    """
    if num_shards < 1 or slack < 0:
        raise ValueError("There must be a shard, and the slack cannot be negative.")
    ring = Ring.of(num_shards, virtual_nodes)
    ranked_df = with_offsets(
        pack_rows(df.drop("shard", "slot"), xxhash64(key).alias("hash")),
        ["hash", "row_hash"],
    )

    def update_counts(acc, batch):
        np.add.at(acc, ring.arcs(batch["hash"].to_numpy()), 1)

    arc_counts = tree_aggregate(
        ranked_df.select("hash"), update_counts, len(ring.positions) + 1
    )
    base_size, remainder = divmod(int(arc_counts.sum()), num_shards)
    max_size = math.ceil((1 + slack) * arc_counts.sum() / num_shards)
    runs = ring.runs(
        arc_counts,
        (
            np.full(num_shards, max_size)
            if slack
            else base_size + (np.arange(num_shards) < remainder)
        ),
    )

    @arrow_udf("shard INT, slot BIGINT")
    def get_assignments(offsets: pa.Array) -> pa.Array:
        ranks = offsets.to_numpy()
        first_rank, shard, first_slot = runs[
            np.searchsorted(runs[:, 0], ranks, side="right") - 1
        ].T
        return pa.StructArray.from_arrays(
            [shard.astype(np.int32), first_slot + ranks - first_rank], ["shard", "slot"]
        )

    return ranked_df.select("row", get_assignments("offset").alias("place")).select(
        "row.*", "place.*"
    )
