"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) that Spark tasks build and probe."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from shelfmark.llm.tasks import tree_aggregate
from shelfmark.llm.words import mix64

# A block is one cache line of eight 64-bit words, and a key sets one bit in each word of one block.
BLOCK_WORDS = 8
BITS_PER_KEY = 20

# Cap the size because every task gets a copy. Beyond the cap, more keys only raise the false positive rate.
MAX_BYTES = 128 << 20


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A probabilistic set of 64-bit keys with possible false positives but no false negatives."""

    words: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame, max_bytes: int = MAX_BYTES) -> "BlockedBloomFilter":
        """Build a filter from a DataFrame with one BIGINT column, ignoring nulls. Scans the input twice."""
        keys = keys.dropna()
        target_blocks = math.ceil(keys.count() * BITS_PER_KEY / (64 * BLOCK_WORDS))
        num_blocks = max(1, min(target_blocks, max_bytes // (8 * BLOCK_WORDS)))

        def add_batch(words, batch):
            cls(words).add(batch[0].to_numpy())

        return cls(
            tree_aggregate(keys, add_batch, num_blocks * BLOCK_WORDS, np.bitwise_or)
        )

    def add(self, keys: np.ndarray) -> None:
        offsets, bit_hashes = self._locate(keys)
        for word_idx in range(BLOCK_WORDS):
            np.bitwise_or.at(
                self.words, offsets + word_idx, 1 << (bit_hashes >> 6 * word_idx & 63)
            )

    def might_contain(self, keys: np.ndarray) -> np.ndarray:
        offsets, bit_hashes = self._locate(keys)
        candidates = np.arange(len(keys))
        for word_idx in range(BLOCK_WORDS):
            is_set = (
                self.words[offsets[candidates] + word_idx]
                >> (bit_hashes[candidates] >> 6 * word_idx & 63)
                & 1
            )
            candidates = candidates[is_set == 1]
        mask = np.zeros(len(keys), bool)
        mask[candidates] = True
        return mask

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's block offset in words and a hash whose 6-bit groups give its bit positions."""
        hashes = mix64(keys.view(np.uint64))
        block_ids = hashes % np.uint64(len(self.words) // BLOCK_WORDS)
        return block_ids.view(np.int64) * BLOCK_WORDS, mix64(hashes).view(np.int64)
