"""Sets of word n-grams (shingles) per text, with a global ordering range-partitioned into fragments."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfmark import settings
from shelfmark.llm.tasks import tree_aggregate, slice_batch
from shelfmark.llm.words import Words, counts_to_offsets


@dataclass(frozen=True)
class ShingleOrder:
    """Assigns 63-bit IDs to shingles in ascending order of frequency.

    Frequencies are counted over the whole corpus in a fixed number of hash buckets, and a bucket's rank
    forms the leading bits of its shingles' IDs. Bucket collisions make the order approximate, which affects
    performance but not results. The `pivots` split the order into fragments with equal occurrence counts.
    Only IDs at or above `hot_from` can be hot keys, too frequent for a single task.
    """

    words: int
    ranks: np.ndarray
    pivots: np.ndarray
    hot_from: int

    @classmethod
    def of(
        cls, df: DataFrame, ngram_size: int, num_fragments: int, bucket_bits: int
    ) -> "ShingleOrder":
        def update_counts(acc, batch):
            for chunk in slice_batch(batch):
                np.add.at(
                    acc,
                    (
                        _hash_shingles(chunk["text"], ngram_size)[0] >> 64 - bucket_bits
                    ).view(np.int64),
                    1,
                )

        counts = tree_aggregate(df.select("text"), update_counts, 1 << bucket_bits)
        frequency_order = np.argsort(counts, kind="stable")
        ranks = np.empty(len(counts), np.uint32)
        sorted_counts = counts[frequency_order]
        ranks[frequency_order] = np.arange(len(counts))
        pivots = np.searchsorted(
            sorted_counts.cumsum(),
            sorted_counts.sum() * np.arange(1, num_fragments) // num_fragments,
        )
        num_cold_buckets = int(
            np.searchsorted(
                sorted_counts,
                sorted_counts[0] + settings.HOT_KEY_ROWS.of(df.sparkSession),
            )
        )
        return cls(
            ngram_size,
            ranks,
            pivots << 63 - bucket_bits,
            min(num_cold_buckets << 63 - bucket_bits, 2**63 - 1),
        )

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle IDs of each text."""
        bucket_bits = len(self.ranks).bit_length() - 1
        hashes, counts = _hash_shingles(texts, self.words)
        ranks = self.ranks[hashes >> 64 - bucket_bits].astype(np.int64)
        shingle_ids = (
            ranks << 63 - bucket_bits
            | hashes.view(np.int64) & (1 << 63 - bucket_bits) - 1
        )
        offsets = counts_to_offsets(counts).tolist()
        for start, end in zip(offsets, offsets[1:]):
            shingles = np.sort(shingle_ids[start:end])
            is_first_occurrence = np.ones(len(shingles), bool)
            np.not_equal(shingles[1:], shingles[:-1], out=is_first_occurrence[1:])
            yield shingles[is_first_occurrence]

    def segments(self, shingles: np.ndarray) -> list[np.ndarray]:
        """Split a sorted shingle set into one segment per fragment."""
        return np.split(shingles, np.searchsorted(shingles, self.pivots))


def _hash_shingles(texts: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    return Words.between_spaces(pc.ascii_lower(texts)).ngrams(ngram_size)
