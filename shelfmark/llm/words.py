"""Vectorized word tokenization and n-gram hashing over flat arrays."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_ASCII_SYMBOLS_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7f\pL\pM\pN]"
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on all input bits."""
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Expand segment lengths into one segment id per element."""
    return np.repeat(np.arange(len(counts)), counts)


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack segments of 64-bit integers into Arrow lists of int64, since Spark has no unsigned types."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values.view(np.int64)
    )


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets; the inverse of `to_utf8_buffers`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of the texts and the length of each text."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), lengths


def plain(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace each character other than a letter, mark or digit with a space."""
    data, offsets = to_utf8_buffers(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SYMBOL_PATTERN, " ")
    )
    return from_utf8_buffers(_ASCII_SYMBOLS_TO_SPACE[data], offsets)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded tokens: `codes` index `vocabulary` in token order, and `counts` gives tokens per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace. A null text has no tokens."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        is_nonempty = pc.greater(pc.binary_length(token_lists.flatten()), 0)
        tokens = token_lists.flatten().filter(is_nonempty).dictionary_encode()
        text_ids = pc.list_parent_indices(token_lists).filter(is_nonempty).to_numpy()
        return cls(
            tokens.dictionary,
            tokens.indices.to_numpy(),
            np.bincount(text_ids, minlength=len(texts)),
        )

    @classmethod
    def normalized(cls, texts: pa.Array) -> "Words":
        """Tokenize, ignoring case and punctuation. In scripts without spaces, each character is a token."""
        return cls.between_spaces(
            pc.replace_substring_regex(plain(texts), _UNSPACED_SCRIPT_PATTERN, r" \0 ")
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all word n-grams, in order, and the n-gram count per text.

        A text with fewer than `n` tokens yields one n-gram of all its tokens, or none if it has no tokens.
        """
        token_hashes = np.concatenate([self.hashes, np.zeros(n, np.uint64)])
        ngram_counts = np.where(self.counts > 0, np.maximum(self.counts - n + 1, 1), 0)
        text_ids = counts_to_segment_ids(ngram_counts)
        starts = (
            np.arange(len(text_ids))
            + (counts_to_offsets(self.counts) - counts_to_offsets(ngram_counts))[
                text_ids
            ]
        )
        token_counts = self.counts[text_ids]
        ngram_hashes = np.zeros(len(text_ids), np.uint64)
        for offset in range(n):
            ngram_hashes = ngram_hashes * _GOLDEN_GAMMA + token_hashes[
                starts + offset
            ] * (offset < token_counts)
        return mix64(ngram_hashes), ngram_counts
