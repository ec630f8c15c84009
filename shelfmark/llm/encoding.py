"""Encode text as token IDs using a vocabulary file from the `tokenizers` library."""

import json
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shelfmark.llm.words import counts_to_offsets, from_utf8_buffers, to_utf8_buffers

# Approximate cache size per encoder. Only the first pieces seen are cached, which covers the frequent ones.
REMEMBERED_PIECES = 250_000

_PIECES_PER_CALL = 1024

# Whether a byte is guaranteed to start a non-whitespace character. The four excluded values are the
# UTF-8 lead bytes of Unicode whitespace.
_STARTS_WORD = np.array(
    [byte > ord(" ") and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_BLANKS, _STOPS = b" \n", b".,"


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return the encoder for a JSON tokenizer definition, cached per worker across tasks."""
    return (PieceEncoder if _is_plain_byte_level(json.loads(definition)) else Encoder)(
        definition
    )


class Encoder:
    """Tokenizes full texts without adding special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and the token count per text. Null texts have no tokens."""
        ids_per_text = [
            self._tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids_per_text), np.uint32), np.fromiter(
            map(len, ids_per_text), np.int64
        )


class PieceEncoder(Encoder):
    """A faster encoder for byte-level BPE that produces the same token IDs as `Encoder`.

    Byte-level BPE never merges across the whitespace before a word, or a word with a trailing period or
    comma. Texts are split at those boundaries, and each distinct piece is tokenized once.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._remembered: dict[bytes, bytes] = {}
        tokens = map(self._tokenizer.id_to_token, range(self.vocabulary_size))
        self._token_bytes = np.fromiter(map(len, tokens), np.int64)
        self._starts_word = _STARTS_WORD.copy()
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
            # An added token terminates the preceding text, which changes how its trailing whitespace is split.
            self._starts_word[token.content.encode()[0]] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, offsets = to_utf8_buffers(texts)
        boundaries = self._cuts(content, offsets)
        pieces = (
            from_utf8_buffers(content, boundaries)
            .cast(pa.large_binary())
            .dictionary_encode()
        )
        packed_ids, packed_offsets = to_utf8_buffers(
            self._packed_ids(pieces.dictionary).take(pieces.indices)
        )
        return (
            packed_ids.view(np.uint32),
            np.diff(packed_offsets[np.searchsorted(boundaries, offsets)]) // 4,
        )

    def _cuts(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the sorted byte offsets of all piece boundaries, including text boundaries."""
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[offsets] = True
        whitespace_idx = np.flatnonzero(
            ((content == _BLANKS[0]) | (content == _BLANKS[1])) & ~is_boundary[1:]
        )
        is_boundary[whitespace_idx[self._starts_word[content[whitespace_idx + 1]]]] = (
            True
        )
        punctuation_idx = (
            np.flatnonzero((content[1:] == _STOPS[0]) | (content[1:] == _STOPS[1])) + 1
        )
        is_boundary[punctuation_idx[_IS_LETTER[content[punctuation_idx - 1]]]] = True
        return np.flatnonzero(is_boundary)

    def _packed_ids(self, distinct_pieces: pa.Array) -> pa.Array:
        """Return each piece's token IDs as packed uint32 bytes, using token lengths to find piece boundaries."""
        pieces = distinct_pieces.to_numpy(zero_copy_only=False)
        packed_ids = np.fromiter(map(self._remembered.get, pieces), object, len(pieces))
        cache_misses = np.flatnonzero(~packed_ids.astype(bool))
        uncached_pieces = distinct_pieces.take(cache_misses).cast(pa.large_string())
        id_batches = (
            self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            ).ids
            for batch in batched(
                uncached_pieces.to_numpy(zero_copy_only=False), _PIECES_PER_CALL
            )
        )
        ids = np.fromiter(chain.from_iterable(id_batches), np.uint32)
        id_offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]),
            to_utf8_buffers(uncached_pieces)[1],
        )
        encoded_pieces = from_utf8_buffers(ids.view(np.uint8), 4 * id_offsets).view(
            pa.large_binary()
        )
        packed_ids[cache_misses] = encoded_pieces.to_numpy(zero_copy_only=False)
        if len(self._remembered) < REMEMBERED_PIECES:
            self._remembered.update(zip(pieces[cache_misses], packed_ids[cache_misses]))
        return pa.array(packed_ids, pa.large_binary())


def _is_plain_byte_level(definition: dict) -> bool:
    """Check for standard byte-level pre-tokenization with no rule that could span a piece boundary."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    delimiters = set((_BLANKS + _STOPS).decode())
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or delimiters & set(token["content"])
            for token in definition.get("added_tokens", [])
        )
    )
