"""Toxicity scoring with mean-pooled subword embeddings and a linear softmax (based on Joulin et al., 2017).

Each word is represented as a bag of character n-grams, so a misspelling unseen in training shares most of
its vectors with the correctly spelled word. The embeddings and softmax layer are trained jointly.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfmark.llm.tasks import map_texts, slice_batch
from shelfmark.llm.training import (
    SampleSize,
    StoredModel,
    sample_balanced_by_label,
    softmax,
)
from shelfmark.llm.words import (
    Words,
    to_code_points,
    counts_to_offsets,
    counts_to_segment_ids,
    mix64,
)

SAMPLE_SIZE = SampleSize(rows=3000, bytes=16 << 20)

SUBWORD_LENGTHS = range(3, 7)
BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS

# Each average is smoothed with this many zero vectors, so one unusual word cannot flag a very short text.
PADDING = 200

# Averages are scaled per hundred subwords, which keeps informative embeddings near unit norm.
_SCALE = 100

# A two-class softmax depends only on the difference between the logits of classes 1 and 0.
_CONTRAST = np.array([-1, 1], np.float32)

_CODE_POINTS = np.uint64(0x110001)


class SubwordBags:
    """Bag-of-subwords features, stored as two sparse mappings: texts to words and words to hash buckets."""

    def __init__(self, texts: pa.Array):
        words = Words.normalized(texts)
        self.has_words = words.counts > 0
        self.buckets, self._sizes = _subword_buckets(words.vocabulary)
        stride = max(len(self._sizes), 1)
        pairs, counts = np.unique(
            counts_to_segment_ids(words.counts) * stride + words.codes,
            return_counts=True,
        )
        self._texts, self._words = np.divmod(pairs, stride)
        subword_counts = np.bincount(
            self._texts, counts * self._sizes[self._words], len(texts)
        )
        self._shares = _SCALE * counts / (subword_counts[self._texts] + PADDING)

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Mean-pool per-bucket values over the subwords of each text."""
        word_values = np.add.reduceat(
            bucket_values.take(self.buckets), counts_to_offsets(self._sizes)[:-1]
        )
        return np.bincount(
            self._texts, self._shares * word_values[self._words], len(self.has_words)
        )

    def spread(self, text_values: np.ndarray, num_buckets: int) -> np.ndarray:
        """Apply the transpose of `average` to backpropagate errors from texts to buckets."""
        word_values = np.bincount(
            self._words, self._shares * text_values[self._texts], len(self._sizes)
        )
        return np.bincount(self.buckets, word_values.repeat(self._sizes), num_buckets)


@dataclass(frozen=True)
class ToxicityModel(StoredModel):
    """A classifier with `embeddings` for the listed `buckets` (zero elsewhere) and a softmax `head` and `bias`."""

    buckets: np.ndarray
    embeddings: np.ndarray
    head: np.ndarray
    bias: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        # The head is linear, so it can be applied to the embeddings before pooling.
        bucket_margins = np.zeros(BUCKETS, np.float32)
        bucket_margins[self.buckets] = self.embeddings @ (self.head @ _CONTRAST)
        bags = SubwordBags(texts)
        return pa.array(
            _toxic_probability(bags.average(bucket_margins), self.bias) * bags.has_words
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training with full-batch Adam and balanced class weights.

    Toxicity depends on a few words, so most subwords are uninformative. A group-lasso penalty of strength
    `sparsity`, scaled by the square root of each subword's frequency, keeps their embeddings at zero.
    """

    dimensions: int = 8
    epochs: int = 80
    rate: float = 0.1
    sparsity: float = 1.5e-3

    def fit(self, bags: list[SubwordBags], labels: np.ndarray) -> ToxicityModel:
        seen = np.zeros(BUCKETS, bool)
        for chunk in bags:
            seen[chunk.buckets] = True
        buckets = np.flatnonzero(seen)
        dense_indices = np.cumsum(seen, dtype=np.int32) - 1
        for chunk in bags:
            chunk.buckets = dense_indices[chunk.buckets]
        split_indices = counts_to_offsets([len(chunk.has_words) for chunk in bags])[
            1:-1
        ]

        def backpropagate(text_values: np.ndarray) -> np.ndarray:
            chunks = zip(bags, np.split(text_values, split_indices))
            return sum(
                chunk.spread(values, len(buckets)) for chunk, values in chunks
            ).astype(np.float32)

        sample_weights = 0.5 / np.bincount(labels)[labels]
        penalties = self.sparsity * np.sqrt(backpropagate(sample_weights))
        direction = np.random.default_rng(0).normal(size=self.dimensions)
        head = _Adam(
            np.outer(direction / np.linalg.norm(direction), _CONTRAST / 2),
            self.rate / 2,
        )
        embeddings = _Adam(
            np.zeros((len(buckets), self.dimensions), np.float32), self.rate
        )
        bias = _Adam(np.zeros(2), self.rate)
        for _ in range(self.epochs):
            contrast = head.value @ _CONTRAST
            bucket_margins = embeddings.value @ contrast
            margins = np.concatenate([chunk.average(bucket_margins) for chunk in bags])
            errors = (_toxic_probability(margins, bias.value) - labels) * sample_weights
            bucket_gradients = backpropagate(errors)
            head.step(np.outer(bucket_gradients @ embeddings.value, _CONTRAST))
            bias.step(errors.sum() * _CONTRAST)
            embeddings.step(
                np.outer(bucket_gradients, contrast),
                penalties * np.linalg.norm(contrast),
            )
        is_nonzero = embeddings.value.any(axis=1)
        return ToxicityModel(
            buckets[is_nonzero], embeddings.value[is_nonzero], head.value, bias.value
        )


def train_toxicity_model(
    labelled_df: DataFrame,
    sample_size: SampleSize = SAMPLE_SIZE,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on a sample, capped at `sample_size`, of the rows with a `text` and a `toxic` label of 0 or 1.

    Duplicate rows count once. If either class is missing, the model scores every text with words as 0.5.
    """
    examples_df = labelled_df.selectExpr(
        "string(text) AS text", "int(toxic) AS label"
    ).filter("label IN (0, 1)")
    sample = sample_balanced_by_label(examples_df, sample_size)
    labels = sample["label"].to_numpy()
    if len(set(labels)) < 2:
        return ToxicityModel(
            np.zeros(0, int), np.zeros((0, 1)), np.zeros((1, 2)), np.zeros(2)
        )
    return config.fit(
        [SubwordBags(chunk["text"]) for chunk in slice_batch(sample)], labels
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a `score` from 0 to 1 for each full text, and a `predicted` label of 1 at or above `threshold`.

    Text that is null or has no words scores 0. All rows are preserved, including duplicates, and there is no
    shuffle. Existing `score` and `predicted` columns are replaced, and empty input produces empty output.
    """
    scored_df = documents.withColumn(
        "score", map_texts(documents.sparkSession, model.predict, "double")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


class _Adam:
    """A parameter and its Adam optimizer state (Kingma and Ba, 2015), with one step size per row."""

    def __init__(self, value: np.ndarray, learning_rate: float):
        self.value = value.astype(np.float32, copy=False)
        self._rate = learning_rate
        self._mean = np.zeros_like(self.value)
        self._square = 0
        self._steps = 0

    def step(self, gradient: np.ndarray, penalties: np.ndarray | float = 0) -> None:
        """Apply an Adam update, then soft-threshold each row's norm according to its penalty."""
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (_squared_norms(gradient) - self._square)
        step_sizes = self._rate / (
            np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-12
        )
        self.value -= (step_sizes / (1 - 0.9**self._steps))[..., None] * self._mean
        norms = np.sqrt(_squared_norms(self.value)) + 1e-20
        self.value *= np.maximum(1 - step_sizes * penalties / norms, 0)[..., None]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def _toxic_probability(margins: np.ndarray, bias: np.ndarray) -> np.ndarray:
    return softmax(np.outer(margins, _CONTRAST / 2) + bias)[:, 1]


def _subword_buckets(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's character n-grams, including boundary markers, into buckets.

    Return the bucket IDs, concatenated in word order, and the n-gram count of each word.
    """
    code_points, lengths = to_code_points(
        [f"<{word}>" for word in vocabulary.to_pylist()]
    )
    remaining = np.repeat(counts_to_offsets(lengths)[1:], lengths) - np.arange(
        len(code_points)
    )
    padded = np.concatenate([code_points, np.zeros(SUBWORD_LENGTHS[-1], np.uint32)])
    hashes = np.zeros(len(code_points), np.uint64)
    bucket_columns = []
    for offset in range(SUBWORD_LENGTHS[-1]):
        hashes = hashes * _CODE_POINTS + padded[offset : offset + len(code_points)]
        if offset + 1 in SUBWORD_LENGTHS:
            bucket_columns.append((mix64(hashes) >> 64 - BUCKET_BITS).astype(np.int32))
    ngram_sizes = np.array(SUBWORD_LENGTHS)
    counts = np.maximum(lengths[:, None] - ngram_sizes + 1, 0).sum(axis=1)
    return np.stack(bucket_columns, axis=1)[remaining[:, None] >= ngram_sizes], counts
