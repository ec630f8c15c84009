"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are trained with FTRL-Proximal (McMahan et al., 2013) and elastic-net regularization.
Probabilities are then calibrated by temperature scaling on a held-out set.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfmark.llm.tasks import tree_aggregate, map_texts, slice_batch
from shelfmark.llm.training import (
    SampleSize,
    StoredModel,
    sample_balanced_by_label,
    softmax,
    segment_sum,
)
from shelfmark.llm.words import to_code_points, counts_to_offsets, plain

UNDETERMINED = "und"

LONGEST_NGRAM = 3
FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS

# Every Nth sampled text of each language is held out for temperature calibration.
CALIBRATION_STRIDE = 8

# An odd number near 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel(StoredModel):
    """A language classifier. `weights` is mostly zeros, with a row per hashed n-gram and a column per language."""

    languages: np.ndarray
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> pa.StructArray:
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if len(self.languages):
            text_idx, features, values = _tf_idf(texts, self.idf)
            logits = segment_sum(
                self.weights[features] * values[:, None], text_idx, len(texts)
            )
            probs = softmax(logits[has_letter] / self.temperature)
            predictions[has_letter], scores[has_letter] = self.languages[
                probs.argmax(axis=1)
            ], probs.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores], ["lang_pred", "score"]
        )


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal with a per-coordinate learning rate of `alpha / (beta + sqrt(sum of squared gradients))`."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.05
    epochs: int = 3

    def fit(
        self, examples: list[tuple[np.ndarray, np.ndarray, int]], n_classes: int
    ) -> np.ndarray:
        """Train on (features, values, label) examples for `epochs` passes and return the weights."""
        linear, grad_sq_sums = np.zeros((2, FEATURES, n_classes), np.float32)
        for features, values, label in examples * self.epochs:
            old_sq_sums = grad_sq_sums[features]
            weights = self._weights(linear[features], old_sq_sums)
            errors = softmax(values @ weights)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            grad_sq_sums[features] = new_sq_sums = old_sq_sums + gradient**2
            linear[features] += (
                gradient
                - (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums)) / self.alpha * weights
            )
        return self._weights(linear, grad_sq_sums)

    def _weights(self, linear: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(linear) * np.maximum(np.abs(linear) - self.l1, 0)
        return -soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )


def train_language_model(
    labelled: DataFrame,
    sample_size: SampleSize = SampleSize(rows=4000),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> LanguageModel:
    """Train a language classifier on the rows with non-null `text` and `lang`.

    Document frequencies are computed over all such rows, and the weights are fitted on a deduplicated
    sample of at most `sample_size`. If there are no such rows, the model has no languages.
    """
    examples = labelled.selectExpr(
        "string(text) AS text", "string(lang) AS label"
    ).dropna()
    idf = _inverse_document_frequencies(examples.select("text"))
    sample = sample_balanced_by_label(examples, sample_size)
    languages, labels = np.unique(
        np.array(sample["label"].to_pylist(), str), return_inverse=True
    )
    is_held_out = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_held_out[
            np.flatnonzero(labels == label)[
                CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE
            ]
        ] = True

    training_set, calibration_set = (
        list(_generate_examples(sample["text"].filter(mask), labels[mask], idf))
        for mask in (~is_held_out, is_held_out)
    )
    weights = optimizer.fit(training_set, len(languages))
    logits = np.array(
        [values @ weights[features] for features, values, _ in calibration_set]
    )
    temperature = fit_temperature(
        logits, np.array([label for *_, label in calibration_set])
    )
    return LanguageModel(languages, idf, weights, temperature)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language (`lang_pred`) and its probability (`score`), based on the full text.

    Text that is null or has no letters gets `und` with score 0, as does all text if the model has no
    languages. Ties are broken by language name. All rows are kept, including duplicates, and no shuffle is
    needed. Existing columns with these names are overwritten, and empty input produces empty output.
    """
    prediction = map_texts(
        documents.sparkSession, model.predict, "lang_pred STRING, score DOUBLE"
    )
    return documents.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy, or 1 if there are no examples.

    As in Platt scaling, the targets are smoothed with one pseudocount per class. Otherwise a model
    with perfect accuracy on these examples would be overconfident on every text.
    """
    if not len(labels):
        return 1.0
    n_examples, n_classes = logits.shape
    targets = (np.eye(n_classes)[labels] * n_examples + 1) / (n_examples + n_classes)
    low, high = 1e-2, 1e2
    while high > low * 1.001:
        mid = np.sqrt(low * high)
        is_overconfident = ((softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return float(high)


def _generate_examples(
    texts: pa.Array, labels: np.ndarray, idf: np.ndarray
) -> Iterator[tuple]:
    """Yield an example for each text, followed by a random excerpt to improve accuracy on short texts."""
    rng, start = np.random.default_rng(0), 0
    for chunk in slice_batch(pa.record_batch({"text": texts})):
        augmented_texts = []
        for text in chunk["text"].to_pylist():
            words = text.split()
            excerpt_start = rng.integers(max(len(words), 1))
            augmented_texts += [
                text,
                " ".join(words[excerpt_start : excerpt_start + rng.geometric(1 / 8)]),
            ]
        text_idx, features, values = _tf_idf(
            pa.array(augmented_texts, pa.large_string()), idf
        )
        boundaries = counts_to_offsets(
            np.bincount(text_idx, minlength=len(augmented_texts))
        )[1:-1]
        yield from zip(
            np.split(features, boundaries),
            np.split(values, boundaries),
            labels[start:].repeat(2),
        )
        start += len(chunk)


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    def update_counts(counts, batch):
        counts[FEATURES] += len(batch)
        for chunk in slice_batch(batch):
            counts[:FEATURES] += np.bincount(
                _term_counts(chunk["text"])[1], minlength=FEATURES
            )

    counts = tree_aggregate(texts, update_counts, FEATURES + 1)
    return (np.log((1 + counts[FEATURES]) / (1 + counts[:FEATURES])) + 1).astype(
        np.float32
    )


def _tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized sublinear TF-IDF vectors as parallel arrays of text index, feature and value."""
    text_idx, features, counts = _term_counts(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    norms = np.sqrt(np.bincount(text_idx, values**2), dtype=np.float32)
    return text_idx, features, values / norms[text_idx]


def _term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed n-grams per text in a batch slice, returning parallel arrays sorted by text index."""
    code_points, lengths = to_code_points(
        [f" {text} " for text in plain(texts).to_pylist()]
    )
    text_keys = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, lengths
    )
    is_space = code_points == ord(" ")
    is_repeated_space = np.concatenate(
        [[False], is_space[1:] & is_space[:-1] & (text_keys[1:] == text_keys[:-1])]
    )
    code_points = code_points[~is_repeated_space]
    text_keys = text_keys[~is_repeated_space]

    keys = []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for offset in range(LONGEST_NGRAM):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[offset:]
        ) * _HASH_MULTIPLIER
        is_within_text = text_keys[offset:] == text_keys[: len(hashes)]
        keys.append((text_keys[offset:] | hashes >> 32 - FEATURE_BITS)[is_within_text])
    distinct_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return distinct_keys >> FEATURE_BITS, distinct_keys & FEATURES - 1, counts
