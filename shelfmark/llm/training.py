"""Shared text classifier utilities: bounded training samples, model persistence and NumPy helpers."""

import io
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, octet_length, xxhash64

from shelfmark.operators.skew import broadcast_or_skew_join
from shelfmark.sources.files import Files


class StoredModel:
    """Mixin that persists a dataclass of arrays and numbers as `.npz` on any Spark-supported file system."""

    def save(self, spark: SparkSession, path: str) -> None:
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **vars(self))
        Files(spark).write(path, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        with np.load(io.BytesIO(Files(spark).read(path))) as arrays:
            return cls(**{name: arrays[name][()] for name in arrays})


@dataclass(frozen=True)
class SampleSize:
    """Maximum row count and total text bytes of a classifier's training sample."""

    rows: int
    bytes: int = 48 << 20


def sample_balanced_by_label(examples: DataFrame, size: SampleSize) -> pa.RecordBatch:
    """Return a shuffled, stratified sample of distinct (`text`, `label`) pairs with an equal quota per label.

    Rows with a null text or label are dropped, and texts are never truncated. Sampling uses a hash of the
    text, so the result does not depend on ids, row order, partitioning or duplicates.
    """
    examples = examples.select("text", "label").dropna()
    label_counts = examples.groupBy("label").agg(
        count_distinct(xxhash64("text")).alias("texts")
    )
    label_shares = label_counts.withColumn(
        "share", 1 / count("*").over(Window.partitionBy())
    )
    row_quota = col("share") * size.rows
    byte_quota = col("share") * size.bytes
    sample_key = xxhash64("text") / 2.0**64 + 0.5
    text_bytes = octet_length("text")

    # Prefilter to slightly more than the quota before the shuffle, then keep the lowest sample keys.
    is_candidate = (sample_key * col("texts") < 1.2 * row_quota + 20) & (
        text_bytes <= byte_quota
    )
    candidates = (
        broadcast_or_skew_join(examples, label_shares, ["label"], "inner")
        .filter(is_candidate)
        .distinct()
        .withColumn("draw", sample_key)
    )
    running_window = Window.partitionBy("label").orderBy("draw")
    within_quota = (count("*").over(running_window) <= row_quota) & (
        F.sum(text_bytes).over(running_window) <= byte_quota
    )
    selected = (
        candidates.withColumn("fits", within_quota)
        .filter("fits")
        .select("text", "label", "draw")
    )
    sample = selected.toArrow().sort_by([("draw", "ascending"), ("label", "ascending")])
    # Permute the rows: rare labels have the highest sample keys, and training on them last would favour them.
    sample = sample.take(np.random.default_rng(0).permutation(len(sample)))
    return pa.record_batch(
        {name: sample[name].combine_chunks() for name in ("text", "label")}
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def segment_sum(
    values: np.ndarray, segment_ids: np.ndarray, num_segments: int
) -> np.ndarray:
    """Sum the rows of a matrix by segment id. Empty segments sum to zero."""
    return np.stack(
        [np.bincount(segment_ids, column, num_segments) for column in values.T], axis=1
    )
