"""Detect benchmark items in training documents, including edited or truncated copies.

Uses seed-and-extend matching with the items' word n-grams as seeds. Two shared seeds make a document and
an item a candidate pair, and the surrounding passages are aligned word by word (Smith and Waterman, 1981).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_set,
    explode,
    get,
    greatest,
    least,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from shelfmark.llm.bloom import BlockedBloomFilter
from shelfmark.llm.tasks import map_batches, slice_batch
from shelfmark.llm.words import Words, to_list_array, counts_to_segment_ids
from shelfmark.operators.skew import broadcast_or_skew_join
from shelfmark.session import materialize

# Alignment scoring per word: match reward, mismatch penalty and gap penalty.
MATCH, MISMATCH, GAP = 2, -1, -1

# Use a composite key because `doc_id` may not be unique.
_ROW_KEY = ["doc_id", "text_hash"]

_ALIGNMENT_SCHEMA = """
    doc_id BIGINT, text_hash BIGINT, item BIGINT, item_words INT, points INT, first_word INT, end_word INT
"""


@dataclass(frozen=True)
class ContaminationRules:
    """Seed length and thresholds for contamination detection.

    Seeds are n-grams of `seed_words` words. Frequent seeds are not filtered out, because a widely
    duplicated leak, or a passage shared by many items, has only frequent seeds.

    An alignment is a leak if it scores at least as high as an exact copy of `min_share` of the item, with
    that length clamped between `min_words` and `enough_words`. Items shorter than `min_words` must match
    in full. Items with fewer than `shortest_item` words are ignored because they would match by chance.
    """

    seed_words: int = 3
    min_share: float = 0.5
    min_words: int = 8
    enough_words: int = 20
    shortest_item: int = 5


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return one row per document and leaked item. `benchmark` must have `item_id` and `text` columns.

    The output has `doc_id`, `text_hash`, `item_id`, `score` (1 for a full copy), and the passage's
    `first_word` and exclusive `end_word`. Matching ignores case and punctuation. Null and empty texts
    never match, duplicate rows count once, and ties go to the earliest passage. Texts are never
    truncated, extra columns are ignored, and empty input produces empty output.
    """
    items = _tokenize_benchmark(benchmark, rules)
    leaks = broadcast_or_skew_join(
        _compute_leaks(documents, items, rules),
        items.select("item", "item_id"),
        ["item"],
        "inner",
    )
    return leaks.select(
        *_ROW_KEY, "item_id", "score", "first_word", "end_word"
    ).distinct()


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, and the `item_id` and `score` of its top-scoring leak.

    Ties go to the smallest `item_id`. Clean rows have a null `item_id` and a score of 0.
    """
    items = _tokenize_benchmark(benchmark, rules)
    min_item_ids = items.groupBy("item").agg(
        F.min(struct("item_id"))["item_id"].alias("item_id")
    )
    leaks = broadcast_or_skew_join(
        _compute_leaks(documents, items, rules), min_item_ids, ["item"], "inner"
    )
    top_leak_expr = F.min(struct(-col("score"), "item_id", "score")).alias("worst")
    top_leaks = leaks.groupBy(*_ROW_KEY).agg(top_leak_expr)
    return broadcast_or_skew_join(
        _add_document_keys(documents), top_leaks, _ROW_KEY
    ).selectExpr(
        "doc_id",
        "worst IS NOT NULL AS contaminated",
        "worst.item_id",
        "coalesce(worst.score, 0) AS score",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop rows contaminated by a benchmark item, preserving all columns."""
    leaks = (
        _compute_leaks(documents, _tokenize_benchmark(benchmark, rules), rules)
        .select(*_ROW_KEY)
        .distinct()
    )
    return broadcast_or_skew_join(
        _add_document_keys(documents), leaks, _ROW_KEY, "left_anti"
    ).select("row.*")


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Return the best local alignment score and its earliest end position in the passage.

    The scoring matrix is filled row by row. With a linear gap penalty, the best score for reaching a
    cell from the left reduces to a cumulative maximum.
    """
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row, best_scores = np.zeros((2, len(passage) + 1), np.int64)
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        np.maximum(best_scores, row, out=best_scores)
    return int(best_scores.max()), int(best_scores.argmax())


def _add_document_keys(documents: DataFrame) -> DataFrame:
    return documents.selectExpr(
        "struct(*) AS row",
        "bigint(doc_id) AS doc_id",
        "xxhash64(text) AS text_hash",
        "string(text) AS text",
    )


def _tokenize_benchmark(benchmark: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Materialize hashed `words` and `seeds` per distinct item. Items with identical words share an `item` key."""

    def tokenize_batch(batch):
        for chunk in slice_batch(batch):
            words = Words.normalized(chunk["text"])
            yield {
                "item_id": chunk["item_id"],
                "words": to_list_array(words.hashes, words.counts),
                "seeds": to_list_array(*words.ngrams(rules.seed_words)),
            }

    texts = benchmark.selectExpr("bigint(item_id) AS item_id", "string(text) AS text")
    items = map_batches(
        texts,
        tokenize_batch,
        "item_id BIGINT, words ARRAY<BIGINT>, seeds ARRAY<BIGINT>",
    )
    has_min_length = size("words") >= max(rules.shortest_item, rules.seed_words)
    return materialize(
        items.filter(has_min_length).distinct().withColumn("item", xxhash64("words")),
        "items",
    )


def _compute_leaks(
    documents: DataFrame, items: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Materialize leaks keyed by document and `item`, so duplicate items are matched and aligned only once."""
    texts = _add_document_keys(documents).select(*_ROW_KEY, "text")
    items = items.dropDuplicates(["item"])
    seeds = materialize(_explode_seeds(items), "seeds")
    hits = materialize(
        _find_seed_candidates(
            texts, BlockedBloomFilter.of(seeds.select("seed")), rules
        ),
        "seed-hits",
    )
    candidates = (
        broadcast_or_skew_join(hits, seeds, ["seed"], "inner")
        .groupBy(*_ROW_KEY, "item")
        .agg(
            collect_set("seed").alias("seeds"),
            F.max("is_only_seed").alias("has_only_seed"),
        )
        .filter("size(seeds) > 1 OR has_only_seed")
    )

    item_length = size("words")
    required_words = least(
        greatest(item_length * rules.min_share, lit(rules.min_words)),
        lit(rules.enough_words),
        item_length,
    )
    item_thresholds = items.select(
        "item", "words", (MATCH * required_words).alias("needed_points")
    )
    pairs = broadcast_or_skew_join(
        materialize(candidates, "candidates"), item_thresholds, ["item"], "inner"
    )
    aligned = map_batches(
        broadcast_or_skew_join(texts, pairs, _ROW_KEY, "inner"),
        lambda batch: _align_batch(batch, rules),
        _ALIGNMENT_SCHEMA,
    )
    score = (col("points") / (MATCH * col("item_words"))).alias("score")
    return materialize(
        aligned.select(*_ROW_KEY, "item", score, "first_word", "end_word"), "leaks"
    )


def _explode_seeds(items: DataFrame) -> DataFrame:
    """Return one row per `item` and distinct `seed`.

    `is_only_seed` marks an item's only seed, or the only seed in a run of a single repeated word.
    """
    distinct_seeds = array_distinct("seeds")
    repeated_seeds = F.filter(
        "seeds", lambda seed, index: seed == get("seeds", index + 1)
    )
    sole_seeds = when(size(distinct_seeds) == 1, distinct_seeds).otherwise(
        array_distinct(repeated_seeds)
    )
    pairs = items.withColumn("only", sole_seeds).select(
        "item", "only", explode(distinct_seeds).alias("seed")
    )
    return pairs.select(
        "item", "seed", array_contains("only", col("seed")).alias("is_only_seed")
    )


def _find_seed_candidates(
    texts: DataFrame, bloom: BlockedBloomFilter, rules: ContaminationRules
) -> DataFrame:
    """Return each document's n-grams that pass the seed Bloom filter, including false positives."""

    def probe_batch(batch):
        for chunk in slice_batch(batch):
            ngrams, counts = Words.normalized(chunk["text"]).ngrams(rules.seed_words)
            mask = bloom.might_contain(ngrams)
            row_indices = counts_to_segment_ids(counts)[mask]
            yield {key: chunk[key].take(row_indices) for key in _ROW_KEY} | {
                "seed": ngrams[mask].view(np.int64)
            }

    return map_batches(
        texts, probe_batch, "doc_id BIGINT, text_hash BIGINT, seed BIGINT"
    )


def _align_batch(batch: pa.RecordBatch, rules: ContaminationRules):
    """Yield the best alignment for each document-item pair that scores at least `needed_points`."""
    for chunk in slice_batch(batch):
        # A text repeats for each candidate item, so dictionary-encode it to tokenize it only once.
        texts = chunk["text"].dictionary_encode()
        words = Words.normalized(texts.dictionary)
        columns = to_list_array(words.hashes, words.counts), to_list_array(
            *words.ngrams(rules.seed_words)
        )
        rows = zip(
            *(column.take(texts.indices) for column in columns),
            chunk["words"],
            chunk["seeds"],
        )
        min_scores = chunk["needed_points"].to_numpy()
        alignments = [
            _find_best_passage(*(cell.values.to_numpy() for cell in row), min_score)
            for row, min_score in zip(rows, min_scores)
        ]
        results = dict(
            zip(
                ("item_words", "points", "first_word", "end_word"),
                np.array(alignments, np.int32).T,
            )
        )
        results |= {key: chunk[key] for key in (*_ROW_KEY, "item")}
        leak_indices = np.flatnonzero(results["points"] >= min_scores)
        yield {name: column.take(leak_indices) for name, column in results.items()}


def _alignment_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Bound the alignment score by the maximum subarray sum, counting any word found in the item as a match."""
    word_scores = np.where(np.isin(passage, item), MATCH, max(MISMATCH, GAP))
    prefix_sums = np.concatenate([[0], np.cumsum(word_scores)])
    return int((prefix_sums - np.minimum.accumulate(prefix_sums)).max())


def _find_best_passage(
    words: np.ndarray,
    ngrams: np.ndarray,
    item: np.ndarray,
    seeds: np.ndarray,
    min_score: float,
) -> tuple:
    """Align an item to the windows around its seed hits. Return its length and the best score, start and end."""
    max_span = len(item) * (1 - MATCH // GAP)
    hit_positions = np.flatnonzero(np.isin(ngrams, seeds))
    best = (0, 0, 0)
    for cluster in np.split(
        hit_positions, np.flatnonzero(np.diff(hit_positions) > 2 * max_span) + 1
    ):
        start = max(cluster[0] - max_span, 0)
        passage = words[start : cluster[-1] + max_span]
        if _alignment_upper_bound(item, passage) < min_score:
            continue
        score, end = smith_waterman(item, passage)
        if score > best[0]:
            _, length = smith_waterman(item[::-1], passage[:end][::-1])
            best = (score, start + end - length, start + end)
    return len(item), *best
