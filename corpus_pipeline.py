"""Training data pipeline: language ID, near-deduplication, decontamination, source mixing and sharding.

Each stage takes the Spark session, the previous stage's output and the corpus table directory.
Stages preserve all input columns regardless of name, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmark.llm.corpus import NUM_SHARDS, read_corpus_table, build_training_mixture
from shelfmark.llm.decontamination import drop_contaminated
from shelfmark.llm.jaccard import deduplicate
from shelfmark.llm.language import identify_language, train_language_model
from shelfmark.llm.rows import pack_rows
from shelfmark.llm.sharding import assign_shards
from shelfmark.session import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the `lang` labels and drop documents with a low confidence score.

    Null texts and texts without letters are always dropped. If no row is labeled, all others are kept.
    """
    model = train_language_model(docs)
    if not len(model.languages):
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = identify_language(pack_rows(docs, "text"), model)
    return predictions.filter(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text similarity and by ID, keeping one row with the smallest ID per group.

    Texts without words and rows with a null ID are not treated as duplicates.
    """
    return deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a `benchmark` item. Keep all others, including rows with nulls."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole rows to approximate the source weights. Null counts as a source.

    Each row appears at most twice, and rows without words are dropped.
    """
    return build_training_mixture(docs).whole_documents()


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the `shard` and `slot` columns. Shard row counts differ by at most one."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
