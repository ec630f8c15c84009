"""Jobs that apply the LLM operators to a directory of corpus tables using production settings.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic), `benchmark`
(item_id, text) and `embeddings` (vec_id, embedding), each stored as `<name>.parquet`.
"""

import os
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    isnotnull,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    xxhash64,
)

from shelfmark.llm.decontamination import flag_contaminated
from shelfmark.llm.jaccard import JaccardJoin
from shelfmark.llm.language import identify_language, train_language_model
from shelfmark.llm.mixing import Mixture
from shelfmark.llm.nearest import quantize, top_k_join
from shelfmark.llm.pii import detect_pii
from shelfmark.llm.sharding import assign_shards
from shelfmark.llm.token_files import read_token_files, write_token_files
from shelfmark.llm.toxicity import SAMPLE_SIZE, score_toxicity, train_toxicity_model
from shelfmark.operators.skew import broadcast_or_skew_join
from shelfmark.session import create_scratch_folder

NUM_SHARDS = 8
TOKENIZER_FILE = "byte_bpe_50k.json"

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)

# PII types that are counted and fingerprinted for each document.
REPORTED_PII_TYPES = ("email", "ip", "card", "phone")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return true for the holdout split, the third of document IDs excluded from model training."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def build_training_mixture(documents: DataFrame) -> Mixture:
    """Build a mixture of 1.5x the corpus size using `SOURCE_WEIGHTS`, with at most two epochs per source."""
    return Mixture(
        documents,
        lambda sources: list(islice(cycle(SOURCE_WEIGHTS), len(sources))),
        volume=1.5,
        max_repeats=2,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = train_language_model(documents.filter(~is_held_out()))
    return identify_language(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's position and checksum.

    The files are temporary unless `location` is set. The vocabulary is loaded from `tokenizer_dir`,
    which defaults to the `TOKENIZER_DIR` environment variable.
    """
    output_dir = location or f"{create_scratch_folder(spark, 'tokens')}/files"
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), output_dir, tokenizer_file
    )
    return read_token_files(spark, output_dir, with_ids=False)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated, and by which benchmark item."""
    return flag_contaminated(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans as `kind:start:end`, with counts and a hash for `REPORTED_PII_TYPES`."""

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*pii_types))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return detect_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in REPORTED_PII_TYPES
        ),
        sha2(format_spans(filter_spans(*REPORTED_PII_TYPES)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Find the top `k` neighbors of each vector whose ID is a multiple of `every`, excluding itself.

    Embeddings are quantized in steps of 1/64.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_k_join(vectors.filter(col("vec_id") % every == 0), vectors, k)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the `held_out` labels.

    A document with multiple labels is treated as toxic in training if any label is toxic.
    """
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        isnotnull("doc_id") & ~is_held_out()
    )
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Limit the labels to the sample size before joining to avoid shuffling the document text.
    clean, toxic = (
        labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(SAMPLE_SIZE.rows)
        for label in (0, 1)
    )
    labelled = broadcast_or_skew_join(
        documents, clean.union(toxic), ["doc_id"], "inner"
    )
    scored = score_toxicity(documents, train_toxicity_model(labelled))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a Jaccard similarity threshold of 0.85."""
    return JaccardJoin(
        read_corpus_table(spark, data_dir, "documents"), words=4, threshold=0.85
    ).components()


def mixture_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    return build_training_mixture(
        read_corpus_table(spark, data_dir, "documents")
    ).usage()


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to `NUM_SHARDS` shards balanced by row count, with each document's size and checksum.

    `law` names the balancing guarantee. `grown_shard` is null, as it only applies to purely key-based sharding.
    """
    text = coalesce("text", lit(""))
    entries = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return assign_shards(entries, NUM_SHARDS).selectExpr(
        *entries.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )
