"""Store a tokenized corpus in Arrow IPC files for zero-copy random access to fixed-length sequences.

Each row of a file is one sequence. `input_ids` and `attention_mask` are fixed-size lists, and `documents`
lists the `doc_id`, `offset` and `n_tokens` of the documents that start in that sequence. Documents are
packed contiguously. Only the last sequence of a file is padded, and its mask is false for the padding.

A `manifest` Parquet table in the same folder lists the files in order. Spark commits it last, so orphaned
files from failed task attempts are never read.
"""

import uuid
import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from shelfmark import settings
from shelfmark.llm.encoding import encoder_for
from shelfmark.llm.ordering import range_partition_and_sort, with_offsets
from shelfmark.llm.tasks import map_batches, map_tasks, slice_batch
from shelfmark.llm.words import counts_to_offsets
from shelfmark.sources.files import Files, escape_glob_path

SEQUENCES_PER_BATCH = 256

_MANIFEST_SCHEMA = (
    "task INT, part INT, name STRING, n_sequences BIGINT, n_tokens BIGINT"
)


class TokenFile:
    """Reader for one token file, memory-mapped if local. Indexing returns a sequence's token IDs and mask."""

    def __init__(self, uri: str):
        if urlsplit(uri).scheme in ("", "file"):
            source = pa.memory_map(unquote(urlsplit(uri).path))
        else:
            filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
            source = filesystem.open_input_file(path)
        self._reader = pa.ipc.open_file(source)

    def __len__(self) -> int:
        last_batch_index = self._reader.num_record_batches - 1
        return last_batch_index * SEQUENCES_PER_BATCH + len(
            self._reader.get_batch(last_batch_index)
        )

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        if not 0 <= index < len(self):
            raise IndexError(index)
        batch_index, row_index = divmod(index, SEQUENCES_PER_BATCH)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values,
            batch["attention_mask"][row_index].values,
        )

    def documents(self) -> tuple[pa.Array, np.ndarray, list[np.ndarray]]:
        """Return each document's `doc_id`, starting token offset within the file, and token IDs."""
        table = self._reader.read_all()
        sequences = table["input_ids"].combine_chunks()
        doc_lists = table["documents"].combine_chunks()
        token_ids, (doc_ids, offsets, counts) = (
            sequences.flatten().to_numpy(),
            doc_lists.flatten().flatten(),
        )
        starts = (
            pc.list_parent_indices(doc_lists).to_numpy() * sequences.type.list_size
            + offsets.to_numpy()
        )
        ends = starts + counts.to_numpy()
        return (
            doc_ids,
            starts,
            [token_ids[start:end] for start, end in zip(starts, ends)],
        )


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int = 0,
    sequence_length: int = 2048,
    tokens_per_file: int = 1 << 23,
) -> None:
    """Tokenize each text in full, append `eos_id` and write the tokens to a new folder by ascending `doc_id`.

    The folder must be accessible to Arrow from every executor. Token IDs use 16 bits if the vocabulary
    fits, otherwise 32. Files roll over soon after `tokens_per_file`, always at a document boundary.

    Null or empty text produces only the EOS token. Null document IDs sort first, ties are broken by text
    hash, and duplicate rows are preserved. Other columns are ignored, and empty input produces an empty
    manifest.
    """
    spark = documents.sparkSession
    files = Files(documents.sparkSession)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    uri = files.uri(files.make_folder(folder))

    def write_partition(batches):
        encoder = encoder_for(tokenizer_broadcast.value)
        partition_id = TaskContext.get().partitionId()
        dtype = (
            np.uint16
            if max(encoder.vocabulary_size - 1, eos_id) < 1 << 16
            else np.uint32
        )

        def encode(chunk):
            token_ids, counts = encoder.encode(chunk["text"])
            ids_with_eos = np.insert(token_ids.astype(dtype), counts.cumsum(), eos_id)
            return chunk["doc_id"].to_pylist(), counts + 1, ids_with_eos

        encoded = (encode(chunk) for batch in batches for chunk in slice_batch(batch))
        for file_index, (doc_ids, counts, token_ids) in enumerate(
            _group_slices_into_files(encoded, tokens_per_file)
        ):
            file_name = f"{partition_id:05}-{file_index:04}-{uuid.uuid4().hex}.arrow"
            sequences = _pack_sequences(
                doc_ids, counts, token_ids, sequence_length, eos_id
            )
            _write_arrow_file(sequences, f"{uri}/{file_name}")
            manifest_entry = {
                "task": partition_id,
                "part": file_index,
                "name": file_name,
                "n_sequences": len(sequences),
                "n_tokens": len(token_ids),
            }
            yield {column: [value] for column, value in manifest_entry.items()}

    input_df = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text", "xxhash64(text) AS tie"
    )
    sorted_df = range_partition_and_sort(input_df, ["doc_id", "tie"]).drop("tie")
    map_tasks(sorted_df, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def list_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's `uri`, `n_sequences`, `n_tokens` and global token offset (`start`)."""
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        escape_glob_path(f"{folder}/manifest")
    )
    uri = concat(lit(f"{Files(spark).uri(folder)}/"), "name")
    offsets_df = with_offsets(manifest_df, ["task", "part"], "n_tokens")
    return offsets_df.select(
        uri.alias("uri"), "n_sequences", "n_tokens", col("offset").alias("start")
    )


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read one row per document, with `doc_id`, `start`, `n_tokens`, `ids_crc32` and optionally `ids`.

    `start` is the total token count of all preceding documents. The checksum covers the document's token
    IDs, including EOS, encoded as little-endian unsigned 32-bit integers.
    """

    def read_files(batch):
        for file in batch.to_pylist():
            doc_ids, starts, token_arrays = TokenFile(file["uri"]).documents()
            yield {
                "doc_id": doc_ids,
                "start": file["start"] + starts,
                "n_tokens": list(map(len, token_arrays)),
                "ids_crc32": [
                    zlib.crc32(token_ids.astype("<u4")) for token_ids in token_arrays
                ],
                "ids": (
                    [token_ids.astype(np.int32) for token_ids in token_arrays]
                    if with_ids
                    else None
                ),
            }

    schema = (
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"
        + ", ids ARRAY<INT>" * with_ids
    )
    files_df = list_token_files(spark, folder).repartition(
        settings.get_shuffle_partitions(spark), "uri"
    )
    return map_batches(files_df, read_files, schema)


def _group_slices_into_files(
    encoded: Iterable[tuple], tokens_per_file: int
) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Concatenate slices of (document IDs, token counts, token IDs) into one group per output file."""
    doc_ids, counts, token_ids = [], [], []
    for chunk_doc_ids, chunk_counts, chunk_token_ids in encoded:
        doc_ids += chunk_doc_ids
        counts.append(chunk_counts)
        token_ids.append(chunk_token_ids)
        if sum(map(len, token_ids)) >= tokens_per_file:
            yield doc_ids, np.concatenate(counts), np.concatenate(token_ids)
            doc_ids, counts, token_ids = [], [], []
    if doc_ids:
        yield doc_ids, np.concatenate(counts), np.concatenate(token_ids)


def _pack_sequences(
    doc_ids: list,
    counts: np.ndarray,
    token_ids: np.ndarray,
    sequence_length: int,
    pad_id: int,
) -> pa.Table:
    padding = (0, -len(token_ids) % sequence_length)
    padded = np.pad(token_ids, padding, constant_values=pad_id)
    mask = np.pad(np.ones(len(token_ids), bool), padding)
    row_indices, offsets = np.divmod(counts_to_offsets(counts)[:-1], sequence_length)
    entries = pa.StructArray.from_arrays(
        [pa.array(doc_ids, pa.int64()), pa.array(offsets, pa.int32()), counts],
        ["doc_id", "offset", "n_tokens"],
    )
    entry_offsets = counts_to_offsets(
        np.bincount(row_indices, minlength=len(padded) // sequence_length)
    )
    return pa.table(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, sequence_length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, sequence_length),
            "documents": pa.ListArray.from_arrays(
                pa.array(entry_offsets, pa.int32()), entries
            ),
        }
    )


def _write_arrow_file(sequences: pa.Table, uri: str) -> None:
    filesystem, path = pyarrow.fs.FileSystem.from_uri(uri)
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, sequences.schema
    ) as writer:
        writer.write_table(sequences, SEQUENCES_PER_BATCH)
