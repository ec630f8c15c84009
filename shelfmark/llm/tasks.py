"""Helpers for running NumPy and Arrow code inside Spark tasks."""

import io
import math
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.session import create_scratch_folder
from shelfmark.sources.files import Files

# Texts are processed in slices of about this size to bound the memory used by temporary arrays.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096

# Maximum number of partial aggregates merged by one task, or by the driver in the final step.
FAN_IN = 8

_MODULES_ARCHIVE = "shelfmark-modules.zip"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on all executors, and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 4 * SLICE_BYTES)
    if any(path.endswith(_MODULES_ARCHIVE) for path in spark.sparkContext.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    path = f"{create_scratch_folder(spark, 'modules', may_be_freed=False)}/{_MODULES_ARCHIVE}"
    Files(spark).write(path, buffer.getvalue())
    spark.sparkContext.addPyFile(Files(spark).absolute(path))


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply a function that yields dicts of columns to each Arrow batch of the DataFrame."""
    return map_tasks(
        df,
        lambda batches: (columns for batch in batches for columns in func(batch)),
        schema,
    )


def map_tasks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Like `map_batches`, but call `func` once per non-empty partition with an iterator of its batches."""
    prepare_workers(df.sparkSession)
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )

    def process_partition(batches):
        if (first_batch := next(batches, None)) is not None:
            for columns in func(chain([first_batch], batches)):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to slices of the `text` column, producing one value of `return_type` per row."""
    prepare_workers(spark)

    @arrow_udf(return_type)
    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(chunk["text"])
                for chunk in slice_batch(pa.record_batch({"text": texts}))
            ]
        )

    return process_texts(col("text").cast("string"))


def slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices with about `SLICE_BYTES` of `text` each, without splitting any text."""
    sizes = np.maximum(
        pc.binary_length(batch["text"]).fill_null(0).to_numpy(),
        SLICE_BYTES // SLICE_ROWS,
    )
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
    for start, length in zip(
        *np.unique(slice_ids, return_index=True, return_counts=True)[1:]
    ):
        yield batch.slice(start, length)


def tree_aggregate(
    df: DataFrame,
    update: Callable[[np.ndarray, pa.RecordBatch], None],
    size: int,
    combine: np.ufunc = np.add,
) -> np.ndarray:
    """Aggregate all rows into one array of `size` 64-bit integers.

    Each task starts with a zeroed accumulator, which `update` modifies in place for each batch. The
    partial aggregates are then merged with `combine` in a tree reduction.
    """

    def serialize(array: np.ndarray) -> dict:
        # Byte shuffle: grouping bytes of equal significance halves the compressed size of small counts.
        return {
            "array": [
                zlib.compress(array.view(np.uint8).reshape(size, 8).T.tobytes(), 1)
            ]
        }

    def merge(payloads: Iterable[bytes]) -> np.ndarray:
        acc = np.zeros(size, np.int64)
        for payload in payloads:
            byte_planes = np.frombuffer(
                zlib.decompress(payload, bufsize=acc.nbytes), np.uint8
            ).reshape(8, size)
            combine(acc, byte_planes.T.ravel().view(np.int64), out=acc)
        return acc

    def aggregate_partition(batches):
        acc = np.zeros(size, np.int64)
        for batch in batches:
            update(acc, batch)
        yield serialize(acc)

    def merge_partition(batches):
        yield serialize(
            merge(payload.as_py() for batch in batches for payload in batch["array"])
        )

    partials_df, num_partitions = (
        map_tasks(df, aggregate_partition, "array BINARY"),
        df.rdd.getNumPartitions(),
    )
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        partials_df = map_tasks(
            partials_df.repartition(num_partitions), merge_partition, "array BINARY"
        )
    return merge(row.array for row in partials_df.collect())
