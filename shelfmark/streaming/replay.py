"""Replay stored tables through a streaming job to simulate live input."""

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from shelfmark import settings
from shelfmark.functions.times import instant
from shelfmark.session import create_scratch_folder
from shelfmark.sources.files import Files
from shelfmark.streaming.job import StreamJob

# About one in this many rows is delayed until the last batch to simulate late data.
LATE_ONE_IN = 10


def replay(
    job_factory: Callable[[SparkSession, str], StreamJob],
    *tables: DataFrame,
    location: str | None = None,
    order: str = "updated_on",
    num_batches: int = 3,
) -> DataFrame:
    """Replay each table in batches by its `order` column, delaying some rows, and return the job's result.

    The job stops after each batch and restarts from `location`, which must be unique to the job and
    defaults to a scratch folder. A second replay at the same location resumes where the first stopped.
    """
    spark = tables[0].sparkSession
    files, location = Files(spark), location or create_scratch_folder(spark, "replay")
    source_dirs = [f"{location}/replayed-{index}" for index in range(len(tables))]
    for df, source_dir in zip(tables, source_dirs):
        if not files.exists(source_dir):
            temp_dir = f"{source_dir}-{uuid.uuid4().hex}"
            writer = df.withColumn(
                "wave", _assign_replay_batch(df, order, num_batches)
            ).write.partitionBy("wave")
            # A batch may be written by only a few tasks. Small files let all cores read it in parallel.
            writer.option("maxRecordsPerFile", settings.TASK_ROWS.of(spark)).parquet(
                temp_dir
            )
            files.make_folder(f"{temp_dir}/inbox")
            files.move(temp_dir, source_dir)

    for batch_index in range(num_batches):
        for source_dir in source_dirs:
            if files.exists(pending_dir := f"{source_dir}/wave={batch_index}"):
                files.move(pending_dir, f"{source_dir}/inbox/wave-{batch_index}")
        streams = (
            spark.readStream.schema(df.schema).parquet(
                f"{source_dir}/inbox", recursiveFileLookup=True
            )
            for df, source_dir in zip(tables, source_dirs)
        )
        job_factory(spark, location).start(*streams).awaitTermination()
    return job_factory(spark, location).result()


def _assign_replay_batch(df: DataFrame, order: str, num_batches: int) -> Column:
    """Assign batches by equal-width ranges of a numeric or time column. Delayed rows go in the last batch."""
    min_value, max_value = df.agg(F.min(order), F.max(order)).first()
    to_literal = instant if isinstance(min_value, datetime) else lit
    bounds = (
        []
        if min_value is None
        else [
            min_value + (max_value - min_value) * n // num_batches
            for n in range(1, num_batches)
        ]
    )
    batch_index = sum(
        (when(col(order) > to_literal(bound), 1).otherwise(0) for bound in bounds),
        lit(0),
    )
    return when(xxhash64(*df.columns) % LATE_ONE_IN == 0, num_batches - 1).otherwise(
        batch_index
    )
