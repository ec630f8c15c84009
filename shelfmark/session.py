"""Helpers for Spark sessions, shared scratch space and small local DataFrames."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.sources.files import Files

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# Scratch folders created during the current `materialize_with_cleanup` call.
_scratch_folders: ContextVar[list[str]] = ContextVar("made_folders")


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one with recommended settings. Jobs do not require them."""
    active = SparkSession.getActiveSession()
    if active and not conf:
        return active
    settings = {
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.codegen.cache.maxEntries": "1000",
        _ALLOW_DUPLICATE_KEYS_CONF: "true",
        "spark.ui.enabled": "false",
        **(conf or {}),
    }
    builder = SparkSession.builder.appName("shelfmark").config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only supports this session-wide."""
    spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")


def create_scratch_folder(
    spark: SparkSession, label: str, may_be_freed: bool = True
) -> str:
    """Create a folder that all executors can access and that lasts until the application ends.

    It is created under `spark.checkpoint.dir`, which only local sessions may leave unset. With
    `may_be_freed`, a folder created within `materialize_with_cleanup` is deleted at the end of that call.
    """
    root = _get_scratch_root(spark)
    folder = Files(spark).make_temporary(root, f"{label}-{uuid.uuid4().hex}")
    if may_be_freed:
        _scratch_folders.get([]).append(folder)
    return folder


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="shelfmark-"))
    return context.getCheckpointDir()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(compute: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of `compute`, then delete the intermediate scratch folders it created."""
    created_folders = []
    token = _scratch_folders.set(created_folders)
    try:
        df = compute()
    finally:
        _scratch_folders.reset(token)
    materialized = materialize(df, label)
    files = Files(df.sparkSession)
    for folder in created_folders:
        files.free_temporary(folder)
    return materialized


def create_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(schema))


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from dicts, using Arrow to avoid starting a Python worker."""
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)
