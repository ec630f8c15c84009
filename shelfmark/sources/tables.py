"""Parquet tables with atomic commits.

Spark cannot update Parquet in place or overwrite a folder that it is reading. Each change is therefore
written to new folders and committed with a small marker file, `_markers/<number>.json`, which lists
all folders in the new snapshot. Readers use only the latest marker, so they never see a partial
write. A table supports one writer at a time, and this module never deletes data.
"""

import hashlib
import io
import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from itertools import chain
from typing import Self

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, isnull, lit, sha1, when
from pyspark.sql.types import StructType

from shelfmark.functions.values import null_safe_isin
from shelfmark.operators.keyed import union_by_name
from shelfmark.session import create_arrow_table, create_local_df
from shelfmark.sources.files import Files, escape_glob_path

# Maps each partition name to its folders.
Folders = dict[str, list[str]]

# The default partition for unpartitioned tables, and the partition for the writer's bookkeeping records.
ROWS, LEDGER = "rows", "ledger"

_MANAGED_FOLDER_PATTERN = re.compile(r"data-[0-9a-f]{32}(/[^/]+)?$")


@dataclass(frozen=True)
class CommitMarker:
    """Commit metadata: all table `folders`, those `added` by this commit, and the latest streaming `batch`."""

    folders: Folders = field(default_factory=dict)
    added: Folders = field(default_factory=dict)
    batch: int = -1
    number: int = -1


class Table:
    """A Parquet table that supports atomic appends and overwrites.

    `partition` is a string expression whose values contain only letters, digits, dots and hyphens. Each
    partition is stored in its own folders and can be read and replaced independently.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition: Column | None = None,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self.partition = partition
        self._files = Files(spark)
        self._marker = CommitMarker()

    def marker(self) -> CommitMarker:
        """Return the latest commit marker, using an exponential search from the cached one."""

        def is_missing(offset: int) -> bool:
            return not self._files.exists(
                self._marker_path(self._marker.number + offset)
            )

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if (
            latest_offset := bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        ):
            marker_json = self._files.read(
                self._marker_path(self._marker.number + latest_offset)
            )
            self._marker = CommitMarker(**json.loads(marker_json))
        return self._marker

    def exists(self) -> bool:
        return self.marker().number >= 0

    def create(self, seed: "Table | str | None" = None) -> Self:
        """Create the table if it does not exist, optionally seeded from another table or a Parquet path.

        Seed files are referenced in place and are never copied or modified.
        """
        if self.exists():
            return self
        if isinstance(seed, Table):
            seed_paths = {
                name: map(seed.path, folders)
                for name, folders in seed.marker().folders.items()
            }
        else:
            seed_paths = {name: [seed] for name in self._partitions_of_a_seed() if seed}
        self.publish(
            {
                name: list(map(self._files.absolute, paths))
                for name, paths in seed_paths.items()
            }
        )
        return self

    def partitions(self) -> list[str]:
        return [name for name in self.marker().folders if name != LEDGER]

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the published folders of the given partitions, or of all except the ledger by default."""
        by_partition = self.marker().folders
        names = (
            by_partition.keys() - {LEDGER}
            if partitions is None
            else by_partition.keys() & set(partitions)
        )
        return [folder for name in sorted(names) for folder in by_partition[name]]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return self.scan(self.folders(partitions))

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        self.publish(self.write(self.conform(rows)), batch=batch)

    def replace(self, rows: DataFrame, batch: int | None = None) -> None:
        self.publish(self.write(self.conform(rows)), self.partitions(), batch)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Align columns to the table schema by name. Unlike `DataFrame.to` alone, this rejects missing columns."""
        return rows.select(*self.schema.names).to(self.schema)

    def write(self, rows: DataFrame, partition: Column | None = None) -> Folders:
        """Stage rows, which are not visible to readers until the returned folders are published."""
        folder = self.new_folder()
        partition = self.partition if partition is None else partition
        if partition is None:
            rows.write.parquet(self.path(folder))
            return {ROWS: [folder]}
        rows.withColumn("part", partition).write.parquet(
            self.path(folder), partitionBy="part"
        )
        names = (
            name
            for name in self._files.names(self.path(folder))
            if name.startswith("part=")
        )
        return {name.removeprefix("part="): [f"{folder}/{name}"] for name in names}

    def write_few(
        self, rows: Iterable[Mapping], schema: StructType, partition: str = LEDGER
    ) -> Folders:
        """Stage a small number of dicts without running a Spark job. Writes to the ledger by default.

        Ledger rows published in the same commit as a change let a restarted job detect that it was applied.
        """
        folder, buffer = self.new_folder(), io.BytesIO()
        pq.write_table(create_arrow_table(rows, schema), buffer)
        self._files.write(f"{self.path(folder)}/rows.parquet", buffer.getvalue())
        return {partition: [folder]}

    def ledger(self, schema: StructType) -> DataFrame:
        return self.scan(self.folders([LEDGER]), schema)

    def publish(
        self, added: Folders, replaced: Collection[str] = (), batch: int | None = None
    ) -> None:
        """Atomically clear the `replaced` partitions and add the staged folders."""
        previous = self.marker()
        folders = {
            name: paths
            for name, paths in previous.folders.items()
            if name not in replaced
        }
        folders |= {
            name: folders.get(name, []) + paths for name, paths in added.items()
        }
        marker = CommitMarker(
            folders,
            added,
            previous.batch if batch is None else batch,
            previous.number + 1,
        )
        self._files.write_atomically(
            self._marker_path(marker.number), json.dumps(asdict(marker))
        )
        self._marker = marker
        if self.spark.conf.get(self._view_setting(), None) == self.location:
            self.register_view()

    def register_view(self) -> None:
        """Register a temp view named after the table's folder, refreshed on each commit in this session."""
        self.read().createOrReplaceTempView(self.location.rpartition("/")[2])
        self.spark.conf.set(self._view_setting(), self.location)

    def scan(
        self, folders: Sequence[str] | Folders, schema: StructType | None = None
    ) -> DataFrame:
        """Read the given folders, whether or not they have been published."""
        schema = schema or self.schema
        folders = dict.fromkeys(
            chain(*folders.values()) if isinstance(folders, dict) else folders
        )
        managed_paths = [
            escape_glob_path(self.path(folder))
            for folder in folders
            if _MANAGED_FOLDER_PATTERN.search(folder)
        ]
        # Scan each seed separately, since it may encode partition columns in its folder names.
        seed_paths = [
            [escape_glob_path(folder)]
            for folder in folders
            if not _MANAGED_FOLDER_PATTERN.search(folder)
        ]
        dfs = [
            self.spark.read.schema(schema).parquet(*paths)
            for paths in (managed_paths, *seed_paths)
            if paths
        ]
        if not dfs:
            return create_local_df(self.spark, [], schema)
        return reduce(DataFrame.unionByName, dfs).select(*schema.names)

    def new_folder(self) -> str:
        return f"data-{uuid.uuid4().hex}"

    def path(self, folder: str) -> str:
        """Resolve a folder's path. Managed folders use relative paths so that the table can be relocated."""
        return f"{self.location}/{folder}" if folder.startswith("data-") else folder

    def _partitions_of_a_seed(self) -> list[str]:
        return [ROWS]

    def _marker_path(self, version: int) -> str:
        return f"{self.location}/_markers/{version:08d}.json"

    def _view_setting(self) -> str:
        return f"spark.shelfmark.view.{self.location.rpartition('/')[2]}"


class HistoryTable(Table):
    """An SCD Type 2 table that partitions current and closed rows separately, so merges skip closed rows.

    With a `scope_column`, such as the distributor, a merge can be restricted to specific values. The first
    scoped merge partitions the current rows by that column; later ones rewrite only the partitions in scope.
    """

    CURRENT, CLOSED = "current", "closed"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        scope_column: str | None = None,
    ):
        super().__init__(spark, location, schema, self._by_state(lit(self.CURRENT)))
        self.scope_column = scope_column

    def current(self, scope: Collection | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the given scope column values."""
        current_df = super().read(self._current_partitions(scope)).filter("is_current")
        return (
            current_df
            if scope is None
            else current_df.filter(null_safe_isin(self.scope_column, scope))
        )

    def closed(self) -> DataFrame:
        return super().read([self.CLOSED]).filter("NOT is_current")

    def read(self) -> DataFrame:
        current_folders = dict(self.marker().folders)
        closed_folders = current_folders.pop(self.CLOSED, [])
        current_folders.pop(LEDGER, None)
        if current_folders == {self.CURRENT: closed_folders}:
            return self.scan(closed_folders)
        # A seed contains both current and closed rows, and its current rows may have been superseded.
        return (
            self.scan(current_folders)
            .filter("is_current")
            .union(self.scan(closed_folders).filter("NOT is_current"))
        )

    def write_merge(
        self, rows: DataFrame, scope: Collection | None = None
    ) -> tuple[Folders, list[str]]:
        """Stage the rows that replace `current(scope)` and return the arguments for `publish`."""
        if scope is None:
            return self.write(rows), self._current_partitions(scope)
        if unscoped_folders := self.folders([self.CURRENT]):
            rows = union_by_name(
                rows,
                self.scan(unscoped_folders).filter(
                    col("is_current") & ~null_safe_isin(self.scope_column, scope)
                ),
            )
        scope_partition = concat(
            lit(f"{self.CURRENT}."), coalesce(sha1(self.scope_column), lit("null"))
        )
        return self.write(
            rows, self._by_state(scope_partition)
        ), self._current_partitions(scope)

    def _current_partitions(self, scope: Collection | None) -> list[str]:
        if scope is None:
            return [name for name in self.partitions() if name != self.CLOSED]
        suffixes = (
            "null" if value is None else hashlib.sha1(value.encode()).hexdigest()
            for value in scope
        )
        return [self.CURRENT, *(f"{self.CURRENT}.{suffix}" for suffix in suffixes)]

    def _by_state(self, current_partition: Column) -> Column:
        return when(col("is_current"), current_partition).otherwise(self.CLOSED)

    def _partitions_of_a_seed(self) -> list[str]:
        return [self.CURRENT, self.CLOSED]


class ValidatedTables:
    """A clean table and a quarantine table, written in one pass and published in a single commit."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        clean: StructType,
        quarantine: StructType,
    ):
        self._schemas = {"clean": clean, "quarantine": quarantine}
        self.store = Table(
            spark,
            location,
            clean,
            when(isnull("reason"), "clean").otherwise("quarantine"),
        )

    def clean(self) -> DataFrame:
        return self._read("clean")

    def quarantine(self) -> DataFrame:
        return self._read("quarantine")

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append rows with a `reason` to the quarantine table and all other rows to the clean table."""
        self.store.publish(self._write(rows), batch=batch)

    def replace(self, rows: DataFrame) -> None:
        self.store.publish(self._write(rows), self._schemas)

    def _write(self, rows: DataFrame) -> Folders:
        is_clean = isnull("reason")
        clean_cols, quarantine_cols = (
            set(schema.names) for schema in self._schemas.values()
        )
        routed_df = rows.select(
            *sorted(clean_cols & quarantine_cols),
            *(
                when(is_clean, col(name)).alias(name)
                for name in sorted(clean_cols - quarantine_cols)
            ),
            *(
                when(~is_clean, col(name)).alias(name)
                for name in sorted(quarantine_cols - clean_cols)
            ),
        )
        return self.store.write(routed_df)

    def _read(self, partition: str) -> DataFrame:
        return self.store.scan(
            self.store.folders([partition]), self._schemas[partition]
        )
