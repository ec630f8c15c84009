"""Versioned, atomically replaced storage for non-table outputs such as exports and models."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from shelfmark.schemas import columns
from shelfmark.sources.tables import ROWS, Table


class VersionedFolder:
    """An output stored as one folder per version; consumers call `folder` to locate the latest."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.store = Table(spark, location, columns())

    def replace(self, write_fn: Callable[[str], None]) -> None:
        """Call `write_fn` to populate a new folder, then publish it as the current version."""
        folder = self.store.new_folder()
        write_fn(self.store.path(folder))
        self.store.publish({ROWS: [folder]}, replaced=[ROWS])

    def folder(self) -> str:
        folders = self.store.folders()
        if not folders:
            raise FileNotFoundError(
                f"Nothing has been published in {self.store.location}"
            )
        return self.store.path(folders[0])
