"""Access to the tables under a warehouse location, and reading of input tables by name."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.schemas import LOADED_TABLE_SCHEMAS, TABLE_SCHEMAS
from shelfmark.session import create_scratch_folder
from shelfmark.sources.files import Files, escape_glob_path
from shelfmark.sources.tables import HistoryTable, Table


class Warehouse:
    """The raw, staging, history and audit tables under one location.

    Tables are created on first access if they do not already exist. With a `seed` folder, new
    tables are initialized from the tables in that folder, which are not modified. Without a
    location, the warehouse uses a scratch folder that lasts for the lifetime of the application.
    """

    def __init__(
        self, spark: SparkSession, location: str | None = None, seed: str | None = None
    ):
        self.spark = spark
        self.location = str(
            location or create_scratch_folder(spark, "warehouse")
        ).rstrip("/")
        self.seed = seed
        self._tables: dict[str, Table] = {}

    def table(self, name: str) -> Table:
        if name not in self._tables:
            seed = _find_table(self.spark, self.seed, name) if self.seed else None
            self._tables[name] = _open_table(self.spark, self.location, name).create(
                seed
            )
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def register_views(self) -> None:
        """Register the tables as views so `spark.sql` can query them by name.

        The views reflect every load in this session. Call this again to pick up other applications' loads.
        """
        for name in LOADED_TABLE_SCHEMAS:
            self.table(name).register_view()

    def save(
        self, name: str, df: DataFrame, table_cls: type[Table] = Table
    ) -> DataFrame:
        """Overwrite the named table with a job's result and return the stored rows."""
        table = table_cls(self.spark, f"{self.location}/{name}", df.schema)
        table.replace(df)
        return table.read()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a folder of `<name>.parquet` paths or from a warehouse location."""
    source = _find_table(spark, data_dir, name)
    if source is None:
        raise FileNotFoundError(f"There is no table {name} in {data_dir}")
    if isinstance(source, Table):
        return source.read()
    return (
        spark.read.schema(TABLE_SCHEMAS[name])
        .parquet(escape_glob_path(source))
        .select(*TABLE_SCHEMAS[name].names)
    )


def _find_table(spark: SparkSession, data_dir: str, name: str) -> Table | str | None:
    parquet_path = f"{data_dir}/{name}.parquet"
    if Files(spark).exists(parquet_path):
        return parquet_path
    table = _open_table(spark, data_dir, name)
    return table if table.exists() else None


def _open_table(spark: SparkSession, location: str, name: str) -> Table:
    schema = TABLE_SCHEMAS[name]
    if "is_current" not in schema.names:
        return Table(spark, f"{location}/{name}", schema)
    scope_column = "distributor" if "distributor" in schema.names else None
    return HistoryTable(spark, f"{location}/{name}", schema, scope_column)
