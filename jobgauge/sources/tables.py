"""Read and write the tables in a folder."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from jobgauge.operators.joins import HotKeys, find_hot_keys
from jobgauge.schema import POSTING_JOIN_TABLES, TABLE_SCHEMAS, Tables
from jobgauge.sources import files
from jobgauge.sources.scratch import create_scratch_folder
from jobgauge.sources.store import TableStore


class ParquetFolder(Mapping[str, DataFrame]):
    """Lazily opened tables, each stored as a ``<name>.parquet`` file or folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"No table {name} in {self.folder}")
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def __contains__(self, name: object) -> bool:
        return name in TABLE_SCHEMAS and files.exists(
            self.spark, f"{self.folder}/{name}.parquet"
        )

    def __iter__(self) -> Iterator[str]:
        return (name for name in TABLE_SCHEMAS if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def paths(self, name: str) -> list[str]:
        """Return a table's paths, relative to the folder."""
        return [f"{name}.parquet"]

    def hot_keys(self, name: str) -> dict:
        """Return an empty dict, since plain Parquet tables have no recorded hot keys."""
        return {}


def posting_hot_keys(tables: TableStore | ParquetFolder) -> dict[str, HotKeys]:
    """Return posting hot keys by column, sampling any not recorded by the last build or merge.

    Sampling is skipped when the joined table is small enough to broadcast.
    """
    recorded_keys = tables.hot_keys("job_posting")
    return recorded_keys | {
        column: find_hot_keys(tables["job_posting"], tables[join_table], column)
        for column, join_table in POSTING_JOIN_TABLES.items()
        if column not in recorded_keys
    }


def _require_tables(tables: Tables, folder: str, names: Sequence[str]) -> None:
    if not any(tables):
        raise FileNotFoundError(
            f"No warehouse at {folder}; build one with `jobgauge build`"
        )
    if missing := [name for name in names if name not in tables]:
        raise FileNotFoundError(f"The tables at {folder} lack: {', '.join(missing)}")


def open_store(spark: SparkSession, folder: str, *required: str) -> TableStore:
    """Open the existing ``TableStore`` in ``folder`` for reading and writing."""
    store = TableStore(spark, folder)
    _require_tables(store, folder, required)
    return store


def open_tables(
    spark: SparkSession, folder: str, *required: str
) -> TableStore | ParquetFolder:
    """Open the ``TableStore`` in ``folder``, falling back to plain ``<name>.parquet`` tables.

    Raises ``FileNotFoundError`` if the folder has no tables or a ``required`` table is missing.
    """
    store = TableStore(spark, folder)
    tables = store if store.version else ParquetFolder(spark, folder)
    _require_tables(tables, folder, required)
    return tables


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a single table from ``folder``."""
    return open_tables(spark, folder, name)[name]


def write_tables(spark: SparkSession, tables: Tables, folder: str) -> TableStore:
    """Write ``tables``, replacing their previous versions in one atomic commit."""
    store = TableStore(spark, folder)
    store.replace_all(tables)
    store.publish()
    return store


def create_working_copy(spark: SparkSession, folder: str, *names: str) -> str:
    """Copy tables to a scratch folder so they can be modified without affecting the originals."""
    tables = open_tables(spark, folder, *names)
    return write_tables(
        spark, {name: tables[name] for name in names}, create_scratch_folder(spark)
    ).folder
