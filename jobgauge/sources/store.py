"""A versioned store of Parquet tables with atomic multi-table commits.

Every write goes to a new folder, ``<table>/<write id>/``. It becomes visible when a JSON manifest
listing the current paths of all tables is published to ``_versions/``. A job that fails midway
therefore has no visible effect, and running reports keep the snapshot they opened. The store never
overwrites or deletes files. Only one job at a time may write to a folder.

Postings are also partitioned by month, in ``<table>/write=<write id>/stored_month=<month>/``.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import StructType

from jobgauge.operators.joins import HotKeys, find_hot_keys, lookup_join
from jobgauge.schema import Tables
from jobgauge.session import run_concurrently
from jobgauge.sources import files
from jobgauge.sources.months import (
    PARTITION_DATE_COLUMNS,
    MONTH_COLUMN,
    partition_by_month,
)
from jobgauge.sources.versions import get_latest_version, publish_version

# The column added by ``with_files`` that holds each row's data file path.
FILE_COLUMN = "_file"


class TableStore(Mapping[str, DataFrame]):
    """The latest published snapshot of a folder's tables, plus changes made through this instance.

    ``notes`` holds small metadata values that are published atomically with the tables.
    ``compression`` overrides the session's Parquet codec for new files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.version, manifest = get_latest_version(spark, self.folder)
        self.batch_id: int | None = manifest.get("batch_id")
        self.notes: dict[str, object] = manifest.get("notes", {})
        self.compression: str | None = None
        self._tables: dict[str, dict] = manifest.get("tables", {})

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, self.paths(name))

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def __len__(self) -> int:
        return len(self._tables)

    def paths(self, name: str) -> list[str]:
        """Return a table's folder and file paths, relative to the store root."""
        return list(self._tables[name]["paths"])

    def with_files(self, name: str) -> DataFrame:
        """Return a table with each row's data file path in ``FILE_COLUMN``."""
        relative_path = substring_index("_metadata.file_path", "/", -self._depth(name))
        return self[name].withColumn(FILE_COLUMN, relative_path)

    def is_by_month(self, name: str) -> bool:
        """Return whether a table supports partition pruning on ``MONTH_COLUMN``."""
        return self._tables[name].get("by_month", False)

    def hot_keys(self, name: str) -> dict[str, HotKeys]:
        """Return the hot keys recorded since the table's last write, keyed by column."""
        return {
            column: dict(keys)
            for column, keys in self._tables[name].get("hot", {}).items()
        }

    def note_hot_keys(self, name: str, join_tables: Mapping[str, str]) -> None:
        """Record a table's hot keys for readers. ``join_tables`` maps join keys to table names."""
        self._tables[name]["hot"] = {
            column: list(find_hot_keys(self[name], self[join_table], column).items())
            for column, join_table in join_tables.items()
            if join_table in self
        }

    def superseded_folders(self) -> list[str]:
        """List unreferenced folders: aborted or superseded writes, or their month partitions.

        They are safe to delete once no job is writing to the store or reading an older version.
        """
        current_paths = {path for name in self for path in self.paths(name)}
        referenced_paths = {
            "/".join(path.split("/")[:depth])
            for path in current_paths
            for depth in (2, 3)
        }

        def find_unreferenced(parent: str, pattern: str) -> Iterator[str]:
            for name in files.glob_names(
                self.spark, f"{self.folder}/{parent}/{pattern}"
            ):
                if (path := f"{parent}/{name}") not in referenced_paths:
                    yield f"{self.folder}/{path}"
                elif path not in current_paths:
                    yield from find_unreferenced(path, f"{MONTH_COLUMN}=*")

        table_names = sorted({*self, *self.notes.get("dropped", ())})
        return [
            folder for name in table_names for folder in find_unreferenced(name, "*")
        ]

    def replace(self, name: str, rows: DataFrame) -> None:
        """Replace a table's contents with ``rows``."""
        self._write(name, rows, kept=[])

    def replace_all(self, tables: Tables) -> None:
        """Replace multiple tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.replace, *table) for table in tables.items())
        )

    def append(self, name: str, rows: DataFrame, clustered: bool = False) -> None:
        """Append ``rows``, optionally already ``clustered`` by month, to a new or existing table."""
        self._write(name, rows, self.paths(name) if name in self else [], clustered)

    def drop(self, *names: str) -> None:
        """Remove tables from the manifest. Their files are kept, like those of older versions."""
        for name in names:
            del self._tables[name]
        self.notes["dropped"] = sorted({*self.notes.get("dropped", ()), *names})

    def replace_keys(self, name: str, keys_df: DataFrame, rows: DataFrame) -> None:
        """Upsert by deleting rows that match the single-column ``keys_df`` and inserting ``rows``.

        Only files that contain a match are rewritten. Only the key column is read from the rest.
        """
        target_df = self[name]
        (join_key,) = keys_df.columns
        hot_keys = find_hot_keys(target_df, keys_df, join_key)
        matched_df = lookup_join(
            self.with_files(name).select(join_key, FILE_COLUMN),
            keys_df,
            join_key,
            "left_semi",
            hot_keys,
        )
        stale_files = (
            row[FILE_COLUMN]
            for row in matched_df.select(FILE_COLUMN).distinct().collect()
        )
        kept_paths, rewrite_paths = self._split_files(name, stale_files)
        if rewrite_paths:
            retained_df = lookup_join(
                self._read(name, rewrite_paths),
                keys_df,
                join_key,
                "left_anti",
                hot_keys,
            )
            rows = rows.unionByName(retained_df)
        self._write(name, rows.select(*target_df.columns), kept_paths)

    def remove_rows(
        self, name: str, stale_files: Iterable[str], retained_df: DataFrame
    ) -> None:
        """Delete all rows except those in ``retained_df``, a subset of ``with_files(name)``.

        Only ``stale_files`` are rewritten, so they must cover every deleted row's ``FILE_COLUMN``.
        """
        kept_paths, rewrite_paths = self._split_files(name, stale_files)
        in_stale_file = col(FILE_COLUMN).isin(
            [path.removeprefix(f"{name}/") for path in rewrite_paths]
        )
        self._write(
            name,
            retained_df.where(in_stale_file).select(*self[name].columns),
            kept_paths,
            clustered=True,
        )

    def publish(self, batch_id: int | None = None) -> None:
        """Atomically commit all changes for new readers. Streams also record their ``batch_id``."""
        batch_id = self.batch_id if batch_id is None else batch_id
        manifest = {"batch_id": batch_id, "notes": self.notes, "tables": self._tables}
        publish_version(self.spark, self.folder, self.version + 1, manifest)
        self.version += 1
        self.batch_id = batch_id

    def _depth(self, name: str) -> int:
        return 3 if self.is_by_month(name) else 2

    def _split_files(
        self, name: str, stale_files: Iterable[str]
    ) -> tuple[list[str], list[str]]:
        """Return the file paths to keep and to rewrite, given the stale ``FILE_COLUMN`` values."""
        stale_files = set(stale_files)
        kept_paths, rewrite_paths = [], []
        for file_uri in sorted(self[name].inputFiles()):
            path = "/".join(file_uri.split("/")[-self._depth(name) :])
            (rewrite_paths if path in stale_files else kept_paths).append(
                f"{name}/{path}"
            )
        return kept_paths, rewrite_paths

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"])
        full_paths = [f"{self.folder}/{path}" for path in paths]
        if not self.is_by_month(name):
            return self.spark.read.schema(schema).parquet(*full_paths)
        reader = self.spark.read.schema(
            schema.add("write", "string").add(MONTH_COLUMN, "integer")
        )
        df = reader.option("basePath", f"{self.folder}/{name}").parquet(*full_paths)
        return df.drop("write", MONTH_COLUMN)

    def _write(
        self, name: str, rows: DataFrame, kept: list[str], clustered: bool = False
    ) -> None:
        # A table written by an earlier release keeps its partition layout until it is replaced.
        is_partitioned = (
            self.is_by_month(name)
            if kept
            else PARTITION_DATE_COLUMNS.get(name) in rows.columns
        )
        path = f"{name}/{'write=' * is_partitioned}{uuid.uuid4().hex}"
        output_df = (
            partition_by_month(rows, PARTITION_DATE_COLUMNS[name], clustered)
            if is_partitioned
            else rows
        )
        writer = (
            output_df.write.partitionBy(MONTH_COLUMN)
            if is_partitioned
            else output_df.write
        )
        writer.parquet(f"{self.folder}/{path}", compression=self.compression)
        schema = rows.schema.jsonValue()
        self._tables[name] = {
            "schema": schema,
            "paths": [*kept, path],
            "by_month": is_partitioned,
        }
