"""A streaming output table that supports upserts by key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number

from jobgauge.sources.store import TableStore
from jobgauge.sources.tables import open_store


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table. Changes are appended, so write cost scales with the batch size.

    Readers keep the latest row for each key. Once the table has ``max_parts`` parts, they are
    compacted into one, which bounds the number of rows per key and of files to read.
    """

    name: str
    keys: Sequence[str]
    max_parts: int = 32

    def upsert(self, store: TableStore, df: DataFrame) -> None:
        """Insert or replace the rows of ``df``, which must have at most one row per key."""
        revision = lit(store.version + 1).cast("bigint")
        store.append(self.name, df.withColumn("_revision", revision))
        if len(store.paths(self.name)) >= self.max_parts:
            store.replace(
                self.name, self.current(store).withColumn("_revision", revision)
            )

    def current(self, store: TableStore, among: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally limited to keys that match ``among``."""
        df = store[self.name]
        if among is not None:
            df = df.join(among, among.columns, "left_semi").select(*df.columns)
        if len(store.paths(self.name)) > 1:
            rank = row_number().over(
                Window.partitionBy(*self.keys).orderBy(desc("_revision"))
            )
            df = df.withColumn("_age", rank).where("_age = 1")
        return df.drop("_revision", "_age")

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the latest published version of the table from ``folder``."""
        return self.current(open_store(spark, folder, self.name))
