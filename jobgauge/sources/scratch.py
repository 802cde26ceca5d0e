"""Scratch storage for intermediate results that must survive executor loss."""

import functools
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from jobgauge.sources import files

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SHORT_LIVED_FOLDERS: ContextVar[list[str]] = ContextVar("short_lived_folders")
_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# Per-session stack of settings saved by active writes. The last to finish restores the original.
_SAVED_SETTINGS: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_SETTINGS_LOCK = Lock()


def _shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    path = files.make_temporary_folder(spark, _shared_folder(spark))
    _SHORT_LIVED_FOLDERS.get([]).append(path)
    return path


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete this block's scratch folders on exit, so long-running jobs don't accumulate them."""
    created_folders: list[str] = []
    token = _SHORT_LIVED_FOLDERS.set(created_folders)
    try:
        yield
    finally:
        _SHORT_LIVED_FOLDERS.reset(token)
        for path in created_folders:
            files.remove_temporary_folder(spark, path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a write finishes, rather than on garbage collection."""
    with _SETTINGS_LOCK:
        saved_values = _SAVED_SETTINGS.setdefault(spark, [])
        saved_values.append(spark.conf.get(_SHUFFLE_CLEANUP))
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            spark.conf.set(_SHUFFLE_CLEANUP, saved_values.pop())


def _write_and_read_back(
    df: DataFrame, folder: str, spark: SparkSession, partition_by: str | None = None
) -> DataFrame:
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.parquet(f"{folder}/rows", partitionBy=partition_by)
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    return materialized_df


def materialize(
    df: DataFrame, session: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, using ``session`` if given.

    This truncates the lineage, avoids recomputing a result with multiple consumers, and gives the
    planner accurate size statistics, so a later join broadcasts it if and only if it is small.
    With ``partition_by``, the size is known per partition.
    """
    spark = session or df.sparkSession
    return _write_and_read_back(df, create_scratch_folder(spark), spark, partition_by)


def materialize_and_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the number of rows matching a SQL condition."""
    materialized_df = materialize(df)
    return materialized_df, materialized_df.where(condition).count()


def copy_to_executors(df: DataFrame) -> list[str]:
    """Write ``df`` as Parquet files and distribute them to each executor's local disk.

    Tasks locate the files by passing the returned names to ``SparkFiles.get``. Unlike a broadcast,
    the files can be read incrementally. They are kept until the application exits because new
    executors need to fetch them.
    """
    spark = df.sparkSession
    folder = f"{files.make_temporary_folder(spark, _shared_folder(spark))}/rows"
    df.write.parquet(folder)
    file_names = list(files.glob_names(spark, f"{folder}/*.parquet"))
    for name in file_names:
        spark.sparkContext.addFile(files.qualify_path(spark, f"{folder}/{name}"))
    return file_names


def release(*dfs: DataFrame) -> None:
    """Delete the scratch files of materialized DataFrames that will not be read again."""
    for df in dfs:
        if folder := _MATERIALIZED_FOLDERS.pop(df, None):
            files.remove_temporary_folder(df.sparkSession, folder)


def materialized(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result and then delete its intermediate scratch folders.

    The job's first argument must be a DataFrame or another object with a ``sparkSession``.
    """

    @functools.wraps(job)
    def wrapper(df, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        folder = create_scratch_folder(spark)
        with short_lived_scratch(spark):
            return _write_and_read_back(job(df, *args, **kwargs), folder, spark)

    return wrapper
