"""File system operations that Spark's readers and writers don't provide.

These use the Hadoop FileSystem API, so paths may be on any file system the cluster can reach.
"""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including the file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def is_same_path(spark: SparkSession, path: str, other_path: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    resolved = _resolve(spark, path), _resolve(spark, other_path)
    first, second = (fs.makeQualified(hadoop_path) for fs, hadoop_path in resolved)
    return first.equals(second)


def glob_names(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the names of files and folders that match a glob pattern, in descending order."""
    fs, hadoop_path = _resolve(spark, pattern)
    for status in reversed(fs.globStatus(hadoop_path) or ()):
        yield status.getPath().getName()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. An existing file is never overwritten."""
    fs, hadoop_path = _resolve(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job in the meantime")


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted when Spark exits."""
    path = f"{parent.rstrip('/')}/jobgauge-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Immediately delete a folder created by ``make_temporary_folder``. Other paths are ignored."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)
