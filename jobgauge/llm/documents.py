"""Document schema conventions and helpers shared by all corpus operators.

A document has an integer ``doc_id`` and a ``text``; some operators also read ``lang`` and
``source``. All are nullable and ids need not be unique, so rows are identified by a composite key
of the id and a content hash. Rows with the same key count as one document and get the same result.
The key also defines the corpus sort order: by id, nulls last, then by hash. Other columns pass
through unchanged, unless an operator's output column has the same name and overwrites them.
For empty input, every operator returns an empty result with its usual schema.
"""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` under ``base_path``."""
    return spark.read.parquet(f"{base_path.rstrip('/')}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract all leftmost, non-overlapping regex matches, or one capture group from each."""
    return regexp_extract_all(text, lit(pattern), group)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return transform(array(value), lambda x: func(x))[0]


def document_key(*extra_key_cols: str) -> Column:
    """Build a row's key from its id, its text and any extra columns that the result depends on."""
    content = [
        expr for name in ("text", *extra_key_cols) for expr in (isnull(name), col(name))
    ]
    rank = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    # Make the fields nullable to match the schema of a stored key. Otherwise joining the two needs
    # a cast, which makes Spark reshuffle rows that are already partitioned by key.
    return struct(rank, xxhash64("doc_id", *content)).cast(
        "struct<rank:long,version:long>"
    )


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def _join_by_key(
    docs: DataFrame, results: DataFrame, how: str, *extra_key_cols: str
) -> DataFrame:
    # Results grow with the corpus, so they are never broadcast. A shuffle hash join at least
    # avoids sorting the document texts.
    join_key = temp_column_name()
    keyed_results = results.withColumnRenamed("key", join_key).hint("shuffle_hash")
    return (
        docs.withColumn(join_key, document_key(*extra_key_cols))
        .join(keyed_results, join_key, how)
        .drop(join_key)
    )


def annotate_documents(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    *extra_key_cols: str,
) -> DataFrame:
    """Add or replace columns of ``docs`` from ``results``, which has at most one row per ``key``.

    ``build_columns`` receives each document's result as a struct, or null if there is none.
    """
    result_col = temp_column_name()
    packed = results.select(
        "key", struct(*results.drop("key").columns).alias(result_col)
    )
    joined = _join_by_key(docs, packed, "left", *extra_key_cols)
    return joined.withColumns(dict(build_columns(col(result_col)))).drop(result_col)


def exclude_documents(
    docs: DataFrame, rejected: DataFrame, *extra_key_cols: str
) -> DataFrame:
    """Return the documents whose key is not in the ``key`` column of ``rejected`` (anti join)."""
    return _join_by_key(docs, rejected.select("key"), "left_anti", *extra_key_cols)


def text_digest() -> list[Column]:
    """Return the hash columns ``digest`` and ``check``, a 96-bit fingerprint of ``text``."""
    return [xxhash64("text").alias("digest"), F.hash("text").alias("check")]


def distinct_texts(occurrences: DataFrame) -> DataFrame:
    """Deduplicate (``text``, ``place``) by text, with its ``first`` position and ``copies`` count.

    Partial aggregation merges duplicates before the shuffle, so frequent texts cause no skew.
    ``node`` is an arbitrary unique id that is only stable once the result is materialized.
    """
    return (
        occurrences.groupBy(*text_digest(), "text")
        .agg(F.min("place").alias("first"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
