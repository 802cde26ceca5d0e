"""Joins for skewed data, where one key may account for a large share of all rows.

A small table is broadcast after a size check. For a larger one, hot keys are detected up front by
sampling and then salted. The sample affects only how rows are partitioned, never the join result.
Adaptive query execution (AQE) alone isn't enough: it doesn't split a skewed join whose
partitioning is shared with an adjacent aggregate, such as a distinct count of the key, and it
measures skew by compressed input bytes, not by the join's output rows.
"""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    grouping,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from jobgauge.operators.unions import union_all
from jobgauge.session import run_concurrently
from jobgauge.sources.scratch import materialize, materialize_and_count, release

# Maps each hot key value, which may be null, to its number of salt buckets.
HotKeys = Mapping[object, int]

# A table up to this size is broadcast even if the session has automatic broadcasts turned off.
TINY_TABLE_BYTES = 2**20
# Fraction of rows sampled to estimate key frequencies.
SAMPLE_FRACTION = 0.001
# A key is hot if it has this many rows and would fill half of an average shuffle partition.
HOT_ROWS = 50_000
# Target rows per chunk and maximum number of chunks for ``chunked_broadcast_join``.
ROWS_PER_BROADCAST = 2_000_000
_MAX_BROADCASTS = 32

_SPLITS_PER_PARTITION = 8
# Any key beyond this limit has less than 0.1% of the rows and is left to AQE.
_MAX_HOT_KEYS = 1000


def _estimated_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def will_broadcast(rows: DataFrame) -> bool:
    """Return whether a table is small enough for ``lookup_join`` to broadcast it."""
    limit = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(rows) <= max(limit, TINY_TABLE_BYTES)


def find_hot_keys(left: DataFrame, right: DataFrame, key: str) -> HotKeys:
    """Find the values of ``key`` in ``left`` that would skew a join with ``right``.

    The result is empty if ``right`` is broadcast. Otherwise this eagerly samples the key column.
    """
    if will_broadcast(right):
        return {}
    sample = left.select(key).sample(SAMPLE_FRACTION, seed=0)
    counts = sample.rollup(key).agg(
        F.count("*").alias("rows"), grouping(key).alias("is_total")
    )
    top_counts = counts.orderBy(desc("is_total"), desc("rows")).take(1 + _MAX_HOT_KEYS)
    if not top_counts:
        return {}
    rows_per_partition = top_counts[0].rows / int(
        left.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return {
        value: math.ceil(_SPLITS_PER_PARTITION * row_count / rows_per_partition)
        for value, row_count, _ in top_counts[1:]
        if row_count >= max(HOT_ROWS * SAMPLE_FRACTION, rows_per_partition / 2)
    }


def _pieces(key: str, hot: HotKeys) -> Column:
    """Return the number of salt buckets for a row's key, which is 1 unless the key is hot."""
    num_buckets = when(isnull(key), hot.get(None, 1))
    if non_null := {value: count for value, count in hot.items() if value is not None}:
        buckets_by_key = map_from_arrays(
            lit(list(non_null)), lit(list(non_null.values()))
        )
        num_buckets = num_buckets.when(
            col(key).isin(*non_null), buckets_by_key[col(key)]
        )
    return num_buckets.otherwise(1)


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
    salt_by: str | None = None,
) -> DataFrame:
    """Join a large table to a lookup table with few rows per key (inner, left, semi or anti).

    Unless ``right`` is broadcast, the hot keys of ``left`` are salted and their ``right`` rows are
    replicated to every salt bucket. The salt comes from the integer column ``salt_by``, or else
    from the input partition id, which is stable across task retries and also spreads exact
    duplicates. A later filter can be pushed down through the salted join only with ``salt_by``.
    """
    if _estimated_bytes(right) <= TINY_TABLE_BYTES:
        return left.join(broadcast(right), key, how)
    hot = find_hot_keys(left, right, key) if hot is None else hot
    if not hot:
        return left.join(right, key, how)
    num_buckets = _pieces(key, hot)
    salt_source = col(salt_by) if salt_by else spark_partition_id()
    salted_left = left.withColumn("_salt", pmod(salt_source, num_buckets).cast("int"))
    replicated_right = right.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_left.join(replicated_right, [key, "_salt"], how).drop("_salt")


@contextmanager
def partitioned_alike(
    left: DataFrame, right: DataFrame, key: str, hot: HotKeys
) -> Iterator[list[DataFrame]]:
    """Co-partition and sort both tables by ``key`` once for all joins and aggregates in the block.

    Both are persisted to executor disk, and lost partitions are recomputed. They are yielded
    unchanged if ``right`` is broadcast, or if there are ``hot`` keys, which would skew partitions.
    """
    if hot or will_broadcast(right):
        yield [left, right]
        return
    spark = left.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sides = [
        df.repartition(num_partitions, key).sortWithinPartitions(key)
        for df in (left, right)
    ]
    try:
        # The planner knows a cached table's partitioning only after it has been materialized.
        run_concurrently(
            spark, *(df.persist(StorageLevel.DISK_ONLY).count for df in sides)
        )
        yield sides
    finally:
        for df in sides:
            df.unpersist()


def _with_file_row_index(rows: DataFrame) -> tuple[DataFrame, str | None]:
    """Add the Parquet row index if available. Return the DataFrame and the column name or None."""
    try:
        metadata = rows.metadataColumn("_metadata")
    except AnalysisException:
        return rows, None
    if "row_index" not in rows.select(metadata).schema[0].dataType.names:
        return rows, None
    return rows.withColumn("_place", metadata["row_index"]), "_place"


def left_join_each(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    hot: Mapping[str, HotKeys] | None = None,
) -> DataFrame:
    """Apply a left ``lookup_join`` for each entry of ``tables``, which maps join keys to tables.

    If the ``hot`` keys are supplied per column, this reads no data. If ``rows`` is read directly
    from Parquet, filters on the result are still pushed down to that scan.
    """
    if hot is None:
        hot = {key: find_hot_keys(rows, table, key) for key, table in tables.items()}
    joined, row_index_col = (
        _with_file_row_index(rows) if any(hot.values()) else (rows, None)
    )
    for key, table in tables.items():
        joined = lookup_join(
            joined, table, key, "left", hot.get(key, {}), row_index_col
        )
    return joined.drop("_place")


def chunked_broadcast_join(wide: DataFrame, narrow: DataFrame, key: str) -> DataFrame:
    """Inner join on an integer key that is unique in ``narrow``, without shuffling ``wide``.

    ``narrow`` is split into key ranges of bounded size, which are broadcast one at a time.
    If ``wide`` is roughly clustered by the key, each range scans only the matching part of it.
    Falls back to a shuffle join if too many chunks would be needed.
    """
    materialized, row_count = materialize_and_count(narrow)
    num_chunks = max(math.ceil(row_count / ROWS_PER_BROADCAST), 1)
    if num_chunks > _MAX_BROADCASTS:
        return wide.join(materialized, key)
    probs = [i / num_chunks for i in range(1, num_chunks)]
    bounds = (
        map(int, materialized.approxQuantile(key, probs, 0.1 / num_chunks))
        if probs
        else ()
    )
    joined_chunks = []
    for start, stop in pairwise([-(2**63), *bounds, 2**63]):
        in_range = col(key).between(start, stop - 1)
        chunk = broadcast(materialized.where(in_range))
        joined_chunks.append(materialize(wide.where(in_range).join(chunk, key)))
    release(materialized)
    return union_all(joined_chunks)


def collapse_hot_key_duplicates(rows: DataFrame, key: str, hot: HotKeys) -> DataFrame:
    """Deduplicate hot-key rows and add their count as ``copies``. Other rows aren't shuffled."""
    if not hot:
        return rows.withColumn("copies", lit(1))
    is_hot = _pieces(key, hot) > 1
    deduplicated = rows.where(is_hot).groupBy(*rows.columns).count()
    return rows.where(~is_hot).withColumn("copies", lit(1)).union(deduplicated)
