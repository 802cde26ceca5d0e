"""Find links between families of near-duplicates without comparing all pairs of members.

Candidate family pairs come from a family-level join on member signatures. A member's shingle
overlap with any text of another family is at most its overlap with the union of that family's
shingles. Near-duplicates differ from their original by independent edits, so this upper bound is
tight, and a pair of families just below the threshold is pruned with one comparison per member.

Each remaining member is joined to the other family's *classes*: groups of texts with the same
signature, size and position, which pass or fail the filters together. It is verified against their
texts in passes of increasing size, stopping early for a family pair once a link is found.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
)

from jobgauge.llm.arrays import SLICE_BYTES, run_starts
from jobgauge.llm.jaccard import JaccardThreshold, verified_pairs
from jobgauge.operators.joins import lookup_join
from jobgauge.operators.unions import union_all
from jobgauge.sources.scratch import materialize, materialize_and_count, materialized

# Approximate comparisons per text and family in the first pass, and the growth factor per pass.
PASS_GROWTH = 16

# Shingles are bucketed modulo this value, which caps a family's pool but loosens the overlap bound.
_HASH_BUCKETS = 2**20
_POOL_SCHEMA = pa.schema({"family": pa.int64(), "pool": pa.list_(pa.int32())})


def _bucket_tokens(tokens: str) -> Column:
    return transform(tokens, lambda token: pmod(token, lit(_HASH_BUCKETS)).cast("int"))


def _postings(texts: DataFrame) -> DataFrame:
    """Explode texts by ``signature``, adding the ``class`` and the maximum overlap (``reach``)."""
    exploded = texts.selectExpr(
        "*", "inline(arrays_zip(signatures, misses)) AS (signature, lost)"
    )
    return exploded.selectExpr(
        "* EXCEPT (signatures, misses, lost)",
        "size - lost AS reach",
        "xxhash64(family, signature, size, lost) AS class",
    )


def _candidate_family_pairs(
    classes: DataFrame, sizes: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Pair each ``family`` with every larger candidate ``target`` in a different component."""
    signatures = classes.groupBy("signature").agg(
        expr("min(component) < max(component) AS is_open")
    )
    shared_signatures = materialize(signatures.where("is_open").drop("is_open"))
    family_stats = (
        lookup_join(classes, shared_signatures, "signature")
        .groupBy("signature", "family", "component")
        .agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
    )
    stats_struct = struct("members", "family", "component", "size", "reach")
    family_stats = lookup_join(family_stats, sizes, "family").select(
        "signature", stats_struct.alias("one")
    )
    family_stats = materialize(family_stats)
    max_overlap = least("one.reach", "other.reach")
    return (
        lookup_join(
            family_stats, family_stats.withColumnRenamed("one", "other"), "signature"
        )
        .where("one < other AND one.component <> other.component")
        .where(threshold.is_met(max_overlap, col("one.size"), col("other.size")))
        .selectExpr("one.family AS family", "other.family AS target")
        .distinct()
    )


def _merge_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union the shingle pools of consecutive rows with the same family."""

    def iter_runs() -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            families = batch["family"].to_numpy()
            for start, stop in pairwise(
                [*np.flatnonzero(run_starts(families)), len(batch)]
            ):
                yield families[start], batch["pool"][start:stop].flatten().to_numpy()

    buffer, buffered_bytes = {}, 0
    for family, runs in groupby(iter_runs(), key=lambda run: run[0]):
        pool = np.empty(0, np.int32)
        for _, shingles in runs:
            pool = np.union1d(pool, shingles)
        buffer[family], buffered_bytes = pool, buffered_bytes + pool.nbytes
        if buffered_bytes > SLICE_BYTES:
            yield pa.record_batch([list(buffer), list(buffer.values())], _POOL_SCHEMA)
            buffer, buffered_bytes = {}, 0
    yield pa.record_batch([list(buffer), list(buffer.values())], _POOL_SCHEMA)


def _build_shingle_pools(members: DataFrame) -> DataFrame:
    """Union each family's shingles into a ``pool``, pre-aggregating before the shuffle."""

    def merge_within_partitions(pools: DataFrame) -> DataFrame:
        sorted_pools = pools.sortWithinPartitions("family")
        return sorted_pools.mapInArrow(_merge_pools, "family long, pool array<int>")

    member_pools = members.select("family", _bucket_tokens("tokens").alias("pool"))
    return merge_within_partitions(
        merge_within_partitions(member_pools).repartition("family")
    )


def _filter_by_overlap_bound(
    members: DataFrame, classes: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Pair members with ``target`` families whose ``overlap`` upper bound meets the threshold."""
    size_aggs = count("*").alias("members"), F.min("size").alias("least_size")
    sizes = materialize(members.groupBy("family").agg(*size_aggs))
    family_pairs = materialize(_candidate_family_pairs(classes, sizes, threshold))
    targets = family_pairs.selectExpr("target AS family").distinct()
    pools = _build_shingle_pools(
        lookup_join(members, targets, "family", "left_semi")
    ).join(sizes, "family")
    candidates = lookup_join(members, family_pairs, "family")
    joined = lookup_join(
        candidates, materialize(pools.withColumnRenamed("family", "target")), "target"
    )
    max_overlap = size("tokens").cast("long") - size(
        array_except(_bucket_tokens("tokens"), "pool")
    )
    can_match = threshold.is_met(
        max_overlap, col("size"), greatest("least_size", max_overlap)
    )
    output_cols = candidates.drop("tokens", "component").columns
    return joined.where(can_match).select(*output_cols, max_overlap.alias("overlap"))


def _build_probes(
    candidates: DataFrame, classes: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Pair each ``node`` with the target classes that pass the filters, and their ``count``."""
    class_index = classes.selectExpr(
        "xxhash64(family, signature) AS list",
        "class",
        "count",
        "struct(size, reach) AS other",
    )
    postings = _postings(candidates).withColumn("list", xxhash64("target", "signature"))
    max_overlap = least("overlap", "reach", "other.reach")
    return (
        lookup_join(postings.drop("class"), class_index, "list")
        .where(threshold.is_met(max_overlap, col("size"), col("other.size")))
        .select("node", "family", "target", "class", "count")
    )


@materialized
def family_links(members: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return family pairs (``node``, ``other``) in different components that have similar texts.

    ``members`` contains ``signed_texts`` rows with their ``family`` and its ``component``.
    """
    members = materialize(members.drop("first", "digest", "check"))
    postings = _postings(members)
    by_class = postings.groupBy(
        "class", "signature", "family", "component", "size", "reach"
    )
    classes = materialize(by_class.count())
    candidates = materialize(_filter_by_overlap_bound(members, classes, threshold))
    token_sets = members.select("node", "family", "size", "tokens")
    pair_cols = ["family", "target"]

    probes, num_pending = materialize_and_count(
        _build_probes(candidates, classes, threshold)
    )
    probed_postings = lookup_join(
        postings, probes.select("class", "count").distinct(), "class"
    )
    bucket_expr = "pmod(xxhash64(node), count) AS turn"
    target_nodes = materialize(
        probed_postings.selectExpr("class", "node AS other", bucket_expr)
    )
    links = [probes.limit(0).select(*pair_cols)]
    start = 0
    while num_pending:
        stop = max(start, 1) * PASS_GROWTH
        pairs = lookup_join(
            probes, target_nodes.where(col("turn").between(start, stop - 1)), "class"
        )
        pairs = materialize(pairs.select("node", "other").distinct())
        similar_pairs = verified_pairs(pairs, token_sets, threshold).select(
            "family", "other_family"
        )
        links.append(materialize(similar_pairs.toDF(*pair_cols).distinct()))
        pending = probes.where(col("count") > stop).join(
            links[-1], pair_cols, "left_anti"
        )
        (probes, num_pending), start = materialize_and_count(pending), stop
    return union_all(links).toDF("node", "other")
