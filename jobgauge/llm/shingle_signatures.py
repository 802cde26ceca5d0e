"""Prefix-filter signatures that any two documents with similar shingle sets must share.

Shingles are ordered and divided into classes by their document frequency over distinct texts.
A rare shingle in a set's prefix is a signature by itself. Frequent ones are combined in pairs, and
the most frequent in triples, which far fewer texts share; the prefix is extended to compensate
(partitioned k-wise signatures; Wang et al., "Local Similarity Search for Unstructured Text").
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from jobgauge.llm.arrays import (
    GOLDEN_GAMMA,
    SLICE_BYTES,
    bounded_batches,
    pack_buckets,
    concat_ranges,
    run_starts,
    unpack_buckets,
)
from jobgauge.llm.jaccard import JaccardThreshold
from jobgauge.llm.words import IGNORE_CASE, ngram_hashes, split_words
from jobgauge.sources.scratch import materialize, materialized

# A shingle's level is floor(log2(document frequency)). Starting at these levels, that is at 32 and
# at 1,024 texts, shingles are combined in pairs and in triples respectively.
COMBINATION_LEVELS = (5, 10)


def _shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> list[np.ndarray]:
    words = split_words(texts, IGNORE_CASE)
    ngrams = ngram_hashes(words.hashes, shingle_words)
    shingle_sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start >= shingle_words:
            shingles = np.sort(ngrams[start : stop - shingle_words + 1])
            shingle_sets.append(shingles[run_starts(shingles)])
        else:
            shingle_sets.append(
                ngram_hashes(words.hashes[start:stop], max(stop - start, 1))
            )
    return shingle_sets


def _prefix_combinations(
    tokens: np.ndarray, levels: np.ndarray, n_groups: int, max_misses: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute signatures for a set sorted rarest first, with ``n_groups`` groups per class.

    Only tokens of the same group are combined. A candidate that shares no k-combination of the
    tokens so far has at most k - 1 of each group, and misses the rest. The prefix ends where the
    misses would exceed ``max_misses``. With zero groups, tokens are not combined.
    """
    arities = 1 + np.searchsorted(
        COMBINATION_LEVELS if n_groups else (), levels, "right"
    )
    group_ids = arities * n_groups + (tokens % np.uint64(max(n_groups, 1))).astype(
        np.int64
    )
    order = np.argsort(group_ids, kind="stable")
    group_starts = np.searchsorted(group_ids[order], group_ids[order])
    ends_combination = np.empty(len(order), bool)
    ends_combination[order] = np.arange(len(order)) - group_starts >= arities[order] - 1
    misses = np.cumsum(ends_combination) - ends_combination

    # A level 0 token is unique to this text, so it counts as a miss and needs no signature.
    members = np.flatnonzero(
        (ends_combination & (misses <= max_misses) & (levels > 0))[order]
    )
    last_indices = order[members]
    signatures, results = tokens[last_indices], []
    for arity in range(1, len(COMBINATION_LEVELS) + 2):
        is_complete = arities[last_indices] == arity
        results.append((signatures[is_complete], misses[last_indices[is_complete]]))
        n_choices = np.where(is_complete, 0, members - group_starts[members])
        members = concat_ranges(group_starts[members], n_choices)
        last_indices = np.repeat(last_indices, n_choices)
        signatures = (
            np.repeat(signatures, n_choices) * GOLDEN_GAMMA + tokens[order[members]]
        )
    return tuple(map(np.concatenate, zip(*results)))


def compute_signatures(
    tokens: np.ndarray, levels: np.ndarray, threshold: JaccardThreshold
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's signatures, each with the miss count if it is a candidate's first match.

    Larger sets have more groups, so the combinations grow only in proportion to the prefix. Two
    sets match under the smaller one's grouping, so signatures cover every possible candidate size.
    """
    order = np.lexsort((tokens, levels))
    size = len(tokens)
    max_misses = threshold.max_misses(len(tokens))
    size_classes = range((size - max_misses).bit_length(), size.bit_length() + 1)
    min_sizes = [2 ** (bits - 1) for bits in size_classes]
    # The total of uncombined tokens across groups must be less than the overlap of similar sets.
    uncombined = sum(range(len(COMBINATION_LEVELS) + 1))
    group_counts = {
        min(allowed_misses // 2, (min_size - allowed_misses - 1) // uncombined)
        for min_size, allowed_misses in zip(
            min_sizes, map(threshold.max_misses, min_sizes)
        )
    }
    results = [
        _prefix_combinations(tokens[order], levels[order], n, max_misses)
        for n in group_counts
    ]
    signatures, misses = map(np.concatenate, zip(*results))
    order = np.lexsort((misses, signatures))
    unique_indices = order[run_starts(signatures[order])]
    return signatures[unique_indices], misses[unique_indices]


def _assign_blocks(texts: DataFrame) -> DataFrame:
    """Add a ``block`` id that groups adjacent rows into blocks of bounded text size."""

    def add_block_id(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            yield batch.append_column("block", pa.repeat(batch["node"][0], len(batch)))

    return texts.mapInArrow(add_block_id, f"{texts.schema.toDDL()}, block long")


def _hash_to_cells(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map shingles to counter cells, with the bucket in the high 32 bits and a tag in the low 32.

    Collisions are rare, and affect the shingle order but not the result.
    """
    bucket_ids = (shingles >> np.uint64(32)).astype(np.uint32) % np.uint32(n_buckets)
    return bucket_ids.astype(np.int64) << 32 | shingles.astype(np.uint32)


def _count_shared_shingles(
    blocks: DataFrame, shingle_words: int, n_buckets: int
) -> DataFrame:
    """Count all shingles and return the frequency levels of each block's non-unique ones.

    Counts are pre-aggregated to one entry per shingle and block, so even a passage shared by
    a third of all documents does not skew a bucket.
    """

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = np.flatnonzero(run_starts(batch["block"].to_numpy())).tolist()
            for start, stop in pairwise([*starts, len(batch)]):
                shingles = np.concatenate(
                    _shingle_sets(batch["text"][start:stop], shingle_words)
                )
                cells, counts = np.unique(
                    _hash_to_cells(shingles, n_buckets), return_counts=True
                )
                packed = pack_buckets(
                    cells >> 32, tags=cells.astype("u4"), counts=counts.astype("u4")
                )
                block_ids = pa.repeat(batch["block"][start], len(packed["bucket"]))
                yield pa.record_batch(packed | {"block": block_ids})

    def compute_levels(bucket: pa.Table) -> pa.Table:
        tags, sizes = unpack_buckets(bucket["tags"], np.uint32)
        _, cells = np.unique(tags, return_inverse=True)
        totals = np.bincount(cells, unpack_buckets(bucket["counts"], np.uint32)[0])[
            cells
        ]
        is_shared = totals > 1
        block_ids = np.repeat(bucket["block"].to_numpy(), sizes)[is_shared]
        packed = pack_buckets(
            block_ids,
            tags=tags[is_shared],
            levels=np.log2(totals[is_shared]).astype(np.uint8),
        )
        bucket_ids = pa.repeat(bucket["bucket"][0], len(packed["bucket"]))
        return pa.table(packed | {"block": packed["bucket"], "bucket": bucket_ids})

    return (
        blocks.select("block", "text")
        .mapInArrow(
            count_per_block, "bucket long, tags binary, counts binary, block long"
        )
        .groupBy("bucket")
        .applyInArrow(
            compute_levels, "bucket long, tags binary, levels binary, block long"
        )
    )


def _lookup_frequency_levels(cells: np.ndarray, block_levels: pa.Table) -> np.ndarray:
    """Look up each cell's level in a block's rows of ``_count_shared_shingles``; 0 if absent."""
    tags, sizes = unpack_buckets(block_levels["tags"], np.uint32)
    shared_cells = np.repeat(block_levels["bucket"].to_numpy(), sizes) << 32 | tags
    indices = (
        pc.index_in(cells, pa.array(shared_cells))
        .fill_null(len(shared_cells))
        .to_numpy()
    )
    return np.append(unpack_buckets(block_levels["levels"], np.uint8)[0], np.uint8(0))[
        indices
    ]


@materialized
def signed_texts(
    texts: DataFrame, shingle_words: int, threshold: JaccardThreshold
) -> DataFrame:
    """Replace ``text`` with similarity join columns, given distinct texts with unique ``node``.

    ``size`` is the number of distinct shingles of ``shingle_words`` words, and ``tokens`` are the
    hashes of those shared with other texts. ``signatures`` and ``misses`` come from
    ``compute_signatures``. The three arrays are null if a text has too many unique shingles to be
    similar to any other, which is the case for most texts.
    """
    blocks = materialize(
        _assign_blocks(texts).withColumn("bytes", octet_length("text"))
    )
    n_buckets = max(
        (blocks.agg(F.sum("bytes")).first()[0] or 0) // SLICE_BYTES,
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    shared_levels = materialize(
        _count_shared_shingles(blocks, shingle_words, n_buckets)
    )

    def add_signatures(block: pa.Table, block_levels: pa.Table) -> pa.Table:
        shingle_sets = _shingle_sets(block["text"], shingle_words)
        sizes = np.fromiter(map(len, shingle_sets), np.int64)
        all_levels = _lookup_frequency_levels(
            _hash_to_cells(np.concatenate(shingle_sets), n_buckets), block_levels
        )
        rows = []
        for tokens, levels in zip(shingle_sets, np.split(all_levels, np.cumsum(sizes))):
            if np.count_nonzero(levels) >= max(
                len(tokens) - threshold.max_misses(len(tokens)), 1
            ):
                signatures, misses = compute_signatures(tokens, levels, threshold)
                rows.append(
                    (
                        tokens[levels > 0].view(np.int64),
                        signatures.view(np.int64),
                        misses,
                    )
                )
            else:
                rows.append((None, None, None))
        result = block.drop_columns(["text", "block"]).append_column(
            "size", pa.array(sizes)
        )
        for name, values in zip(("tokens", "signatures", "misses"), zip(*rows)):
            result = result.append_column(name, pa.array(values, pa.list_(pa.int64())))
        return result

    passthrough_ddl = blocks.drop("text", "block", "bytes").schema.toDDL()
    signature_ddl = (
        "size long, tokens array<long>, signatures array<long>, misses array<long>"
    )
    cogrouped = (
        blocks.drop("bytes").groupBy("block").cogroup(shared_levels.groupBy("block"))
    )
    return cogrouped.applyInArrow(add_signatures, f"{passthrough_ddl}, {signature_ddl}")
