"""Candidate filtering for the similarity join on lines (PPJoin; Xiao et al., 2008).

A line's tokens are sorted by ascending frequency. Two similar lines must share a prefix token, so
each line is added to the posting lists of its prefix tokens, and only lines in the same list are
compared. The length filter, the positional filter and a bitmap filter (Sandes et al., 2017) then
prune nearly all pairs without reading their tokens. None of them produces false negatives.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, desc

from jobgauge.llm.arrays import (
    bounded_batches,
    slices_by_weight,
    pack_buckets,
    concat_ranges,
    run_starts,
    mix64,
    unpack_buckets,
)
from jobgauge.llm.jaccard import JaccardThreshold
from jobgauge.llm.words import IGNORE_CASE, split_words
from jobgauge.sources.scratch import materialize

# Tokens are counted in this many hash cells, so the broadcast token order has a fixed size. Hash
# collisions overestimate frequencies, which adds comparisons but never loses a match.
COUNT_CELLS = 2**20
# Approximate maximum number of lines per split of a posting list.
PIECE_LINES = 4096

# Expected number of sampled lines per full split when estimating posting list lengths.
_SAMPLED_PER_PIECE = 16
# Only the longest lists are split. Any other has under a millionth of the postings.
_MAX_SPLIT_LISTS = 2**20
_CELLS_PER_BUCKET = 2**10
_POSTINGS_PER_BUCKET = 200_000
_PAIR_BATCH_SIZE = 2**18
# Tokenizing in chunks of this size keeps the working arrays small enough for memory to be reused.
_CHUNK_BYTES = 2**18
# Sort key layout, high to low bits: line index in the batch, token frequency level, token hash.
_LEVEL_SHIFT, _LINE_SHIFT = 42, 49
_TOKEN_MASK = 2**_LEVEL_SHIFT - 1
_POSTING_DTYPE = np.dtype(
    [
        ("token", "u4"),
        ("size", "i4"),
        ("misses", "i4"),
        ("node", "i8"),
        ("rank", "i8"),
        ("low_bits", "i8"),
        ("high_bits", "i8"),
    ]
)
_FILTERED_POSTINGS_SCHEMA = ", ".join(
    f"{name} long" for name in (*_POSTING_DTYPE.names, "partner")
)


def _distinct_token_keys(lines: pa.Array) -> np.ndarray:
    """Return the sorted keys of each line's distinct tokens, without frequency levels."""

    def compute_chunk_keys(chunk: slice) -> np.ndarray:
        words = split_words(lines[chunk], IGNORE_CASE)
        line_indices = words.owners() + chunk.start
        keys = line_indices << _LINE_SHIFT | words.hashes.view(np.int64) & _TOKEN_MASK
        keys.sort()
        return keys[run_starts(keys)]

    chunks = slices_by_weight(pc.binary_length(lines).to_numpy(), _CHUNK_BYTES)
    return np.concatenate([compute_chunk_keys(chunk) for chunk in chunks])


def _pack_counts(counts: np.ndarray) -> pa.RecordBatch:
    """Pack the nonzero cells and their counts into one row per bucket of cells."""
    cells = np.flatnonzero(counts).astype(np.uint32)
    return pa.record_batch(
        pack_buckets(cells // _CELLS_PER_BUCKET, cells=cells, lines=counts[cells])
    )


def _sum_packed_counts(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    """Sum the counts per cell across rows produced by ``_pack_counts``."""
    counts = np.zeros(COUNT_CELLS, np.int64)
    for batch in batches:
        np.add.at(
            counts,
            unpack_buckets(batch["cells"], np.uint32)[0],
            unpack_buckets(batch["lines"], np.int64)[0],
        )
    return counts


def _count_tokens(lines: DataFrame) -> np.ndarray:
    """Count the lines that contain each token, aggregated by hash cell.

    Counts are packed because every task fills a large fraction of the cells, so one row per cell
    would produce far more rows than there are lines.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_CELLS, np.int64)
        for batch in bounded_batches(batches):
            np.add.at(
                counts, _distinct_token_keys(batch["text"]) & (COUNT_CELLS - 1), 1
            )
        yield _pack_counts(counts)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _pack_counts(_sum_packed_counts(batches))

    schema = "bucket long, cells binary, lines binary"
    partial_counts = lines.select("text").mapInArrow(count_partition, schema)
    total_counts = materialize(
        partial_counts.repartition("bucket").mapInArrow(merge_counts, schema)
    )
    return _sum_packed_counts(total_counts.toArrow().to_batches())


def compute_token_order(lines: DataFrame) -> Broadcast:
    """Broadcast the token order: frequency ``levels`` per cell and the total ``tokens`` count."""
    counts = _count_tokens(lines)
    levels = np.minimum(2 * np.log2(counts + 1), 127).astype(np.uint8)
    order = {"levels": levels, "tokens": int(counts.sum())}
    return lines.sparkSession.sparkContext.broadcast(order)


def _sort_tokens_by_frequency(
    lines: pa.Array, order: Broadcast
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's token keys in ascending frequency order, and the line offsets."""
    keys = _distinct_token_keys(lines)
    keys |= (
        order.value["levels"][keys & (COUNT_CELLS - 1)].astype(np.int64) << _LEVEL_SHIFT
    )
    keys.sort()
    return keys, np.append(np.flatnonzero(run_starts(keys >> _LINE_SHIFT)), len(keys))


def ordered_tokens(lines: DataFrame, order: Broadcast) -> DataFrame:
    """Return each ``node`` with its hashed ``tokens``, in the order used to build its postings."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            keys, offsets = _sort_tokens_by_frequency(batch["text"], order)
            tokens = pa.ListArray.from_arrays(
                offsets.astype(np.int32), keys & _TOKEN_MASK
            )
            yield pa.record_batch({"node": batch["node"], "tokens": tokens})

    return lines.select("node", "text").mapInArrow(
        tokenize_batches, "node long, tokens array<long>"
    )


def _postings(
    batch: pa.RecordBatch, order: Broadcast, threshold: JaccardThreshold
) -> np.ndarray:
    """Build one posting per prefix token of each line. Lines must not be blank."""
    keys, offsets = _sort_tokens_by_frequency(batch["text"], order)
    sizes = np.diff(offsets)
    prefix_sizes = threshold.max_misses(sizes) + 1
    prefix_indices = concat_ranges(offsets[:-1], prefix_sizes)

    # Each token flips one of 128 bits, so Hamming distance is a lower bound on differing tokens.
    bits, is_high = 1 << (keys & 63), (keys >> 6) & 1
    high_bits = np.bitwise_xor.reduceat(bits * is_high, offsets[:-1])
    line_fields = {
        "size": sizes,
        "node": batch["node"].to_numpy(),
        "rank": batch["rank"].to_numpy(),
        "low_bits": np.bitwise_xor.reduceat(bits, offsets[:-1]) ^ high_bits,
        "high_bits": high_bits,
    }
    postings = np.empty(len(prefix_indices), _POSTING_DTYPE)
    postings["token"] = keys[prefix_indices]
    postings["misses"] = prefix_indices - np.repeat(offsets[:-1], prefix_sizes)
    for name, values in line_fields.items():
        postings[name] = np.repeat(values, prefix_sizes)
    return postings


def _plan_posting_list_splits(
    lines: DataFrame, order: Broadcast, threshold: JaccardThreshold
) -> np.ndarray:
    """Return a two-row array: the sorted tokens with oversized lists, and their split counts.

    Sampling affects only where lines are compared, never the result.
    """

    def extract_prefix_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            tokens = _postings(batch, order, threshold)["token"]
            yield pa.record_batch({"token": tokens.astype(np.int64)})

    fraction = min(_SAMPLED_PER_PIECE / PIECE_LINES, 1.0)
    sample_by_token = (
        lines.sample(fraction, seed=0)
        .mapInArrow(extract_prefix_tokens, "token long")
        .groupBy("token")
    )
    split_counts = sample_by_token.agg(
        ceil(count("*") / (fraction * PIECE_LINES)).alias("pieces")
    )
    longest_lists = (
        split_counts.where("pieces > 1")
        .orderBy(desc("pieces"), "token")
        .limit(_MAX_SPLIT_LISTS)
    )
    split_plan = materialize(longest_lists).toArrow().sort_by("token")
    return np.array([column.to_numpy() for column in split_plan.columns], np.uint32)


def _pieces(tokens: np.ndarray, split: np.ndarray) -> np.ndarray:
    """Look up the number of splits of each token's posting list."""
    if not split.size:
        return np.ones(len(tokens), np.uint32)
    nearest_tokens, split_counts = split.take(
        np.searchsorted(split[0], tokens), axis=1, mode="clip"
    )
    return np.where(nearest_tokens == tokens, split_counts, 1)


def _split_ids(postings: np.ndarray, split: np.ndarray) -> np.ndarray:
    """Return a salted 32-bit key per posting that identifies its split of the posting list."""
    salts = mix64(postings["node"]) % _pieces(postings["token"], split)
    return postings["token"] + salts.astype(np.uint32)


def _generate_candidate_pairs(
    postings: dict[str, np.ndarray], keys: np.ndarray, threshold: JaccardThreshold
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the index pairs that pass all filters, with the Hamming distance of their bitmaps.

    ``keys`` encodes split id and size, and is sorted. A line's candidates of equal or greater size
    therefore follow it contiguously, and no other postings are scanned.
    """
    sizes = postings["size"]
    max_sizes = threshold.max_partner_size(sizes, postings["misses"])
    stops = np.searchsorted(keys, keys + (max_sizes - sizes), "right")
    candidate_counts = np.maximum(stops - np.arange(len(keys)) - 1, 0)
    for chunk in slices_by_weight(candidate_counts, _PAIR_BATCH_SIZE):
        indices = np.arange(chunk.start, chunk.stop)
        left, right = np.repeat(indices, candidate_counts[chunk]), concat_ranges(
            indices + 1, candidate_counts[chunk]
        )
        distances = sum(
            np.bitwise_count((bits[left] ^ bits[right]).view(np.uint64))
            for bits in (postings["low_bits"], postings["high_bits"])
        )
        pair_sizes = sizes[left], sizes[right]
        is_candidate = threshold.is_met(
            (sum(pair_sizes) - distances) >> 1, *pair_sizes
        ) & (pair_sizes[0] <= max_sizes[right])
        yield left[is_candidate], right[is_candidate], distances[is_candidate].astype(
            np.int64
        )


def _filter_postings(
    records: np.ndarray, split: np.ndarray, threshold: JaccardThreshold
) -> pa.Table:
    keys = _split_ids(records, split).astype(np.int64) << 31 | records["size"]
    order = np.argsort(keys)
    postings = {
        name: records[name].astype(np.int64)[order] for name in _POSTING_DTYPE.names
    }
    may_match = _pieces(postings["token"], split) > 1
    no_candidate = np.iinfo(np.int64).max
    closest = np.full(len(order), no_candidate)
    for left, right, distances in _generate_candidate_pairs(
        postings, keys[order], threshold
    ):
        for line, candidate in ((left, right), (right, left)):
            may_match[line] = True
            is_earlier = postings["rank"][candidate] <= postings["rank"][line]
            np.minimum.at(
                closest, line[is_earlier], (distances << 32 | candidate)[is_earlier]
            )
    closest = closest[may_match]
    closest_nodes = postings["node"].take(closest & (2**32 - 1), mode="clip")
    columns = {name: values[may_match] for name, values in postings.items()}
    return pa.table(
        columns | {"partner": pa.array(closest_nodes, mask=closest == no_candidate)}
    )


def open_postings(
    lines: DataFrame, order: Broadcast, threshold: JaccardThreshold
) -> DataFrame:
    """Return the candidate postings of distinct ``lines`` (``node``, ``rank``, ``text``).

    A posting is kept if it passed the filters with another line, or if its list was split and so
    was only partly compared. ``partner`` is the best candidate of equal or lower rank, if any.
    """
    spark = lines.sparkSession
    split_plan = spark.sparkContext.broadcast(
        _plan_posting_list_splits(lines, order, threshold)
    )
    num_buckets = max(
        threshold.max_misses(order.value["tokens"]) // _POSTINGS_PER_BUCKET,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )

    def bucket_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            postings = _postings(batch, order, threshold)
            bucket_ids = _split_ids(postings, split_plan.value) % num_buckets
            sort_indices = np.argsort(
                bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
            )
            yield pa.record_batch(
                pack_buckets(
                    bucket_ids[sort_indices], postings=postings.take(sort_indices)
                )
            )

    def filter_bucket(bucket: pa.Table) -> pa.Table:
        return _filter_postings(
            unpack_buckets(bucket["postings"], _POSTING_DTYPE)[0],
            split_plan.value,
            threshold,
        )

    packed_postings = lines.mapInArrow(bucket_postings, "bucket long, postings binary")
    return packed_postings.groupBy("bucket").applyInArrow(
        filter_bucket, _FILTERED_POSTINGS_SCHEMA
    )
