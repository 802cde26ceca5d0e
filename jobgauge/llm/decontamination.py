"""Benchmark decontamination: detect and remove documents with a fuzzy match of a benchmark item.

The benchmark is indexed in size-bounded shards, and the indexes are copied to every executor's
local disk. Each task then tokenizes its own documents and searches them against each shard in turn.
The corpus is therefore scanned once regardless of benchmark size, and the search shuffles no text.
"""

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    explode,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_count,
    split,
    struct,
    xxhash64,
)

from jobgauge.llm.arrays import bounded_batches
from jobgauge.llm.documents import (
    WORD,
    annotate_documents,
    document_key,
    exclude_documents,
)
from jobgauge.llm.edit_search import build_index, search
from jobgauge.llm.words import IGNORE_CASE_AND_PUNCTUATION, Words, split_words
from jobgauge.sources.scratch import copy_to_executors, materialize, materialized

# Approximate amount of benchmark text per index shard. A task loads one shard at a time.
SHARD_BYTES = 2**22
# Approximate number of document words per block. Each shard is loaded once per block.
BLOCK_WORDS = 2**21

_STORED_ROW_BYTES = 2**18
# Per-item overhead of the stored hashes, in equivalent bytes of text.
_ITEM_OVERHEAD_BYTES = 64
_MATCH_COLUMNS = ("edits", "first_word", "end_word")


@dataclass(frozen=True)
class MatchTolerance:
    """Maximum edit rate for a match, and the target recall at that rate.

    An edit is a word substitution, insertion or deletion. A match may have up to ``edit_share``
    edits per item word, at any item length. Recall is higher for closer matches, 1 for exact ones.
    """

    edit_share: float = 0.2
    recall: float = 0.99

    def __post_init__(self) -> None:
        if not (0 <= self.edit_share < 0.5 and 0 < self.recall < 1):
            raise ValueError(f"Not a usable tolerance: {self}")


def _distribute_indexes(benchmark: DataFrame, tolerance: MatchTolerance) -> list[str]:
    """Build each shard's index in a separate task and copy the indexes to all executors."""
    lowercased = benchmark.where("text IS NOT NULL").select(
        "item_id", lower("text").alias("text")
    )
    items = materialize(lowercased.distinct())
    total_bytes = (
        items.agg(F.sum(octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()[0] or 1
    )
    num_shards = math.ceil(total_bytes / SHARD_BYTES)

    def index_shard(shard: pa.Table) -> pa.Table:
        index = build_index(shard["text"], tolerance.edit_share, tolerance.recall)
        serialized = pickle.dumps((index, shard["item_id"].combine_chunks()))
        offsets = range(0, len(serialized), _STORED_ROW_BYTES)
        chunks = [serialized[offset : offset + _STORED_ROW_BYTES] for offset in offsets]
        return pa.table(
            {"shard": pa.repeat(shard["shard"][0], len(chunks)), "part": chunks}
        )

    sharded = items.withColumn("shard", pmod(xxhash64("item_id", "text"), num_shards))
    shards = sharded.repartition(num_shards, "shard").groupBy("shard")
    return copy_to_executors(
        shards.applyInArrow(index_shard, "shard long, part binary")
    )


def _load_indexes(names: Iterable[str]) -> Iterator[tuple[dict, pa.Array]]:
    """Yield each shard's index and item ids from the executor's local disk."""
    for name in names:
        with pq.ParquetFile(
            SparkFiles.get(name), buffer_size=_STORED_ROW_BYTES
        ) as index_file:
            rows = index_file.iter_batches(batch_size=1, use_threads=False)
            for _, chunks in groupby(rows, key=lambda row: row["shard"][0].as_py()):
                yield pickle.loads(b"".join(row["part"][0].as_py() for row in chunks))


def _tokenize_in_blocks(
    batches: Iterator[pa.RecordBatch], target_size: int
) -> Iterator[list[tuple[pa.RecordBatch, Words]]]:
    """Yield blocks of (batch without text, tokens), each about ``target_size`` words plus rows."""
    block, block_size = [], 0
    for batch in bounded_batches(batches):
        words = split_words(batch["text"], IGNORE_CASE_AND_PUNCTUATION)
        block.append((batch.drop_columns("text"), words))
        block_size += len(words.hashes) + len(batch)
        if block_size >= target_size:
            yield block
            block, block_size = [], 0
    if block:
        yield block


def _find_matches(
    texts: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    names = _distribute_indexes(benchmark, tolerance)
    block_words = BLOCK_WORDS

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _tokenize_in_blocks(batches, block_words):
            for index, item_ids in _load_indexes(names):
                for batch, words in block:
                    if matches := list(search(index, words)):
                        rows, items, *match_cols = (
                            pa.array(col, pa.int64()) for col in zip(*matches)
                        )
                        yield pa.record_batch(
                            [
                                *batch.take(rows).columns,
                                item_ids.take(items),
                                *match_cols,
                            ],
                            [*batch.schema.names, "item_id", *_MATCH_COLUMNS],
                        )

    fields = [
        texts.drop("text").schema.toDDL(),
        benchmark.select("item_id").schema.toDDL(),
    ]
    fields += [f"{name} long" for name in _MATCH_COLUMNS]
    return texts.mapInArrow(search_partition, ", ".join(fields))


@materialized
def _find_closest_matches(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    texts = docs.select(
        document_key().alias("key"), "doc_id", lower("text").alias("text")
    )
    matches = _find_matches(texts, benchmark, tolerance)
    return (
        matches.groupBy("key", "doc_id", "item_id")
        .agg(F.min(struct(*_MATCH_COLUMNS)).alias("closest"))
        .select("key", "doc_id", "item_id", "closest.*")
    )


def with_long_lines(benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Add a row, with the same item id, for each item line of at least ``min_words`` words.

    If lines were removed from a document, one such line may be all that remains of an item.
    """
    lines = split("text", "\n")
    long_lines = F.filter(
        lines, lambda line: regexp_count(line, lit(WORD)) >= min_words
    )
    return benchmark.withColumn("text", explode(array_union(array("text"), long_lines)))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return one row per document and matching ``benchmark`` item (``item_id``, ``text``).

    ``edits`` is the exact word-level edit distance of the closest match (the earliest on ties), and
    ``first_word`` and ``end_word`` give its span. Words are lowercased for comparison, and ASCII
    punctuation is treated as whitespace. Every window is searched, regardless of text length.

    Null texts and texts without words never match, on either side. There is no other minimum item
    length. Duplicate documents and items are reported once, and null ids are treated like any other
    id. The result is empty if either input is empty.
    """
    return _find_closest_matches(docs, benchmark, tolerance).drop("key")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Add a ``contaminated`` flag and ``leaked_items``, the number of ``find_leaks`` matches."""

    def build_columns(result: Column) -> dict[str, Column]:
        leak_count = coalesce(result["count"], lit(0))
        return {"contaminated": leak_count > 0, "leaked_items": leak_count}

    return annotate_documents(
        docs,
        _find_closest_matches(docs, benchmark, tolerance).groupBy("key").count(),
        build_columns,
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return the rows of ``docs`` that have no ``find_leaks`` match, preserving all columns."""
    return exclude_documents(docs, _find_closest_matches(docs, benchmark, tolerance))
