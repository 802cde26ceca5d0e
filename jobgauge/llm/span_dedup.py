"""Span-level deduplication: remove repeated spans of consecutive sentences."""

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
    when,
)

from jobgauge.llm.arrays import bounded_batches, sizes_to_offsets, run_starts
from jobgauge.llm.documents import annotate_documents, document_key
from jobgauge.llm.words import IGNORE_CASE, Words, split_words
from jobgauge.operators.joins import lookup_join
from jobgauge.sources.scratch import materialize, materialized

# Sentence terminators, closing punctuation, and full-width terminators (no trailing space needed).
_STOPS = b".!?"
_CLOSERS = b"\"')]"
_WIDE_STOPS = "。！？"
_SPAN_SCHEMA = "start int, stop int, digest long, check int"


@dataclass(frozen=True)
class SpanRule:
    """Minimum size of a duplicate span: a number of ``sentences`` and ``min_bytes`` of words.

    A few long sentences pasted into the middle of another passage may contain no such span. Unless
    ``passage_words`` is None, at least two thirds of any repeat of that many words is also removed.
    """

    sentences: int = 3
    min_bytes: int = 50
    passage_words: int | None = 50

    def __post_init__(self) -> None:
        if any(length is not None and length < 1 for length in astuple(self)):
            raise ValueError(f"All lengths must be positive: {self}")


def _sentence_bounds(words: Words) -> np.ndarray:
    """Return sentence boundaries as word indices. Newlines and text ends also end a sentence."""
    data = np.frombuffer(words.data, np.uint8)
    is_stop, is_closer = (
        np.isin(np.arange(256), list(chars)) for chars in (_STOPS, _CLOSERS)
    )
    last_byte = data[words.ends - 1]
    prev_byte = data[words.ends - 2]
    is_boundary = np.append(
        True, is_stop[last_byte] | is_closer[last_byte] & is_stop[prev_byte]
    )
    is_boundary[np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))] = True
    is_boundary[words.bounds] = True
    return np.flatnonzero(is_boundary)


def _shortest_runs(
    offsets: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return (starts, stops) of the shortest qualifying spans that start or end at each sentence.

    ``offsets`` is the cumulative byte count before each sentence. Any longer span is covered by
    the shorter spans it contains.
    """
    indices = np.arange(len(offsets))
    min_stops = np.searchsorted(offsets, offsets + rule.min_bytes)
    max_starts = np.searchsorted(offsets, offsets - rule.min_bytes, "right") - 1
    starts = np.append(indices, np.minimum(indices - rule.sentences, max_starts))
    stops = np.append(np.maximum(indices + rule.sentences, min_stops), indices)
    packed_spans = np.sort(
        (starts << 32 | stops)[(starts >= 0) & (stops < len(offsets))]
    )
    return np.divmod(packed_spans[run_starts(packed_spans)], 2**32)


def _minimizer_spans(words: Words, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return (starts, stops) of spans covering two thirds of every ``window_size``-word window.

    Each span starts at the word with the minimum hash, so all copies of a passage select the same
    span, and adjacent windows usually do too (winnowing; Schleimer, Wilkerson and Aiken, 2003).
    """
    text_ids = words.owners()
    n_candidates = window_size // 3 + 1
    minimizers = words.hashes.view(np.int64) << 32 | np.arange(len(text_ids))
    covered = 1
    while step := min(covered, n_candidates - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    end_text_ids = text_ids[window_size - 1 :]
    starts = minimizers[
        np.flatnonzero(text_ids[: len(end_text_ids)] == end_text_ids)
    ] & (2**32 - 1)
    starts = starts[run_starts(starts)]
    return starts, starts + window_size - n_candidates + 1


def _extract_spans(batch: pa.RecordBatch, rule: SpanRule) -> pa.RecordBatch:
    """Return each span's document key, byte range up to the next sentence, and 96-bit hash."""
    texts = batch["text"]
    for terminator in _WIDE_STOPS:
        texts = pc.replace_substring(
            texts, terminator, ".".ljust(len(terminator.encode()))
        )
    words = split_words(texts, IGNORE_CASE)
    sentence_bounds = _sentence_bounds(words)
    text_ids = words.owners()
    spans = _shortest_runs(
        sizes_to_offsets(words.ends - words.starts)[sentence_bounds], rule
    )
    starts = sentence_bounds[spans[0]]
    ends = sentence_bounds[spans[1]]
    in_same_text = text_ids[starts] == text_ids[ends - 1]
    starts = starts[in_same_text]
    ends = ends[in_same_text]
    if rule.passage_words:
        starts, ends = np.hstack(
            [(starts, ends), _minimizer_spans(words, rule.passage_words)]
        )

    hash_bytes = words.hashes.tobytes()
    width = words.hashes.itemsize
    byte_ranges = zip((starts * width).tolist(), (ends * width).tolist())
    digests = b"".join(
        [xxhash.xxh3_128_digest(hash_bytes[low:high]) for low, high in byte_ranges]
    )
    rows = text_ids[starts]
    stops = np.minimum(
        np.append(words.starts, len(words.data))[ends], words.origins[rows + 1] - 1
    )
    return pa.record_batch(
        {
            "key": batch["key"].take(rows),
            "start": (words.starts[starts] - words.origins[rows]).astype(np.int32),
            "stop": (stops - words.origins[rows]).astype(np.int32),
            "digest": np.frombuffer(digests, np.int64)[::2],
            "check": np.frombuffer(digests, np.int32)[2::4],
        }
    )


@materialized
def _find_repeated_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return the sorted byte ranges (``cuts``) of duplicate spans for each affected document."""

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_extract_spans(batch, rule) for batch in bounded_batches(batches))

    texts = docs.select(document_key().alias("key"), "text")
    schema = f"{texts.select('key').schema.toDDL()}, {_SPAN_SCHEMA}"
    spans = materialize(texts.mapInArrow(hash_spans, schema))
    # Most spans are unique. Counting digests first filters them out before the expensive steps.
    duplicate_digests = materialize(
        spans.groupBy("digest").count().where("count > 1").select("digest")
    )
    candidates = materialize(
        lookup_join(spans, duplicate_digests, "digest", "left_semi")
    )
    first_occurrences = candidates.groupBy(
        "digest", col("check").alias("first_check")
    ).agg(F.min(struct("key", "start")).alias("first"))
    return (
        lookup_join(candidates, materialize(first_occurrences), "digest")
        .where("check = first_check AND struct(key, start) > first")
        .groupBy("key")
        .agg(sort_array(collect_set(struct("start", "stop"))).alias("cuts"))
    )


def _remove_spans(text: bytes, cuts: list[dict]) -> str:
    result, offset = bytearray(), 0
    for cut in cuts:
        result += text[offset : cut["start"]]
        offset = max(offset, cut["stop"])
        # Preserve the line break so the text before the span isn't merged with the next line.
        if text[offset - 1] == ord("\n") and result.endswith(b" "):
            result[-1] = ord("\n")
    return (result + text[offset:]).decode(errors="replace")


def _remove_spans_batch(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    deduplicated = [
        _remove_spans(text.as_py(), spans.as_py()) if spans.is_valid else None
        for text, spans in zip(texts, cuts)
    ]
    return pa.array(deduplicated, pa.string())


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove every sentence in a duplicate span from ``text`` and add ``chars_removed``.

    Spans are compared word by word, ignoring ASCII case and whitespace. The first occurrence is
    kept, ordered by document key and then by position, so duplicates within a single document are
    also removed.

    Null and empty texts, and those shorter than a span, are returned unchanged. Long texts are
    processed in full. No rows are dropped, duplicate rows get the same result, and empty input
    produces empty output.
    """

    def build_columns(annotation: Column) -> dict[str, Column]:
        affected_text = when(annotation.isNotNull(), col("text").cast("binary"))
        deduplicated = arrow_udf(_remove_spans_batch, "string")(
            affected_text, annotation["cuts"]
        )
        n_removed = coalesce(F.length("text") - F.length(deduplicated), lit(0))
        return {
            "text": coalesce(deduplicated, "text"),
            "chars_removed": n_removed.cast("long"),
        }

    return annotate_documents(docs, _find_repeated_spans(docs, rule), build_columns)
