"""The two feature views for co-training: text content, and page metadata and layout."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    replace,
    size,
    split,
    transform,
    xxhash64,
)

from jobgauge.llm.documents import bind_once, text_or_empty
from jobgauge.llm.words import IGNORE_CASE_AND_PUNCTUATION, split_words

PAGE_COLUMNS = ("lang", "source", "n_chars")
WORD_BUCKETS = 512
PAGE_BUCKETS = 512

# Byte classes for the character-shape trigram features. All other bytes fall into class 0.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"-()",
    "!?#$%&*+/<=>@[\\]^_`{|}~",
)
_CLASS_COUNT = len(_BYTE_CLASSES) + 1
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_SHAPE_BUCKETS = _CLASS_COUNT**3


def _sqrt_frequency_vectors(
    row_indices: np.ndarray, buckets: np.ndarray, n_rows: int, n_buckets: int
) -> np.ndarray:
    """Return each text's square-rooted bucket frequencies: a unit vector, quantized to uint8."""
    counts = np.bincount(
        row_indices * n_buckets + buckets, minlength=n_rows * n_buckets
    ).reshape(n_rows, n_buckets)
    frequencies = (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(
        np.float32
    )
    return np.rint(255 * np.sqrt(frequencies)).astype(np.uint8)


def content_view(texts: pa.Array) -> pa.Array:
    """Encode each full text as a byte vector of hashed words and character-shape trigrams."""
    words = split_words(texts, IGNORE_CASE_AND_PUNCTUATION)
    word_buckets = words.hashes.view(np.int64) & (WORD_BUCKETS - 1)
    classes = np.frombuffer(words.data.translate(_CLASS_OF_BYTE), np.uint8)
    shapes = (classes[:-2] * _CLASS_COUNT + classes[1:-1]) * _CLASS_COUNT + classes[2:]
    # A trigram spanning the separator between two texts belongs to neither; give it a fixed value.
    shapes[words.origins[1:] - 2] = 0
    row_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.diff(words.origins)
    )
    vectors = np.hstack(
        [
            _sqrt_frequency_vectors(
                words.owners(), word_buckets, len(texts), WORD_BUCKETS
            ),
            _sqrt_frequency_vectors(
                row_indices, shapes[: len(row_indices)], len(texts), _SHAPE_BUCKETS
            ),
        ]
    )
    return pa.array([vector.tobytes() for vector in vectors], pa.binary())


def page_view() -> Column:
    """Return hashed feature indices for a page's metadata, size and layout, ignoring its words."""
    text = text_or_empty()

    def log_bin(value: Column, bins_per_doubling: int) -> Column:
        return floor(log2(value) * bins_per_doubling)

    def hash_features(lines: Column) -> Column:
        def bin_line_fraction(subset: Column) -> Column:
            return floor(10 * size(subset) / size(lines))

        n_bytes = octet_length(text)
        n_separators = n_bytes - octet_length(replace(text, lit(" "))) + size(lines)
        features = [
            col("lang"),
            col("source"),
            log_bin(col("n_chars"), 1),
            log_bin(size(lines), 1),
            log_bin(n_bytes / size(lines), 2),
            log_bin(array_max(transform(lines, lambda line: octet_length(line))), 1),
            log_bin(n_bytes / n_separators, 3),
            log_bin(n_bytes / n_separators, 10),
            bin_line_fraction(array_distinct(lines)),
            bin_line_fraction(F.filter(lines, lambda line: line.endswith("."))),
        ]
        hashes = (
            xxhash64(lit(index), feature) for index, feature in enumerate(features)
        )
        return array(*(pmod(value, lit(PAGE_BUCKETS)) for value in hashes))

    return bind_once(split(text, "\n"), hash_features)


def view_matrix(batch: pa.RecordBatch | pa.Table, view: str) -> np.ndarray:
    """Convert the ``content`` or ``page`` column to a feature matrix with one row per document."""
    if view == "content":
        vectors = np.frombuffer(b"".join(batch[view].to_pylist()), np.uint8)
        return vectors.reshape(len(batch), WORD_BUCKETS + _SHAPE_BUCKETS) / np.float32(
            255
        )
    matrix = np.zeros((len(batch), PAGE_BUCKETS), np.float32)
    if len(batch):
        row_indices = pc.list_parent_indices(batch[view])
        buckets = pc.list_flatten(batch[view])
        matrix[row_indices.to_numpy(), buckets.to_numpy()] = 1
    return matrix
