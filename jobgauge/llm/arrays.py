"""NumPy and Arrow building blocks for work inside tasks.

A ragged array is a flat array together with ``bounds``: row ``i`` is ``bounds[i]:bounds[i + 1]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks work on about this much text at a time, or on one text if it is longer.
SLICE_BYTES = 2**22

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit numbers."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The bounds of a ragged array whose rows have these sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for each start and size, one after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Which elements differ from the one before. Of sorted values, these are the distinct ones."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices that weigh at most ``limit``, or hold a single element."""
    bounds, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_rows: int = 2**14) -> Iterator[slice]:
    """Cut an array of texts into slices of bounded bytes and rows."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return slices_by_weight(np.maximum(sizes, -(-SLICE_BYTES // max_rows)), SLICE_BYTES)


def bounded_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches cut by ``text_slices`` of the column ``text``."""
    for batch in batches:
        yield from (batch[part] for part in text_slices(batch["text"]))


def pack_buckets(buckets: np.ndarray, **arrays: np.ndarray) -> dict[str, pa.Array]:
    """Columns with one row per bucket, holding that bucket's elements of each array as bytes.

    ``buckets`` must be sorted. A shuffle of such rows moves a fraction of the bytes, and takes a
    fraction of the time, that one row per element would.
    """
    starts = np.flatnonzero(run_starts(buckets))
    columns = {"bucket": pa.array(buckets[starts].astype(np.int64))}
    for name, values in arrays.items():
        offsets = pa.array(np.append(starts, len(values)) * values.itemsize, pa.int32())
        buffers = [None, offsets.buffers()[1], pa.py_buffer(values.tobytes())]
        columns[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return columns


def unpack_buckets(
    column: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """The elements in a column made by ``pack``, and how many each row holds."""
    sizes = pc.binary_length(column).to_numpy() // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(column.to_pylist()), dtype), sizes
