"""Vectorised word splitting and hashing that avoids creating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from jobgauge.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, mix64

# Hashing is vectorised for words up to this many bytes. Longer words are hashed individually.
_SHORT_WORD_BYTES = 32


def _byte_table(separators: str, fold_case: bool) -> bytes:
    upper = string.ascii_uppercase if fold_case else ""
    from_chars = separators + upper
    to_chars = " " * len(separators) + upper.lower()
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


# Translation tables that preserve case, lowercase A-Z, or also treat punctuation as whitespace.
CASE_SENSITIVE = _byte_table(string.whitespace, fold_case=False)
IGNORE_CASE = _byte_table(string.whitespace, fold_case=True)
IGNORE_CASE_AND_PUNCTUATION = _byte_table(
    string.whitespace + string.punctuation, fold_case=True
)


class Words(NamedTuple):
    """Words in a batch of texts. ``starts``, ``ends`` and ``origins`` are offsets into ``data``."""

    data: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def _hash_words(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def read_chunk(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return uint64_view[positions] << (64 - 8 * np.minimum(remaining, 8)).view(
            np.uint64
        )

    sizes = ends - starts
    hashes = mix64(read_chunk(starts, sizes) + sizes.view(np.uint64) * GOLDEN_GAMMA)
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        next_chunk = read_chunk(starts[pending] + offset, sizes[pending] - offset)
        hashes[pending] = mix64(hashes[pending] ^ next_chunk)
        pending = pending[sizes[pending] > offset + 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return hashes


def _join_with_spaces(encoded: pa.Array | pa.ChunkedArray) -> pa.Buffer:
    """Concatenate all texts into one space-separated buffer."""
    texts = (
        encoded.combine_chunks() if isinstance(encoded, pa.ChunkedArray) else encoded
    )
    list_array = pa.LargeListArray.from_arrays([0, len(texts)], texts)
    return pc.binary_join(list_array, pa.scalar(b" ", texts.type))[0].as_buffer()


def split_words(texts: pa.Array | pa.ChunkedArray, translation_table: bytes) -> Words:
    """Split UTF-8 texts into words and compute a 64-bit hash of each. Null texts have no words."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    data = b" ".join([b"", _join_with_spaces(encoded), b" " * 8])
    text_offsets = 1 + sizes_to_offsets(pc.binary_length(encoded).to_numpy() + 1)
    normalized = data.translate(translation_table)
    is_word_byte = np.frombuffer(normalized, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    hashes = _hash_words(normalized, starts, ends)
    return Words(
        data, text_offsets, starts, ends, hashes, np.searchsorted(starts, text_offsets)
    )


def ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a hash of every n-gram of ``ngram_size`` consecutive words."""
    count = max(len(word_hashes) - ngram_size + 1, 0)
    ngrams = word_hashes[:count]
    for offset in range(1, ngram_size):
        ngrams = ngrams * GOLDEN_GAMMA + word_hashes[offset : offset + count]
    return mix64(ngrams)
