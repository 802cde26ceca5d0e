"""Exact token counts for every prefix of every document, used for counting and truncation.

Truncating a text after its n-th token isn't the same as encoding the truncated text: the last word
may then take more or fewer tokens. A table of counts per prefix gives exact results for any number
of token budgets without re-encoding. Tokens never span whitespace, so a text's table is assembled
from per-word tables, which each worker computes once and caches.

The tokenizer is a ``tokenizers`` JSON file for byte-level BPE with end-of-word suffixes. BOS and
EOS tokens are not counted, and a special token's string inside a text counts as one token. Null
texts count as empty, long texts are counted in full, and rows are processed independently. Empty
input produces empty output.
"""

import operator
from array import array
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    left,
    reverse,
    size,
    transform,
)

from jobgauge.llm.arrays import sizes_to_offsets, text_slices
from jobgauge.llm.documents import text_or_empty
from jobgauge.llm.prefix_bpe import PrefixCounter, check_supported

# Each worker clears its word cache once it reaches approximately this size.
WORD_CACHE_BYTES = 160 * 2**20

_BYTES_PER_CACHE_ENTRY = 130


def _pretokenize(texts: pa.Array) -> pa.Array:
    """Prefix each text with a space, then split before whitespace and a word's period or comma.

    Spellings with equal token counts are normalised so that fewer words need a table: whitespace
    becomes a space, and an initial capital is lowercased unless a combining accent could follow.
    """
    joined = bytearray(b" ").join([b"", *texts.cast(pa.large_binary()).to_pylist()])
    data = np.frombuffer(joined, np.uint8)

    def is_between(values: np.ndarray, first: str, last: str) -> np.ndarray:
        return (values >= ord(first)) & (values <= ord(last))

    data[is_between(data, "\t", "\r")] = ord(" ")
    is_boundary = data == ord(" ")
    is_initial_capital = (
        is_boundary[:-2] & is_between(data[1:-1], "A", "Z") & (data[2:] < 128)
    )
    data[1:-1][is_initial_capital] += ord("a") - ord("A")
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary[1:] |= is_punctuation[1:] & is_between(data[:-1], "a", "z")
    offsets = np.append(np.flatnonzero(is_boundary), len(data))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


class PrefixTables:
    """Builds tables of prefix token counts for one tokenizer definition."""

    def __init__(self, definition: str):
        self._counter = PrefixCounter(definition)
        self._steps: dict[str, bytes] = {}
        self._cached_bytes = 0

    def _steps_of(self, words: list[str]) -> pa.Array:
        """Return each word's per-character token count deltas as packed 16-bit integers."""
        if self._cached_bytes > WORD_CACHE_BYTES:
            self._steps, self._cached_bytes = {}, 0
        cache = self._steps
        for word, counts in self._counter.count(
            [word for word in words if word not in cache]
        ):
            cache[word] = array("h", map(operator.sub, counts[1:], counts)).tobytes()
            self._cached_bytes += _BYTES_PER_CACHE_ENTRY + 3 * len(word)
        return pa.array([cache[word] for word in words], pa.large_binary())

    def tables(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's token counts for prefixes of 0, 1, 2, ... characters."""
        for chunk in text_slices(texts):
            words = _pretokenize(texts[chunk]).dictionary_encode()
            word_deltas = self._steps_of(words.dictionary.to_pylist()).take(
                words.indices
            )
            offsets = sizes_to_offsets(pc.utf8_length(texts[chunk]).to_numpy() + 1)
            deltas = np.frombuffer(word_deltas.buffers()[2], np.int16, offsets[-1])
            yield from (
                np.cumsum(row, dtype=np.int32)
                for row in np.split(deltas, offsets[1:-1])
            )


def _map_prefix_tables(
    docs: DataFrame, tokenizer_file: str, extract_fn: Callable[[np.ndarray], Sequence]
) -> Column:
    """Apply ``extract_fn`` to each text's prefix table and return an integer array column."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    check_supported(definition)
    # Each worker process has its own copy of a broadcast value and reuses it across tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def process_batch(texts: pa.Array) -> pa.Array:
        state = broadcast_state.value
        if "builder" not in state:
            state["builder"] = PrefixTables(state["definition"])
        return pa.array(
            list(map(extract_fn, state["builder"].tables(texts))), pa.list_(pa.int32())
        )

    return arrow_udf(process_batch, "array<int>")(text_or_empty())


def with_prefix_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``prefix_tokens``, whose element i is the token count of the first i characters.

    Once stored, the column can be queried with built-in functions, as in ``longest_prefix``.
    """
    return docs.withColumn(
        "prefix_tokens", _map_prefix_tables(docs, tokenizer_file, lambda table: table)
    )


def longest_prefix(prefix_tokens: Column, budget: Column) -> Column:
    """Return the character length of the longest prefix within a non-negative token budget."""
    within_budget = transform(
        reverse(prefix_tokens), lambda n_tokens: n_tokens <= budget
    )
    return size(prefix_tokens) - array_position(within_budget, True)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, budgets: Sequence[int] = ()
) -> DataFrame:
    """Add ``n_tokens`` and, per budget, the maximum prefix length as ``chars_within_<budget>``."""
    if any(budget < 0 for budget in budgets):
        raise ValueError("A budget of tokens can't be negative")

    def extract_counts(table: np.ndarray) -> list[int]:
        return [table[-1], *(np.flatnonzero(table <= budget)[-1] for budget in budgets)]

    counts = _map_prefix_tables(docs, tokenizer_file, extract_counts)
    column_names = ["n_tokens", *(f"chars_within_{budget}" for budget in budgets)]
    return docs.withColumns(
        {name: counts[i].cast("long") for i, name in enumerate(column_names)}
    )


def truncate_to_budget(docs: DataFrame, tokenizer_file: str, budget: int) -> DataFrame:
    """Truncate ``text`` to its longest prefix within ``budget`` tokens and add its ``n_tokens``."""
    if budget < 0:
        raise ValueError("A budget of tokens can't be negative")

    def find_cutoff(table: np.ndarray) -> list[int]:
        length = np.flatnonzero(table <= budget)[-1]
        return [length, table[length]]

    cutoff = _map_prefix_tables(docs, tokenizer_file, find_cutoff)
    output_columns = {
        "text": left("text", cutoff[0]),
        "n_tokens": cutoff[1].cast("long"),
    }
    return docs.withColumns(output_columns)
