"""Byte-level BPE encoding and decoding of whole corpora, with tiktoken-compatible token ids.

A rank file is converted to a SentencePiece model and broadcast. Each task splits its texts into
pre-tokens, encodes the distinct ones, and assembles each text's ids from the results, so no
shuffle is needed. Decoding looks up each id's piece and converts it back to bytes.
"""

import sys
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, normalizers, pre_tokenizers

from jobgauge.llm.arrays import (
    SLICE_BYTES,
    sizes_to_offsets,
    slices_by_weight,
    text_slices,
)
from jobgauge.llm.documents import text_or_empty, temp_column_name
from jobgauge.llm.piece_model import read_ranks, serialize_model, spell, unspell

# Standard byte-level pre-tokenization: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_IDS = pa.list_(pa.int32())
_ROUND_TRIP_COLUMNS = ("packed_ids", "decoded")


@cache
def _unsupported_characters() -> str:
    """Return letters and digits that ``regex`` supports but are too new for tokenizer libraries."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    alphanumeric_pattern = r"[\p{L}\p{N}]+"
    matched_chars = "".join(regex.findall(alphanumeric_pattern, all_chars))
    return normalizers.Replace(Regex(alphanumeric_pattern), "").normalize_str(
        matched_chars
    )


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _pack_ids(ids: pa.Array) -> pa.Array:
    offsets = pa.array(4 * sizes_to_offsets(_list_lengths(ids)), pa.int32())
    data = pa.py_buffer(ids.flatten().to_numpy().astype("<i4", copy=False))
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, offsets.buffers()[1], data]
    )


class Codec:
    """Encodes and decodes arrays of texts using a serialized model."""

    def __init__(self, model: bytes, pattern: str, unsupported_chars: str):
        self._model = SentencePieceProcessor(model_proto=model)
        piece_ids = list(range(self._model.unk_id()))
        self._tokens = pa.array(
            map(unspell, self._model.id_to_piece(piece_ids)), pa.binary()
        )
        self._ranks = pa.array(
            -np.array(self._model.get_score(piece_ids)).astype(np.int32)
        )
        self._pattern = regex.compile(pattern)
        self._disputed = unsupported_chars
        self._library_split = pre_tokenizers.Split(
            Regex(pattern), "removed", invert=True
        )

    def _pre_tokens(self, texts: pa.Array) -> pa.Array:
        """Pre-tokenize each text, using the slower ``tokenizers`` where ``regex`` could differ."""
        strings = texts.to_pylist()
        matches = [self._pattern.findall(text, concurrent=False) for text in strings]
        if self._disputed:
            for row in np.flatnonzero(
                pc.match_substring_regex(texts, f"[{self._disputed}]")
            ):
                matches[row] = [
                    token
                    for token, _ in self._library_split.pre_tokenize_str(strings[row])
                ]
        return pa.array(matches, pa.list_(pa.binary()))

    def _pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode pre-tokens as piece ids.

        A pre-token that is in the vocabulary maps to a single piece even if no merge produces it.
        """
        pieces = self._model.encode(
            list(map(spell, pre_tokens.to_pylist())), num_threads=1
        )
        vocab_ids = pc.index_in(pre_tokens, self._tokens)
        for row, piece in zip(
            np.flatnonzero(vocab_ids.is_valid()), vocab_ids.drop_null().to_pylist()
        ):
            pieces[row] = [piece]
        return pa.array(pieces, _IDS)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. ``texts`` must not contain nulls."""
        chunks = [pa.array([], _IDS)]
        for row_slice in text_slices(texts):
            pre_tokens = self._pre_tokens(texts[row_slice])
            distinct = pre_tokens.flatten().dictionary_encode()
            pieces = self._pieces(distinct.dictionary).take(distinct.indices)
            offsets = pieces.offsets.take(pre_tokens.offsets)
            chunks.append(
                pa.ListArray.from_arrays(offsets, self._ranks.take(pieces.flatten()))
            )
        return pa.concat_arrays(chunks)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each id list to bytes, or null if it is null or contains a null or unknown id."""
        chunks = [pa.array([], pa.binary())]
        for row_slice in slices_by_weight(_list_lengths(ids), SLICE_BYTES):
            batch_ids = ids[row_slice]
            tokens = self._tokens.take(pc.index_in(batch_ids.flatten(), self._ranks))
            offsets = pa.array(sizes_to_offsets(_list_lengths(batch_ids)), pa.int32())
            token_lists = pa.ListArray.from_arrays(
                offsets, tokens, mask=batch_ids.is_null()
            )
            chunks.append(pc.binary_join(token_lists, b""))
        return pa.concat_arrays(chunks)

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Encode and decode each text, returning its packed ids and decoded bytes."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [_pack_ids(ids), self.decode(ids)], _ROUND_TRIP_COLUMNS
        )


class ByteBpe:
    """Tokenizer built from a ``.tiktoken`` rank file, which only the driver needs to read.

    ``pattern`` splits texts into pre-tokens, which are encoded separately. There are no special
    tokens: a string such as ``<|endoftext|>`` is treated as ordinary text.
    """

    def __init__(
        self, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN
    ):
        if regex.compile(pattern).groups:
            raise ValueError("The split pattern must not have capturing groups")
        self.model = serialize_model(read_ranks(rank_file))
        # Each worker process has its own copy of a broadcast value and reuses it across tasks.
        settings = self.model, pattern, _unsupported_characters()
        self._per_worker = spark.sparkContext.broadcast({"settings": settings})

    def _apply(self, method: Callable, column: Column, result_type: str) -> Column:
        broadcast_state = self._per_worker

        def run(values: pa.Array) -> pa.Array:
            worker_state = broadcast_state.value
            if "codec" not in worker_state:
                worker_state["codec"] = Codec(*worker_state["settings"])
            return method(worker_state["codec"], values)

        # Mark as nondeterministic, or Spark may rerun the UDF for each expression using its result.
        return arrow_udf(run, result_type).asNondeterministic()(column)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode ``text`` into ``token_ids``, replacing any existing column of that name.

        Null or empty text yields an empty array, and long text is never truncated. Ties in merge
        rank are resolved leftmost first. All rows are preserved, including duplicates, and empty
        input returns an empty DataFrame.
        """
        ids = self._apply(Codec.encode, text_or_empty(), "array<int>")
        return docs.withColumn("token_ids", ids)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into ``decoded``, replacing any existing column of that name.

        The result is binary because a slice of a text's ids may end mid-character. An empty list
        yields empty bytes. A null list, or one containing a null or unknown id, yields null.
        """
        ids = col("token_ids").try_cast("array<int>")
        return encoded.withColumn("decoded", self._apply(Codec.decode, ids, "binary"))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in a single Python stage, for writing and verifying training files.

        Adds ``packed_ids``, the ids as little-endian 32-bit integers, and their ``decoded`` bytes.
        """
        temp_col = temp_column_name()
        result_type = "struct<packed_ids: binary, decoded: binary>"
        return (
            docs.withColumn(
                temp_col, self._apply(Codec.round_trip, text_or_empty(), result_type)
            )
            .withColumns({name: col(temp_col)[name] for name in _ROUND_TRIP_COLUMNS})
            .drop(temp_col)
        )
