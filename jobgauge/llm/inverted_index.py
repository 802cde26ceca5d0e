"""A document-partitioned inverted index of a corpus.

A *shard* is a size-bounded group of consecutive documents, indexed by the task that reads it, so
building needs no shuffle. Posting lists are split by shard: even for very frequent terms, no row or
task holds more than one shard's postings. Within a shard, documents are numbered in id order.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, translate

from jobgauge.llm.arrays import slices_by_weight, pack_buckets
from jobgauge.llm.documents import matches, text_or_empty
from jobgauge.sources.scratch import materialize

# Approximate amount of text per shard. A single longer document is not split.
SHARD_BYTES = 2**23

# A term is a sequence of characters other than ASCII control characters, spaces and punctuation.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Sentinel term that lists every document in a shard, with document lengths as the frequencies.
ALL_DOCUMENTS = ""

# Dtypes of the packed document numbers and term frequencies.
NUMBER = np.dtype("<u2")
FREQUENCY = np.dtype("<u4")

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_TERM_TRANSLATION_TABLE = bytes.maketrans(
    _SEPARATORS + string.ascii_uppercase.encode(),
    b" " * len(_SEPARATORS) + string.ascii_lowercase.encode(),
)
_SCHEMA = (
    "shard long, term string, df long, occurrences long, numbers binary, frequencies binary, "
    "ids array<long>"
)


def extract_terms(text: Column) -> Column:
    """Tokenize ``text`` into terms, lowercasing A-Z and keeping duplicates."""
    return matches(
        translate(text, string.ascii_uppercase, string.ascii_lowercase), TERM_PATTERN
    )


def _term_occurrences(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize like ``extract_terms``, returning the flattened terms and their document indices."""
    normalized = [
        text.translate(_TERM_TRANSLATION_TABLE)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    tokens = pc.ascii_split_whitespace(
        pa.array(normalized, pa.large_binary()).view(pa.large_string())
    )
    is_term = pc.not_equal(tokens.values, "")
    doc_indices = pc.list_parent_indices(tokens).filter(is_term)
    return tokens.values.filter(is_term).dictionary_encode(), doc_indices.to_numpy()


def _build_posting_lists(docs: pa.RecordBatch) -> pa.RecordBatch:
    docs = docs.sort_by("doc_id")
    terms, doc_indices = _term_occurrences(docs["text"])
    posting_keys = terms.indices.to_numpy().astype(np.int64) * len(docs) + doc_indices
    posting_keys, frequencies = np.unique(posting_keys, return_counts=True)
    num_terms = len(terms.dictionary)
    posting_keys = np.append(posting_keys, num_terms * len(docs) + np.arange(len(docs)))
    term_ids, doc_numbers = np.divmod(posting_keys, len(docs))
    doc_lengths = np.bincount(doc_indices, minlength=len(docs))
    frequencies = np.append(frequencies, doc_lengths)
    packed = pack_buckets(
        term_ids,
        numbers=doc_numbers.astype(NUMBER),
        frequencies=frequencies.astype(FREQUENCY),
    )
    doc_ids = pa.ListArray.from_arrays(
        np.append(np.zeros(num_terms + 1, int), len(docs)), docs["doc_id"]
    )
    return pa.record_batch(
        {
            "shard": pa.repeat(pc.min(docs["row"]), num_terms + 1),
            "term": pa.concat_arrays(
                [terms.dictionary.cast("string"), pa.array([ALL_DOCUMENTS])]
            ),
            "df": np.bincount(term_ids[frequencies > 0], minlength=num_terms + 1),
            "occurrences": np.bincount(term_ids, frequencies).astype(np.int64),
            "numbers": packed["numbers"],
            "frequencies": packed["frequencies"],
            "ids": doc_ids,
        }
    )


@dataclass(frozen=True)
class InvertedIndex:
    """Posting lists with one row per ``shard`` and ``term``. ``lists`` can be saved and reloaded.

    Each row has the document ``numbers`` and term ``frequencies``, plus the document frequency
    (``df``) and total term frequency (``occurrences``). The ``ALL_DOCUMENTS`` row also has ``ids``.
    """

    lists: DataFrame

    @classmethod
    def of(cls, docs: DataFrame) -> "InvertedIndex":
        """Index all terms in the ``text`` column in one scan. Each row counts as a document."""
        shard_bytes = SHARD_BYTES
        max_docs_per_shard = np.iinfo(NUMBER).max

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes = pc.binary_length(batch["text"]).to_numpy()
                weights = np.maximum(sizes, -(-shard_bytes // max_docs_per_shard))
                yield from (
                    _build_posting_lists(batch[shard])
                    for shard in slices_by_weight(weights, shard_bytes)
                )

        texts = docs.select(
            col("doc_id").cast("long"),
            text_or_empty().alias("text"),
            monotonically_increasing_id().alias("row"),
        )
        return cls(materialize(texts.mapInArrow(index_partition, _SCHEMA)))

    def totals(self) -> tuple[int, int]:
        """Return the number of documents with at least one term, and the total term occurrences."""
        shards = self.lists.where(col("term") == ALL_DOCUMENTS)
        num_docs, num_occurrences = shards.agg(
            F.sum("df"), F.sum("occurrences")
        ).first()
        return num_docs or 0, num_occurrences or 0
