"""Small synthetic corpora with edge cases that every operator must handle."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from jobgauge.llm.documents import WORD, document_key

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "key rank node first place number digest check size count kind value start block words lines "
    "kept label score tokens offset lines_removed odd.name"
).split()
# Null, empty and whitespace-only texts, each also as a duplicate row and with a null id.
BLANK_ROWS = [(n, text) for text in (None, "", " \n\t\n") for n in (9000, 9000, None)]


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = True
) -> DataFrame:
    """Create a three-partition DataFrame from (id, text) or (id, text, language, source) rows."""
    padded_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or None,) for row in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in padded_rows], _SCHEMA
    )
    extra_columns = [lit("mine").alias(name) for name in CLASHING_COLUMNS if clashing]
    return spark.createDataFrame(table).repartition(3).select("*", *extra_columns)


def assert_passed_through(result: DataFrame, *outputs: str) -> None:
    """Assert the result has the input columns plus ``outputs``, with clashing columns unchanged."""
    assert result.columns == list(
        dict.fromkeys([*_SCHEMA.names, *CLASHING_COLUMNS, *outputs])
    )
    passthrough = [f"`{name}`" for name in CLASHING_COLUMNS if name not in outputs]
    assert {value for row in result.select(passthrough).collect() for value in row} == {
        "mine"
    }


def in_corpus_order(docs: DataFrame) -> list[tuple]:
    """Return the distinct (id, text) pairs, sorted by the document key that the operators use."""
    keyed_rows = {
        tuple(row) for row in docs.select(document_key(), "doc_id", "text").collect()
    }
    return [row[1:] for row in sorted(keyed_rows, key=lambda row: row[0])]


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row in the given columns."""
    return Counter(map(tuple, df.select(*columns).collect()))


def words(text: str | None) -> list[str]:
    return re.findall(WORD, text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def random_words(rng: random.Random, length: int, vocab_size: int = 5000) -> list[str]:
    """Generate synthetic words with a long-tailed frequency distribution."""
    to_letters = str.maketrans(string.digits, "aeiomnrstl")
    return [
        f"w{int(vocab_size ** rng.random())}".translate(to_letters)
        for _ in range(length)
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy with ``num_edits`` random word substitutions, insertions or deletions."""
    edited = list(original)
    for _ in range(num_edits):
        index = rng.randrange(len(edited) or 1)
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        edited[index : index + num_removed] = random_words(rng, num_added)
    return edited
