"""Test prefix token counts against the reference tokenizer, encoding each prefix separately."""

import os
import random
import time
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from jobgauge.llm import token_counts
from jobgauge.llm.token_counts import (
    PrefixTables,
    count_tokens,
    longest_prefix,
    truncate_to_budget,
    with_prefix_tokens,
)
from tests.llm.corpus import (
    BLANK_ROWS,
    assert_passed_through,
    row_counts,
    documents,
    random_words,
)

# Contractions, special tokens, accents that combine or reorder, and characters that change class.
PIECES = [
    *"The J under, stand ing aaa 're 'LL 's ' r e v 12 ... !? </w>".split(),
    "<|startoftext|>",
    "<|endoftext|>",
    *" \n\t\0\x1c\x85\xa0 ​̸̣́̈́̌각क़",
    *"<>|éİΣςßǅ½中文",
    "\N{GRINNING FACE}",
    "\N{KELVIN SIGN}",
]


@pytest.fixture(scope="module")
def path() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def encoded_length(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_prefix_counts_match_reference_tokenizer(path, encoded_length, monkeypatch):
    monkeypatch.setattr(token_counts, "WORD_CACHE_BYTES", 200_000)
    rng = random.Random(0)
    builder = PrefixTables(Path(path).read_text(encoding="utf-8"))
    for _ in range(5):
        texts = ["".join(rng.choices(PIECES, k=rng.randrange(14))) for _ in range(400)]
        for text, table in zip(texts, builder.tables(pa.array(texts)), strict=True):
            assert table.tolist() == [
                encoded_length(text[:n]) for n in range(len(text) + 1)
            ], text


# Accents of several combining classes, some that decompose, and marks that block reordering.
MARKS = "\u0301\u0302\u0308\u0313\u0323\u0332\u0334\u0336\u0344\u0345\u0327\u0f73\u0e48\u064e"
BLOCKING_MARKS = "\u034f\u0489\u1df6\u09be\u0dcf\u0dca\u1161\u11a8\ufe0f"


def test_prefix_counts_are_exact_for_stacked_combining_marks(path, encoded_length):
    rng = random.Random(0)
    builder = PrefixTables(Path(path).read_text(encoding="utf-8"))

    def make_combining_sequence() -> str:
        marks = rng.sample(MARKS, rng.randrange(1, 5)) * 9 + rng.sample(
            BLOCKING_MARKS, 1
        )
        base = rng.choice(
            [*"aE\u0130\u03b1\u1f82\u1ec7\u09c7\u0dd9\u1100=' 1", "<|endoftext|>"]
        )
        return base + "".join(rng.choices(marks, k=rng.randrange(40)))

    texts = [
        make_combining_sequence()
        + make_combining_sequence()
        + rng.choice(["", "!", "s"])
        for _ in range(600)
    ]
    for text, table in zip(texts, builder.tables(pa.array(texts)), strict=True):
        assert table.tolist() == [
            encoded_length(text[:n]) for n in range(len(text) + 1)
        ], text


@pytest.mark.parametrize("marks", ["\u0301", MARKS, "\u0489", "\u0336\u0332"])
def test_handles_50000_combining_marks_within_time_limit(path, encoded_length, marks):
    builder = PrefixTables(Path(path).read_text(encoding="utf-8"))
    text = "e" + "".join(random.Random(0).choices(marks, k=50_000))
    start_time = time.process_time()
    (table,) = builder.tables(pa.array([text]))
    assert time.process_time() - start_time < 60
    assert [table[n] for n in (777, 50_001)] == [
        encoded_length(text[:n]) for n in (777, 50_001)
    ]


def test_counts_all_tokens_in_edge_case_rows(spark, path, encoded_length):
    long_text = " ".join(random_words(random.Random(0), 100_000))
    rows = [
        (1, long_text),
        (2, "a" * 20_000),
        (3, "it's" * 5000 + "e\u0301" * 5000),
        *BLANK_ROWS,
    ]
    counts_df = count_tokens(documents(spark, rows), path)
    assert row_counts(counts_df, "doc_id", "n_tokens") == Counter(
        (n, encoded_length(t)) for n, t in rows
    )
    assert_passed_through(counts_df, "n_tokens")
    assert count_tokens(documents(spark, []), path).collect() == []


def test_finds_longest_prefix_within_budget_for_non_monotonic_counts(
    spark, path, encoded_length
):
    text = "An extraordinarily long word"
    counts = [encoded_length(text[:n]) for n in range(len(text) + 1)]
    max_prefix_len = max(n for n, count in enumerate(counts) if count <= 2)
    assert max(counts[:max_prefix_len]) > 2

    docs = documents(spark, [(1, text), (2, None)])
    prefix_tokens_df = with_prefix_tokens(docs, path)
    prefix_lengths_df = prefix_tokens_df.select(
        "doc_id", longest_prefix(col("prefix_tokens"), lit(2))
    )
    assert dict(prefix_lengths_df.collect()) == {1: max_prefix_len, 2: 0}
    assert row_counts(count_tokens(docs, path, [2]), "chars_within_2") == {
        (max_prefix_len,): 1,
        (0,): 1,
    }
    truncated_df = truncate_to_budget(docs, path, 2)
    assert row_counts(truncated_df, "text", "n_tokens") == {
        (text[:max_prefix_len], 2): 1,
        (None, 0): 1,
    }


def test_rejects_unsupported_tokenizer(spark, path):
    with pytest.raises(ValueError, match="word-end"):
        count_tokens(
            documents(spark, []), str(Path(path).with_name("byte_bpe_50k.json"))
        )
