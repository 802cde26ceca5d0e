"""Test byte-level BPE for parity with tiktoken and for lossless round trips."""

import base64
import os
import random
import struct
import sys
from collections import Counter
from pathlib import Path

import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from jobgauge.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from jobgauge.llm.piece_model import read_ranks, serialize_model, spell, unspell
from tests.llm.corpus import (
    BLANK_ROWS,
    assert_passed_through,
    row_counts,
    documents,
    random_words,
)

RANK_FILES = ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"]
SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXTS = [
    "It's  they'RE\t\n we'll've 'd\r\n\r\n  x   ",
    "<|endoftext|> <unk> <s> ▁ Ġ Ā \x00 \x1c\x1f \x85\xa0 　﻿�",
    "ｆｕｌｌ ﬁ é é Ω Ω ½ ٣٤ 一二三 안녕 👩‍👩‍👧 🇸🇬",
    "a" * 30_001 + " " * 5_000 + "=" * 7_777,
]


def rank_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def write_ranks(folder: Path, ranks: dict[bytes, int]) -> str:
    lines = [
        b"%s %d\n" % (base64.b64encode(token), rank) for token, rank in ranks.items()
    ]
    (folder / "own.tiktoken").write_bytes(b"".join(lines))
    return str(folder / "own.tiktoken")


def assert_equals_library(
    spark, path: str, rows: list[tuple], pattern=SPLIT_PATTERN
) -> None:
    ranks = read_ranks(path)
    reference = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    tokenizer = ByteBpe(spark, path, pattern)
    result = tokenizer.decode(
        tokenizer.encode(documents(spark, rows, clashing=False))
    ).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    for row in result:
        ids_match = row.token_ids == reference.encode_ordinary(row.text or "")
        assert ids_match and row.decoded == (row.text or "").encode(), row.text[:50]


@pytest.mark.parametrize("name", RANK_FILES)
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(0)
    alphabet = "".join(EDGE_CASE_TEXTS[:3])
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[0],
        " ".join(random_words(rng, 100_000)),
    ]
    assert_equals_library(spark, rank_file(name), [*enumerate(texts), *BLANK_ROWS])


def test_unicode_pretokenization_matches_tiktoken(spark, tmp_path):
    # These merges reveal whether a character is grouped with a letter, a digit or punctuation.
    merges = [
        bytes([byte]) + suffix for byte in range(256) for suffix in (b"a", b"1", b"!")
    ]
    path = write_ranks(
        tmp_path, SINGLE_BYTES | {token: 256 + n for n, token in enumerate(merges)}
    )
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    texts = (
        "".join(
            f"{chr(code)}a{chr(code)}1{chr(code)}!"
            for code in code_points[start : start + 256]
        )
        for start in range(0, len(code_points), 256)
    )
    assert_equals_library(spark, path, list(enumerate(texts)))


def test_supports_rank_gaps_and_tokens_unreachable_by_merges(spark, tmp_path):
    ranks = {b"abc": 9000, b"aa": 700, b"bcd": 400, b"cd": 500} | SINGLE_BYTES
    rows = list(enumerate(["abc", "abcabc abc", "aaaaa abcd", "aaa,abc"]))
    assert_equals_library(spark, write_ranks(tmp_path, ranks), rows, pattern=r"\w+|\W")


def test_serialized_model_works_with_standalone_sentencepiece():
    ranks = read_ranks(rank_file(RANK_FILES[1]))
    model = SentencePieceProcessor(model_proto=serialize_model(ranks))
    assert model.encode(spell(b" world")) == [ranks[b" world"]]
    assert model.get_score(ranks[b" world"]) == -ranks[b" world"]
    assert all(
        unspell(model.id_to_piece(rank)) == token for token, rank in ranks.items()
    )


def test_decode_returns_bytes_or_null_for_invalid_ids(spark, tmp_path):
    id_lists = [[195], [195, 169], [], None, [97, None], [256], [-1], [2**40]]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "n int, token_ids array<long>"
    )
    decoded = (
        ByteBpe(spark, write_ranks(tmp_path, SINGLE_BYTES))
        .decode(df)
        .orderBy("n")
        .collect()
    )
    assert [row.decoded for row in decoded] == [b"\xc3", "é".encode(), b"", *[None] * 5]


def test_preserves_columns_and_encodes_once_without_shuffle(spark, tmp_path):
    tokenizer = ByteBpe(spark, write_ranks(tmp_path, SINGLE_BYTES | {b"ab": 70_000}))
    docs = documents(spark, [(1, "abc"), (2, None)])
    encoded = tokenizer.encode(docs.selectExpr("*", "'mine' AS token_ids"))
    assert_passed_through(tokenizer.decode(encoded), "token_ids", "decoded")
    assert_passed_through(tokenizer.round_trip(docs), "packed_ids", "decoded")
    expected = Counter([(struct.pack("<2I", 70_000, 99), b"abc"), (b"", b"")])
    assert row_counts(tokenizer.round_trip(docs), "packed_ids", "decoded") == expected

    round_trip_df = tokenizer.round_trip(
        spark.range(3).selectExpr("string(id) AS text")
    )
    plan = round_trip_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("run(") == 1 and "Exchange" not in plan
    assert tokenizer.decode(tokenizer.encode(documents(spark, []))).collect() == []


@pytest.mark.parametrize(
    "ranks", [{b"a": 0}, *(SINGLE_BYTES | {b"ab": rank} for rank in (5, -1))]
)
def test_rejects_invalid_vocabularies(tmp_path, ranks):
    with pytest.raises(ValueError):
        read_ranks(write_ranks(tmp_path, ranks))
