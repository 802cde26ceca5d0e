"""Test line deduplication against a brute-force comparison of all line pairs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from jobgauge.llm import line_lists, line_prefixes
from jobgauge.llm.line_dedup import remove_similar_lines
from jobgauge.llm.words import IGNORE_CASE, split_words
from jobgauge.operators.joins import lookup_join
from tests.llm.corpus import (
    BLANK_ROWS,
    assert_passed_through,
    row_counts,
    ascii_lower,
    documents,
    apply_random_edits,
    in_corpus_order,
    random_words,
    words,
)


def brute_force(ordered_rows: list[tuple], similarity: Fraction) -> dict:
    seen, results = set(), {}
    for doc_id, text in ordered_rows:
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            tokens = frozenset(words(ascii_lower(line)))
            if not (
                tokens
                and any(
                    len(tokens & prev) >= similarity * len(tokens | prev)
                    for prev in seen
                )
            ):
                retained_lines.append(line)
            seen.add(tokens)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            len(lines) - len(retained_lines),
        )
    return results


def random_rows(rng: random.Random) -> list[tuple]:
    originals = [
        random_words(rng, rng.choice([1, 3, 5, 9, 20, 60, 400]), 300) for _ in range(30)
    ]
    boilerplate = random_words(rng, 15)

    def generate_line() -> str:
        original = boilerplate if rng.random() < 1 / 3 else rng.choice(originals)
        return " ".join(
            apply_random_edits(rng, original, rng.randrange(2 + len(original) // 5))
        )

    texts = ["\n".join(generate_line() for _ in range(6)) for _ in range(90)]
    rows = [(rng.choice([n, n, n // 2, None]), text) for n, text in enumerate(texts)]
    long_line = random_words(rng, 60_000, 10**7)
    return [
        *rows,
        *rows[:5],
        *BLANK_ROWS,
        (-1, " ".join(long_line)),
        (-2, " ".join(long_line[900:])),
    ]


def test_removes_lines_similar_to_any_earlier_line(spark):
    rows = [
        (2, "a b c d e\r\nÄ\n\n\nb c d e\nonly here"),
        (1, "D c b A a\nä\n\nä"),
        (3, "b c d x y"),
        (4, "only  here"),
    ]
    result_df = remove_similar_lines(documents(spark, rows))
    # A 4/5 word overlap is exactly at the threshold. "b c d e" matches a line that is also removed.
    expected = [
        (1, "D c b A a\nä\n", 1),
        (2, "Ä\n\n\nonly here", 2),
        (*rows[2], 0),
        (4, "", 1),
    ]
    assert row_counts(result_df, "doc_id", "text", "lines_removed") == Counter(expected)
    assert_passed_through(result_df, "lines_removed")


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(documents(spark, [])).collect() == []


def test_tokenization_and_case_folding_are_ascii_only(spark):
    # Synthetic lines with separators and letters that Unicode treats differently from ASCII.
    lines = []
    for n, sep in enumerate(" \t\v\f\r\x00\x1c\x85\xa0\u2003"):
        lines += [
            f"a{n} b{n} c{n}",
            f"{sep}C{n}{sep}{sep}b{n} A{n} a{n}{sep}",
            sep,
            sep,
        ]
    shared_words = [f"w{n}" for n in range(790)]
    for letter in "äÄ":
        lines.append(" ".join([*shared_words, *(f"{letter}{n}" for n in range(100))]))
    rows = list(enumerate(lines))
    expected = brute_force(rows, Fraction("0.8"))
    result_df = remove_similar_lines(documents(spark, rows))
    assert row_counts(result_df, "doc_id", "text", "lines_removed") == Counter(
        expected.values()
    )


def test_token_counts_are_exact_without_exploding_tokens(spark, monkeypatch):
    rng = random.Random(2)
    num_buckets = line_prefixes.COUNT_CELLS
    texts = [" ".join(random_words(rng, 60, 10**7)) for _ in range(4000)]
    lines_df = documents(spark, enumerate(texts), clashing=False)
    map_in_arrow = type(lines_df).mapInArrow
    output_row_counts = []

    def spy_map_in_arrow(*args):
        output_row_counts.append(map_in_arrow(*args).count())
        return map_in_arrow(*args)

    monkeypatch.setattr(type(lines_df), "mapInArrow", spy_map_in_arrow)
    tokens = split_words(pa.array(texts), IGNORE_CASE)
    line_token_pairs = set(zip(tokens.owners().tolist(), tokens.hashes.tolist()))
    expected = np.bincount(
        [token % num_buckets for _, token in line_token_pairs], minlength=num_buckets
    )
    assert np.array_equal(line_prefixes._count_tokens(lines_df), expected)
    assert max(output_row_counts) < len(texts)


def test_join_size_scales_linearly_for_templated_lines(spark, monkeypatch):
    monkeypatch.setattr(line_prefixes, "PIECE_LINES", 8)

    def measure_max_join_rows(num_lines: int) -> int:
        join_row_counts = []

        def spy_lookup_join(*args):
            join_row_counts.append(lookup_join(*args).count())
            return lookup_join(*args)

        monkeypatch.setattr(line_lists, "lookup_join", spy_lookup_join)
        rng = random.Random(0)
        seen = set()
        rows = []
        expected = []
        for n in range(num_lines):
            fields = [f"{name}{rng.randrange(120)}" for name in "wxyz"]
            # Two of these lines are similar if three of their four fields match.
            triples = set(combinations(fields, 3))
            rows.append((n, "posted by {} in {} on {} at {}".format(*fields)))
            expected.append((n, int(not seen.isdisjoint(triples))))
            seen |= triples
        result_df = remove_similar_lines(documents(spark, rows, clashing=False))
        assert row_counts(result_df, "doc_id", "lines_removed") == Counter(expected)
        return max(join_row_counts)

    assert measure_max_join_rows(8000) < min(
        2.5 * measure_max_join_rows(4000), 20 * 8000
    )


@pytest.mark.parametrize("similarity", ["0.8", "0.5"])
def test_longer_join_keys_preserve_all_matches(spark, monkeypatch, similarity):
    monkeypatch.setattr(line_prefixes, "PIECE_LINES", 1)
    monkeypatch.setattr(line_lists, "PAIRS_PER_POSTING", 0)
    monkeypatch.setattr(line_lists, "KEY_TOKENS", 4)
    rng = random.Random(1)
    rows = [
        (n, " ".join(random_words(rng, rng.randrange(1, 12), 40))) for n in range(600)
    ]
    docs_df = documents(spark, rows)
    expected = brute_force(rows, Fraction(similarity))
    result_df = remove_similar_lines(docs_df, float(similarity))
    assert row_counts(result_df, "doc_id", "text", "lines_removed") == Counter(
        expected.values()
    )


class TestWithShuffledAndSaltedJoins:
    @pytest.mark.parametrize(
        ("similarity", "piece_lines"), [("0.8", 4096), ("0.55", 8)]
    )
    def test_matches_brute_force(
        self, spark_at_scale, monkeypatch, similarity, piece_lines
    ):
        monkeypatch.setattr(line_prefixes, "PIECE_LINES", piece_lines)
        rows = random_rows(random.Random(piece_lines))
        docs_df = documents(spark_at_scale, rows)
        expected = brute_force(in_corpus_order(docs_df), Fraction(similarity))
        result_df = remove_similar_lines(docs_df, float(similarity))
        assert row_counts(result_df, "doc_id", "text", "lines_removed") == Counter(
            map(expected.get, rows)
        )
