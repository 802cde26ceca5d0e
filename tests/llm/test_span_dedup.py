"""Test span deduplication against a brute-force check of every sentence span."""

import random
from collections import Counter
from itertools import compress

import pyarrow as pa
import pytest

from jobgauge.llm.span_dedup import SpanRule, remove_repeated_spans
from jobgauge.llm.words import IGNORE_CASE, split_words
from tests.llm.corpus import (
    BLANK_ROWS,
    assert_passed_through,
    row_counts,
    documents,
    in_corpus_order,
    random_words,
    words,
)


def cores(tokens: list[str], window_size: int) -> list[slice]:
    """Select the two-thirds span of each sliding window that starts at the minimum hash (winnowing)."""
    hashes = split_words(pa.array([" ".join(tokens)]), IGNORE_CASE).hashes.astype(
        "int32"
    )
    windows = (
        range(first, first + window_size // 3 + 1)
        for first in range(len(tokens) - window_size + 1)
    )
    starts = {min(window, key=hashes.__getitem__) for window in windows}
    return [
        slice(start, start + window_size - window_size // 3) for start in sorted(starts)
    ]


def brute_force(ordered_rows: list[tuple], rule: SpanRule) -> dict:
    """Return each document's words after deduplication. Every sentence must end with a full stop."""
    seen, results = set(), {}
    for doc_id, text in ordered_rows:
        sentences = [
            tuple(words(sentence + ".")) for sentence in (text or "").split(".")[:-1]
        ]
        removed = set()
        for start in range(len(sentences)):
            for stop in range(start + 1, len(sentences) + 1):
                span = tuple(sentences[start:stop])
                n_bytes = sum(
                    len(word.encode()) for sentence in span for word in sentence
                )
                if (
                    len(span) >= rule.sentences
                    and n_bytes >= rule.min_bytes
                    and span in seen
                ):
                    removed.update(range(start, stop))
                seen.add(span)
        tokens = [word for sentence in sentences for word in sentence]
        keep_mask = [
            n not in removed for n, sentence in enumerate(sentences) for _ in sentence
        ]
        for token_slice in (
            cores(tokens, rule.passage_words) if rule.passage_words else ()
        ):
            if tuple(tokens[token_slice]) in seen:
                keep_mask[token_slice] = [False] * len(tokens[token_slice])
            seen.add(tuple(tokens[token_slice]))
        results[doc_id, text] = doc_id, tuple(compress(tokens, keep_mask))
    return results


def test_removes_later_duplicate_spans_and_preserves_formatting(spark):
    long_text = " ".join(f"Sentence {n}." for n in range(40_000))
    expected = {
        (1, 'Uno é. Dos! "Tres?" Cuatro.'): 'Uno é. Dos! "Tres?" Cuatro.',
        (2, 'Über.  UNO  é.\nDos! "Tres?"\nEnd'): "Über. \nEnd",
        (3, "Uno é. Dos! Otro."): "Uno é. Dos! Otro.",
        (4, "a\nb\nc\na\nb\nc\nd"): "a\nb\nc\nd",
        (5, "一。二！三？四。一。二！三？五。"): "一。二！三？四。五。",
        (6, long_text): long_text,
        (None, long_text): "",
    }
    deduped_df = remove_repeated_spans(
        documents(spark, [*expected, *BLANK_ROWS]), SpanRule(min_bytes=1)
    )
    assert row_counts(deduped_df, "doc_id", "text", "chars_removed") == Counter(
        [
            (doc_id, after, len(before) - len(after))
            for (doc_id, before), after in expected.items()
        ]
        + [(*row, 0) for row in BLANK_ROWS]
    )
    assert_passed_through(deduped_df, "chars_removed")


def test_deduplicates_long_passages_without_sentence_boundaries(spark):
    rng = random.Random(0)
    passages = [random_words(rng, rng.randrange(50, 70), 10**6) for _ in range(40)] * 2
    paddings = [[f"own{n}"] * (n % 4) for n in range(80)]
    texts = [
        " ".join(padding + passage + padding)
        for padding, passage in zip(paddings, passages)
    ]
    deduped_df = remove_repeated_spans(documents(spark, enumerate(texts)))
    actual = dict(deduped_df.select("doc_id", "text").collect())
    assert [actual[n] for n in range(40)] == texts[:40]
    for n in range(40, 80):
        n_padding = words(actual[n]).count(f"own{n}")
        assert (
            n_padding == 2 * len(paddings[n])
            and len(words(actual[n])) - n_padding <= len(passages[n]) - 34
        )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []


class TestWithShuffledAndSaltedJoins:
    @pytest.mark.parametrize("rule", [SpanRule(), SpanRule(passage_words=None)])
    def test_matches_brute_force(self, spark_at_scale, rule):
        rng = random.Random(0)
        sentences = [
            " ".join(random_words(rng, rng.choice([1, 1, 2, 4, 9, 40]))) + "."
            for _ in range(80)
        ]

        def make_text() -> str:
            starts = [
                rng.choice([0, rng.randrange(80), rng.randrange(80)]) for _ in range(4)
            ]
            return " ".join(
                s
                for start in starts
                for s in sentences[start : start + rng.randrange(1, 7)]
            )

        rows = [(rng.choice([n, n, n // 2, None]), make_text()) for n in range(120)]
        rows += rows[:5] + BLANK_ROWS
        docs = documents(spark_at_scale, rows)
        expected = brute_force(in_corpus_order(docs), rule)
        deduped_rows = remove_repeated_spans(docs, rule).collect()
        actual = [(row.doc_id, tuple(words(row.text))) for row in deduped_rows]
        assert Counter(actual) == Counter(map(expected.get, rows))
