"""Test text statistics against a Python reference and adaptive limits on synthetic sources."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from jobgauge.llm.quality_rules import (
    adaptive_limits,
    filter_by_quality,
    evaluate_quality,
    text_statistics,
)
from tests.llm.corpus import (
    BLANK_ROWS,
    assert_passed_through,
    row_counts,
    documents,
    random_words,
    words,
)


def reference_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeats = len(
        {
            i + k
            for i, gram in enumerate(trigrams)
            if trigram_counts[gram] > 1
            for k in range(3)
        }
    )
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 2 * repeats > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    alphabet = [*"aabAé#|<\n\n\r\t\v   ", "\xa0", "\N{GRINNING FACE}"]
    rows = [
        (n, "".join(rng.choices(alphabet, k=rng.randrange(400)))) for n in range(300)
    ]
    vocab = [f"w{n}" for n in range(100)]
    boundary_cases = [
        vocab[:49],
        vocab[:50],
        *(vocab[:n] + vocab[:25] for n in (74, 75)),
    ]
    rows += [
        (None, " ".join(text))
        for text in (*boundary_cases, ["a"] * 3, ["a"] * 4, random_words(rng, 100_000))
    ]
    rows += BLANK_ROWS
    result_df = evaluate_quality(documents(spark, rows))
    expected = Counter((doc_id, *reference_counts(text)) for doc_id, text in rows)
    assert row_counts(result_df.drop("kept", "broken_rules"), "*") == expected
    assert result_df.where("base_failed AND kept").isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_margins_adapt_to_group_distribution(spark):
    rng = random.Random(0)

    def make_text(letters=600, symbols=0, repeats=0, n_words=100) -> str:
        """Generate random text with the given letter, symbol and repeated-word counts."""
        word_lengths = [(letters + n) // n_words for n in range(n_words)]
        tokens = [
            "".join(rng.choices("abcdefghij", k=length)) for length in word_lengths
        ]
        for i in range(repeats, repeats + symbols):
            tokens[i] = "#" + tokens[i][1:]
        return " ".join(tokens[: n_words - repeats] + tokens[:repeats])

    rows = [(0, make_text(595 + n % 11), "en", "even") for n in range(100)]
    # Most "varied" rows also have no symbols or repeats, so only the distribution's tail differs.
    rows += [(0, make_text(550 + n), "en", "varied") for n in range(90)]
    rows += [(0, make_text(300, 3, 9, n_words=50), "en", "varied") for _ in range(10)]
    rows += [(0, make_text(repeats=14 * (n < 5)), "en", "footers") for n in range(100)]
    # With tied quartiles, one extra letter is noise, but one extra letter per word is an outlier.
    rows += [(0, make_text(600 + (n == 0)), "fi", "tied") for n in range(81)]
    rows.append((7, make_text(letters=700), "fi", "tied"))
    probes = [
        make_text(letters=700),
        make_text(letters=500),
        make_text(symbols=8),
        make_text(repeats=15),
    ]
    probes += [
        make_text(symbols=1, repeats=3),
        make_text(30_000, symbols=10, n_words=5000),
    ]
    for source in ("even", "varied"):
        rows += [(n, text, "en", source) for n, text in enumerate(probes, 1)]

    filtered_df = filter_by_quality(documents(spark, rows))
    rejected = Counter((row[0], row[3]) for row in rows) - row_counts(
        filtered_df, "doc_id", "source"
    )
    assert rejected == Counter((n, "even") for n in (1, 2, 3, 4)) + Counter(
        [(7, "tied")]
    )


def test_word_length_limits_match_blended_exact_iqr_bounds(spark):
    rng = random.Random(0)
    group_sizes = {
        ("en", "large"): 301,
        ("en", "nearly"): 49,
        ("en", "small"): 5,
        ("de", "small"): 21,
    }
    rows = [
        (
            0,
            " ".join(
                random_words(rng, rng.randrange(60, 200), 10 ** rng.randrange(4, 6 + n))
            ),
            *group_key,
        )
        for n, (group_key, size) in enumerate(group_sizes.items())
        for _ in range(size)
    ]

    def compute_limits(*group_key: str) -> np.ndarray:
        counts = np.array(
            [
                reference_counts(row[1])[:2]
                for row in rows
                if row[2 : 2 + len(group_key)] == group_key
            ]
        )
        q1, q3 = np.quantile(
            counts[:, 1] / counts[:, 0], [0.25, 0.75], method="inverted_cdf"
        )
        spread = max(
            q3 - q1, np.quantile(counts[:, 0] ** -0.5, 0.5, method="inverted_cdf")
        )
        bounds = np.array([q1 - 3 * spread, q3 + 3 * spread])
        weight = min(len(counts) / 50, 1)
        return (
            weight * bounds + (1 - weight) * compute_limits(*group_key[:-1])
            if group_key
            else bounds
        )

    actual = adaptive_limits(text_statistics(documents(spark, rows))).collect()
    assert {row[:2] for row in actual} == set(group_sizes)
    for row in actual:
        assert tuple(row.limits.word_length) == pytest.approx(compute_limits(*row[:2]))


class TestWithShuffledAndSaltedJoins:
    def test_limits_adapt_to_language_and_source(self, spark_at_scale):
        rng = random.Random(0)

        def make_text(suffix: str = "") -> str:
            return " ".join(word + suffix for word in random_words(rng, 80, 10**6))

        suffix_by_group = {
            ("en", "news"): "",
            ("en", "code"): "#",
            ("de", None): "keitsung",
        }
        suffix_by_group[None, None] = ""
        inliers = [
            (0, make_text(suffix), *group_key)
            for group_key, suffix in suffix_by_group.items()
            for _ in range(60)
        ]
        inliers += [(0, make_text(), "en", "news") for _ in range(200)]
        # Small sources fall back to language-level limits, and small languages to corpus-level limits.
        inliers += [
            (0, make_text("keitsung"), "de", "blog"),
            (0, make_text(), "fi", "blog"),
        ]
        symbol_heavy_text = make_text("#")
        inliers.append((1, symbol_heavy_text, "en", "code"))
        outliers = [(1, symbol_heavy_text, "en", "news")] * 250
        outliers += [
            (2, make_text("keitsung"), "en", "news"),
            (3, make_text(), "de", "blog"),
        ]
        outliers += [
            (4, make_text("#"), "fi", "blog"),
            (5, make_text("#"), None, None),
            *BLANK_ROWS,
        ]

        filtered_df = filter_by_quality(documents(spark_at_scale, inliers + outliers))
        assert row_counts(filtered_df, "doc_id", "text", "lang", "source") == Counter(
            inliers
        )
        assert_passed_through(filtered_df)
