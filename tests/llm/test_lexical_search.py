"""Test MaxScore with term-pair upper bounds against exhaustive document scoring."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from jobgauge.llm import inverted_index, lexical_search
from jobgauge.llm.inverted_index import TERM_PATTERN, InvertedIndex
from jobgauge.llm.lexical_search import Bm25, search
from jobgauge.llm.max_score import (
    Clause,
    ImpactList,
    QueryTerm,
    find_candidates,
    intersect,
    top_documents,
)
from tests.llm.corpus import (
    BLANK_ROWS,
    row_counts,
    ascii_lower,
    documents,
    random_words,
)


def brute_force(
    rows: list[tuple], queries: list[tuple], k: int, k1: int, b: int
) -> Counter:
    doc_terms = [
        (doc_id, Counter(re.findall(TERM_PATTERN, ascii_lower(text))))
        for doc_id, text in rows
    ]
    doc_terms = [(doc_id, term_freqs) for doc_id, term_freqs in doc_terms if term_freqs]
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_terms)
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)

    def score(term_freqs: Counter, query: str) -> int:
        length_norm = 100 - b + b * term_freqs.total() * len(doc_terms) // total_terms
        return sum(
            math.floor(
                1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + k1 * length_norm))
            for term in re.findall(TERM_PATTERN, ascii_lower(query))
            if term in term_freqs
        )

    expected = Counter()
    for item_id, query in set(queries):
        ranked = sorted(
            (-score(term_freqs, query), n is None, n) for n, term_freqs in doc_terms
        )[:k]
        expected.update(
            (item_id, r, n, -s) for r, (s, _, n) in enumerate(ranked, start=1) if s
        )
    return expected


def benchmark(spark, items: list[tuple]):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def clause_of(*weighted_lists: tuple[ImpactList, int]) -> Clause:
    terms = [
        QueryTerm(postings, weight, weight * int(postings.impacts.max()))
        for postings, weight in weighted_lists
    ]
    pair = (
        intersect(weighted_lists[0][0], weighted_lists[1][0])
        if len(terms) == 2
        else None
    )
    return Clause.of(terms, pair if pair and len(pair.numbers) else None)


def impact_list(impacts: dict[int, int]) -> ImpactList:
    return ImpactList(
        np.array(list(impacts), "u2"), np.array(list(impacts.values()), "u4")
    )


def test_single_shard_returns_top_k_for_any_score_threshold():
    rng = np.random.default_rng(0)
    for _ in range(300):
        # Use few distinct impacts to produce many ties, including ties with the threshold.
        impacts = rng.integers(1, 5, (7, 60)) * (
            rng.random((7, 60)) < rng.random((7, 1)) ** 2
        )
        impacts[np.arange(7), rng.integers(60, size=7)] = 1
        weights = rng.integers(1, 6, 7)
        impact_lists = [
            impact_list({n: row[n] for n in np.flatnonzero(row)}) for row in impacts
        ]
        weighted_lists = list(zip(impact_lists, weights.tolist()))
        clauses = [
            clause_of(*weighted_lists[start : start + 2]) for start in range(0, 7, 2)
        ]
        for clause, start in zip(clauses, range(0, 7, 2)):
            assert (
                clause.bound
                == (weights[start : start + 2] @ impacts[start : start + 2]).max()
            )

        scores, k = weights @ impacts, int(rng.integers(1, 12))
        for threshold in (
            None,
            int(rng.choice(scores[scores > 0])),
            int(scores.max()) + 1,
        ):
            ranked = sorted(
                (-score, n)
                for n, score in enumerate(scores)
                if score >= (threshold or 1)
            )
            doc_numbers, top_scores = top_documents(clauses, k, threshold)
            assert list(zip(-top_scores, doc_numbers)) == ranked[:k]


def test_pair_bounds_prune_more_than_single_term_bounds():
    left = impact_list({0: 6, **dict.fromkeys(range(1, 50), 9)})
    right = impact_list({0: 6, **dict.fromkeys(range(50, 100), 9)})
    unpaired = [clause_of((left, 1)), clause_of((right, 1))]
    paired = [clause_of((left, 1), (right, 1))]
    assert (
        len(find_candidates(unpaired, bar=10))
        == len(find_candidates(unpaired, bar=13))
        == 51
    )
    assert find_candidates(paired, bar=10).tolist() == [0]
    assert find_candidates(paired, bar=13).tolist() == []


def test_index_is_searchable_after_parquet_round_trip(spark, tmp_path):
    rows = [
        (3, "Red fox"),
        (2, "red-FOX"),
        (None, "fox, red"),
        (1, "É é_x"),
        (4, "dog"),
        *BLANK_ROWS,
    ]
    InvertedIndex.of(documents(spark, rows)).lists.write.parquet(
        str(tmp_path / "index")
    )
    index = InvertedIndex(spark.read.parquet(str(tmp_path / "index")))
    items = [(1, "FOX!"), (2, "é"), (3, "cat")]
    result_df = search(index, benchmark(spark, items))
    assert row_counts(result_df, "*") == brute_force(rows, items, 20, 12, 75)
    assert [row.doc_id for row in result_df.orderBy("item_id", "rank").collect()] == [
        2,
        3,
        None,
        1,
    ]


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), (BLANK_ROWS, [(1, "a")]), ([(1, "a")], [])]
)
def test_empty_input_returns_no_rows(spark, rows, items):
    result_df = search(documents(spark, rows), benchmark(spark, items))
    assert result_df.collect() == [] and result_df.columns == [
        "item_id",
        "rank",
        "doc_id",
        "score",
    ]


class TestWithShuffledAndSaltedJoins:
    def test_sharded_and_batched_search_matches_brute_force(
        self, spark_at_scale, monkeypatch
    ):
        monkeypatch.setattr(inverted_index, "SHARD_BYTES", 2000)
        monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 150)
        rng = random.Random(1)
        texts = [
            " ".join(random_words(rng, rng.randrange(1, 60), 300)) for _ in range(300)
        ]
        texts += [texts[0]] * 100 + [
            " ".join(random_words(rng, 30_000, 300)),
            "Ünï\xa0cödé\x00wa\x7fWE",
        ]
        rows = list(zip(rng.sample(range(-99, 999), len(texts)), texts))
        rows += [*rows[:5], (None, texts[0]), *BLANK_ROWS]
        items = [
            (n, " ".join(random_words(rng, rng.randrange(1, 25), 400)))
            for n in range(25)
        ]
        items += [
            (30, texts[0]),
            (30, texts[1]),
            (None, texts[-1]),
            (31, texts[-2][:9000]),
        ]
        items += [items[0], (32, "?!"), *BLANK_ROWS]

        docs_df = documents(spark_at_scale, rows)
        queries_df = benchmark(spark_at_scale, items)
        assert row_counts(
            search(docs_df, queries_df, 7, Bm25(9, 40)), "*"
        ) == brute_force(rows, items, 7, 9, 40)
