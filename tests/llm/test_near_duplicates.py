"""Test the shingle similarity join against a brute-force comparison of all document pairs."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from jobgauge.llm import family_links, jaccard, near_duplicates, shingle_signatures
from jobgauge.llm.jaccard import JaccardThreshold
from jobgauge.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from jobgauge.llm.shingle_signatures import compute_signatures
from jobgauge.operators.joins import lookup_join
from tests.llm.corpus import (
    BLANK_ROWS,
    assert_passed_through,
    row_counts,
    ascii_lower,
    documents,
    apply_random_edits,
    random_words,
    words,
)


def brute_force(rows: list[tuple], shingle_size: int, threshold_pct: int) -> Counter:
    doc_tokens = [words(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in doc_tokens
    ]
    groups = list(range(len(rows)))
    for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= threshold_pct * (len(a) + len(b) - len(a & b)):
            groups = [
                groups[left] if group == groups[right] else group for group in groups
            ]
    group_doc_ids = [
        (group, row[0]) for group, row in zip(groups, rows) if row[0] is not None
    ]
    return Counter(
        (
            row[0],
            len(shingles),
            min(
                (doc_id for other, doc_id in group_doc_ids if other == group),
                default=None,
            ),
        )
        for row, shingles, group in zip(rows, shingle_sets, groups)
    )


def random_rows(rng: random.Random) -> list[tuple]:
    shared_suffix = random_words(rng, 40)
    texts = [random_words(rng, length) for length in (1, 2, 4, 5, 30, 90, 150)]
    texts += [random_words(rng, rng.randrange(12)) + shared_suffix for _ in range(40)]
    # Editing earlier copies creates transitive chains whose endpoints are not directly similar.
    for _ in range(160):
        texts.append(
            apply_random_edits(
                rng, rng.choice(texts[-8:] + texts[4:7]), rng.randrange(4)
            )
        )
    long_text = random_words(rng, 50_000)
    texts += [long_text, apply_random_edits(rng, long_text, 200)]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), map(" ".join, texts)))
    id_edge_cases = [(None, rows[6][1].upper()), (None, "alone"), (rows[0][0], "é")]
    return [*rows, *rows[:9], *BLANK_ROWS, *id_edge_cases]


@pytest.mark.parametrize("similarity", [0.4, 0.8, 0.85, 1])
def test_similar_sets_share_signature_that_passes_filters(similarity):
    rng = np.random.default_rng(0)
    threshold = JaccardThreshold(similarity)
    for union_size in [*range(1, 70), *rng.integers(70, 400, 40).tolist()]:
        tokens = rng.integers(2**63, size=union_size, dtype=np.uint64)
        levels = rng.choice(
            [1, 5, 6, 10, 12], union_size, p=rng.dirichlet([0.4] * 5)
        ).astype(np.uint8)
        # Worst case: the sets barely meet the threshold and differ in the tokens that sort first.
        unshared = np.lexsort((tokens, levels))[: threshold.max_misses(union_size)]
        missing_by_set = np.split(
            rng.permutation(unshared), [rng.integers(len(unshared) + 1)]
        )
        index_sets = [
            np.delete(np.arange(union_size), missing) for missing in missing_by_set
        ]
        left, right = (
            dict(zip(*compute_signatures(tokens[s], levels[s], threshold)))
            for s in index_sets
        )
        sizes = [len(indices) for indices in index_sets]
        overlaps = [
            min(sizes[0] - left[s], sizes[1] - right[s])
            for s in left.keys() & right.keys()
        ]
        assert threshold.is_met(max(overlaps), *sizes)


def test_frequent_shingles_produce_only_composite_signatures():
    tokens = np.random.default_rng(0).integers(2**63, size=1000, dtype=np.uint64)

    def get_signatures(level: int) -> set:
        return set(
            compute_signatures(
                tokens, np.full(1000, level, np.uint8), JaccardThreshold(0.8)
            )[0]
        )

    assert get_signatures(0) == set()
    assert get_signatures(1) == set(np.sort(tokens)[:201])
    for level in (5, 10):
        assert 201 < len(get_signatures(level)) < 3000 and not get_signatures(
            level
        ) & set(tokens)


def test_keeps_one_row_per_duplicate_group(spark):
    text = "a b c d e f g h"
    longer = (2, text.upper() + " i")
    shifted = (4, "z " + text[:-2])
    rows = [(3, text), longer, longer, shifted, (5, None), (6, None)]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 4, 5, 6]
    assert_passed_through(deduplicated_df)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def two_families(
    rng: random.Random, num_copies: int, prefix_length: int
) -> list[tuple]:
    """Generate two 300-word documents with a shared prefix, plus copies with one word replaced."""
    prefix = random_words(rng, prefix_length, 10**9)
    texts = []
    for original in (
        prefix + random_words(rng, 300 - prefix_length, 10**9) for _ in range(2)
    ):
        positions = rng.choices(range(300), k=num_copies)
        texts.append(original)
        texts += [
            [*original[:n], f"x{rng.random()}", *original[n + 1 :]] for n in positions
        ]
    return list(enumerate(map(" ".join, texts)))


def test_join_size_scales_linearly_for_clusters_just_below_threshold(
    spark, monkeypatch
):
    def measure_max_join_rows(num_copies: int) -> int:
        join_row_counts = []

        def spy_lookup_join(*args):
            join_row_counts.append(lookup_join(*args).count())
            return lookup_join(*args)

        for module in (family_links, jaccard, near_duplicates):
            monkeypatch.setattr(module, "lookup_join", spy_lookup_join)
        groups_df = near_duplicate_groups(
            documents(spark, two_families(random.Random(0), num_copies, 266))
        )
        assert row_counts(groups_df, "component_id") == {
            (0,): num_copies + 1,
            (num_copies + 1,): num_copies + 1,
        }
        return max(join_row_counts)

    assert measure_max_join_rows(400) < 2.3 * measure_max_join_rows(200)


def test_finds_single_edge_between_large_clusters(spark, monkeypatch):
    monkeypatch.setattr(family_links, "PASS_GROWTH", 4)
    rows = two_families(random.Random(0), 40, 260)
    # Truncating one document from each cluster gives a pair that just meets the threshold.
    rows += [(100 + n, " ".join(words(rows[n][1])[:292])) for n in (0, 41)]
    expected = brute_force(rows, 5, 80)
    assert (
        {row[2] for row in expected}
        == {0}
        != {row[2] for row in brute_force(rows[:-1], 5, 80)}
    )
    assert row_counts(near_duplicate_groups(documents(spark, rows)), "*") == expected


class TestWithShuffledAndSaltedJoins:
    def test_matches_brute_force(self, spark_at_scale, monkeypatch):
        monkeypatch.setattr(shingle_signatures, "COMBINATION_LEVELS", (2, 4))
        rows = random_rows(random.Random(1))
        groups_df = near_duplicate_groups(documents(spark_at_scale, rows))
        assert row_counts(groups_df, "*") == brute_force(rows, 5, 80)
