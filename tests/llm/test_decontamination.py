"""Test benchmark leak detection against a reference edit distance. All items are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from jobgauge.llm import decontamination
from jobgauge.llm.decontamination import (
    MatchTolerance,
    decontaminate,
    find_leaks,
    flag_contaminated,
)
from jobgauge.llm.edit_search import best_match, build_index, search
from jobgauge.llm.words import IGNORE_CASE_AND_PUNCTUATION, split_words
from tests.llm.corpus import (
    BLANK_ROWS,
    assert_passed_through,
    row_counts,
    documents,
    apply_random_edits,
    random_words,
)

ITEM = "Which of the four planets has the most moons, and why?"


def distances_by_end(pattern: list, text: list) -> list[int]:
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (word != pattern_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def benchmark(spark, *items: tuple):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def test_bit_parallel_distance_matches_dynamic_programming():
    rng = random.Random(0)
    for _ in range(500):
        pattern, text = (
            rng.choices("abc", k=rng.randrange(min_len, 80)) for min_len in (1, 0)
        )
        distances = distances_by_end(pattern, text)
        assert best_match(pattern, text) == (
            min(distances),
            distances.index(min(distances)),
        )


def test_meets_recall_at_max_edits_without_false_positives():
    rng = random.Random(0)
    items = [random_words(rng, rng.choice([6, 15, 33, 60]), 10**6) for _ in range(600)]
    texts = [
        random_words(rng, rng.randrange(9))
        + apply_random_edits(rng, item, len(item) // 5 + n % 3)
        + random_words(rng, n % 2)
        for n, item in enumerate(items)
    ]
    index = build_index(pa.array(map(" ".join, items)), 0.2, 0.99)
    actual = {
        row[:3]
        for row in search(
            index,
            split_words(pa.array(map(" ".join, texts)), IGNORE_CASE_AND_PUNCTUATION),
        )
    }
    min_distances = [
        min(distances_by_end(item, text)) for item, text in zip(items, texts)
    ]
    expected = {
        (n, n, edits)
        for n, edits in enumerate(min_distances)
        if edits <= len(items[n]) // 5
    }
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 200


def test_long_items_match_with_up_to_20_percent_of_words_edited(spark):
    rng = random.Random(0)
    items, texts = [], []
    for length in (121, 125, 300, 600):
        max_edits = length // 5
        for n in range(15):
            item = random_words(rng, length, 10**6)
            substituted = [
                "other" if i % 5 == 4 else word for i, word in enumerate(item)
            ]
            # Synthetic corruptions: the first three are at the edit limit, the next two just over.
            variants = [
                substituted,
                item[max_edits:],
                item[:-max_edits],
                substituted[1:],
                item[max_edits + 1 :],
            ]
            variant = (
                variants[n]
                if n < len(variants)
                else apply_random_edits(rng, item, max_edits)
            )
            items.append(item)
            texts.append(
                random_words(rng, n % 3 * 20) + variant + random_words(rng, n % 2 * 20)
            )
    leaks_df = find_leaks(
        documents(spark, enumerate(map(" ".join, texts))),
        benchmark(spark, *enumerate(map(" ".join, items))),
    )
    min_distances = [
        min(distances_by_end(item, text)) for item, text in zip(items, texts)
    ]
    expected = [
        (n, n, edits)
        for n, edits in enumerate(min_distances)
        if edits <= len(items[n]) // 5
    ]
    assert 52 <= len(expected) < len(items)
    assert row_counts(leaks_df, "doc_id", "item_id", "edits") == Counter(expected)


def test_locates_leaks_in_edge_case_rows_and_across_shards(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 2000)
    rng = random.Random(0)
    filler = " ".join(random_words(rng, 200_000))
    long_item = random_words(rng, 600, 10**6)
    rows = [
        (1, f"{filler} {ITEM} {ITEM}"),
        (2, "So: WHICH of the five planets has\nthe most moons -- why"),
        (2, "So: WHICH of the five planets has\nthe most moons -- why"),
        (3, "Which of the five planets has the largest rings, and why?"),
        (4, ITEM[:26]),
        (5, ITEM[26:]),
        (None, "xylophöne " + " ".join(long_item[:300] + long_item[301:])),
        *BLANK_ROWS,
    ]
    items = [
        (7, ITEM),
        (7, ITEM),
        (8, " ".join(long_item)),
        (None, "XYLOPHÖNE"),
        *BLANK_ROWS,
    ]
    leaks_df = find_leaks(documents(spark, rows), benchmark(spark, *items))
    expected = [(1, 7, 0, 200_000, 200_011), (2, 7, 2, 1, 11)]
    expected += [(None, 8, 1, 1, 600), (None, None, 0, 0, 1)]
    assert row_counts(leaks_df, "*") == Counter(expected)


def test_multi_shard_benchmark_scans_documents_once(spark, monkeypatch):
    rng = random.Random(0)
    rows_read = spark.sparkContext.accumulator(0)
    items = [random_words(rng, 20, 10**6) for _ in range(200)]
    texts = [random_words(rng, 30) + apply_random_edits(rng, item, 4) for item in items]
    docs_df = documents(spark, enumerate(map(" ".join, texts)), clashing=False)
    benchmark_df = benchmark(spark, *enumerate(map(" ".join, items)))
    single_shard_leaks = row_counts(find_leaks(docs_df, benchmark_df), "*")

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(decontamination, "SHARD_BYTES", 6000)
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 1)
    assert (
        row_counts(
            find_leaks(docs_df.mapInArrow(count_rows, docs_df.schema), benchmark_df),
            "*",
        )
        == single_shard_leaks
    )
    assert rows_read.value == len(texts) and len(single_shard_leaks) >= 0.98 * len(
        texts
    )


def test_drops_only_contaminated_row_when_ids_are_duplicated(spark):
    docs_df = documents(spark, [(1, ITEM), (1, "clean"), (None, ITEM), *BLANK_ROWS])
    clean_df = decontaminate(docs_df, benchmark(spark, (1, ITEM)))
    assert row_counts(clean_df, "doc_id", "text") == Counter(
        [(1, "clean"), *BLANK_ROWS]
    )
    assert_passed_through(clean_df)


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_leaks(documents(spark, []), benchmark(spark, (1, ITEM))).collect() == []
    flagged_df = flag_contaminated(documents(spark, [(1, ITEM)]), benchmark(spark))
    assert row_counts(flagged_df, "doc_id", "contaminated", "leaked_items") == {
        (1, False, 0): 1
    }


def test_rejects_unachievable_recall():
    with pytest.raises(ValueError, match="tolerance"):
        MatchTolerance(recall=1)
