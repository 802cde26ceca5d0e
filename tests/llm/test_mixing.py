"""Test source mixing: exact totals, valid permutations and block-to-document lineage."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from jobgauge.llm.documents import document_key
from jobgauge.llm.mixing import (
    Mixture,
    MixConfig,
    capped_targets,
    permute,
    shard_counts,
)
from tests.llm.corpus import BLANK_ROWS, row_counts, documents

RECIPE = MixConfig(budget=1.5, max_epochs=2, block_words=16, shard_blocks=20)
WEIGHTS = {"big": 2, "small": 5, None: 1}


def test_redistributes_excess_until_all_targets_are_within_caps():
    weights = np.array([5.0, 2, 1, 0])
    caps = np.array([10.0, 50, 100, 100])
    assert capped_targets(weights, caps, 100).tolist() == [10, 50, 40, 0]
    assert capped_targets(weights, caps, 999).tolist() == [10, 50, 100, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 64, 1000])
def test_each_key_produces_valid_permutation(size):
    first, second = (
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (10, 20)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 64 or sorted(first) != first != second


def test_shard_counts_are_random_and_sum_to_quotas():
    quotas = np.array([60_000, 30_000, 10_001, 0])
    config = MixConfig(shard_blocks=1000)
    offsets, counts = map(
        np.array, zip(*(shard_counts(quotas, n, config) for n in range(101)))
    )
    assert counts.sum(axis=1).tolist() == [1000] * 100 + [1]
    assert (offsets == np.cumsum(counts, axis=0) - counts).all()
    assert (counts.sum(axis=0) == quotas).all()
    assert 10 < counts[:100, 0].std() < 30


class TestWithShuffledJoins:
    @pytest.fixture(scope="class")
    @staticmethod
    def rows() -> list[tuple]:
        rng = random.Random(0)
        sizes = [5000, *(rng.randrange(1, 60) for _ in range(200))]
        sources = [
            "big",
            *rng.choices(["big", "small", None, None, None, "unweighted"], k=200),
        ]
        texts = [
            "\n".join(f"{n}:{word}" for word in range(size))
            for n, size in enumerate(sizes)
        ]
        rows = [
            (n, text, None, source)
            for n, (text, source) in enumerate(zip(texts, sources))
        ]
        return [*rows, *rows[1:6], *BLANK_ROWS]

    @pytest.fixture(scope="class")
    @staticmethod
    def mixture(spark_at_scale, rows) -> Mixture:
        return Mixture(documents(spark_at_scale, rows), WEIGHTS, RECIPE)

    def test_each_source_meets_target_word_count(self, mixture, rows):
        usage = mixture.usage().toPandas().fillna({"source": "none"})
        assert sorted(usage["size"]) == sorted(
            len((row[1] or "").split()) for row in rows
        )
        assert (usage.taken <= 2 * usage["size"]).all()
        by_source = usage.groupby("source")
        sizes = by_source["size"].sum()
        targets = by_source.target.first()
        remaining_budget = 1.5 * sizes.sum() - 2 * sizes["small"]
        assert targets.tolist() == pytest.approx(
            [remaining_budget * 2 / 3, remaining_budget / 3, 2 * sizes["small"], 0]
        )
        assert by_source.taken.sum().tolist() == targets.round().tolist()
        assert by_source.source_size.first().equals(sizes)

    def test_block_contents_match_usage_counts(self, mixture):
        blocks = mixture.blocks().collect()
        words_per_doc = Counter()
        for block in blocks:
            word_doc_ids = [int(word.split(":")[0]) for word in block.text.split()]
            assert len(word_doc_ids) == block.n_words and set(word_doc_ids) == set(
                block.doc_ids
            )
            words_per_doc.update(word_doc_ids)
        usage_df = mixture.usage().where("taken > 0").groupBy("doc_id").sum("taken")
        assert words_per_doc == dict(usage_df.collect())
        assert sorted(block[:2] for block in blocks) == [
            divmod(n, 20) for n in range(len(blocks))
        ]
        assert sum(block.n_words < 16 for block in blocks) <= 2 * len(WEIGHTS)
        assert len(
            {(block.epoch, block.text) for block in blocks if block.doc_ids == [0]}
        ) == sum(block.doc_ids == [0] for block in blocks)

    def test_blocks_match_slices_of_concatenated_source_text(
        self, spark, mixture, rows
    ):
        shuffle_key = xxhash64(document_key("source"), lit(RECIPE.seed)).alias("lot")
        keyed_docs = (
            documents(spark, rows).select("source", "text", shuffle_key).collect()
        )
        doc_counts = Counter(doc.source for doc in keyed_docs)
        num_buckets = {
            source: math.ceil(math.sqrt(count)) for source, count in doc_counts.items()
        }
        words_by_source = defaultdict(list)
        for doc in sorted(
            keyed_docs, key=lambda doc: (doc.lot % num_buckets[doc.source], doc.lot)
        ):
            words_by_source[doc.source] += (doc.text or "").split()
        source_names = dict(mixture.sources.select("source_id", "source").collect())
        expected = {}
        for shard, slot, source_id, _, block, n_words in mixture.slots.collect():
            start = block * RECIPE.block_words
            expected[shard, slot] = words_by_source[source_names[source_id]][
                start : start + n_words
            ]
        assert {
            block[:2]: block.text.split() for block in mixture.blocks().collect()
        } == expected

    def test_usage_is_independent_of_row_order(self, spark, mixture, rows):
        reordered_mixture = Mixture(documents(spark, rows[::-1]), WEIGHTS, RECIPE)
        assert row_counts(reordered_mixture.usage(), "*") == row_counts(
            mixture.usage(), "*"
        )


@pytest.mark.parametrize("rows", [[], BLANK_ROWS])
def test_empty_or_blank_corpus_produces_no_blocks(spark, rows):
    mixture = Mixture(documents(spark, rows), WEIGHTS)
    assert row_counts(mixture.usage(), "*") == Counter(
        (n, 0, 0, 0.0, 0, None) for n, _ in rows
    )
    assert mixture.blocks().collect() == []
