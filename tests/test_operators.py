"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from jobgauge.operators import joins
from jobgauge.operators.graphs import connected_components, shortest_paths
from jobgauge.operators.near_spellings import with_spelling_group
from jobgauge.operators.numbering import with_dense_ids
from jobgauge.operators.order_statistics import doubled_medians, percentiles
from jobgauge.operators.ranks import (
    RankSpec,
    doubled_ranks,
    doubled_ranks_distributed,
    percentile_score,
)
from tests.comparing import assert_same_rows
from tests.samples import tuples


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its component by propagating labels to convergence."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


@pytest.fixture(scope="module")
def numbers() -> list[tuple]:
    rng = random.Random(1)
    rows = [
        (rng.choice("aaabcdefg"), rng.randint(-bound, bound))
        for bound in rng.choices([3, 3000, 10**12], k=1500)
    ]
    clustered_rows = [("close", 10**9 + offset) for offset in range(50)]
    return [*rows, *clustered_rows, ("a", None), ("lone", 5), ("none", None)]


def grouped(rows) -> dict[str, list[int]]:
    groups = {}
    for group, value in rows:
        if value is not None:
            groups.setdefault(group, []).append(value)
    return groups


def test_medians_match_numpy(spark, numbers):
    df = spark.createDataFrame(numbers, "g string, v bigint")
    medians = doubled_medians(df, ["g"], {"plain": col("v"), "size": F.abs("v")})
    expected = [
        (group, 2 * np.median(values), 2 * np.median(np.abs(values)))
        for group, values in grouped(numbers).items()
    ]
    assert tuples(medians) == sorted(expected)


def test_percentiles_match_numpy(spark, numbers):
    percents = [0, 10, 50, 75, 100]
    result = percentiles(
        spark.createDataFrame(numbers, "g string, v bigint"), ["g"], "v", percents
    )
    expected = [
        (g, len(v), *np.percentile(v, percents)) for g, v in grouped(numbers).items()
    ]
    assert_same_rows(result.collect(), expected)


def test_percentile_score_averages_tied_ranks(spark):
    df = spark.createDataFrame([(10,), (20,), (20,), (40,), (50,), (None,)], "v int")
    assert tuples(percentile_score(df, "v")) == [
        (10, 20, 100),
        (20, 50, 70),
        (20, 50, 70),
        (40, 80, 40),
        (50, 100, 20),
    ]


@pytest.mark.parametrize("rank", [doubled_ranks, doubled_ranks_distributed])
def test_ranks_match_pandas(spark, rank):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {"a": rng.integers(-3, 9, 400), "b": rng.normal(size=400).round(2)}
    )
    specs = {"up": RankSpec("a"), "down": RankSpec("b", ascending=False)}
    result = (
        rank(spark.createDataFrame(pdf.reset_index()), specs)
        .orderBy("index")
        .toPandas()
    )
    assert list(result.up) == list(2 * pdf.a.rank())
    assert list(result.down) == list(2 * pdf.b.rank(ascending=False))
    assert set(result.ranked_rows) == {400}


def test_dense_ids_are_consecutive_across_partitions_in_code_point_order(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names = [
        "",
        "\N{FULLWIDTH LATIN CAPITAL LETTER Q}",
        "\N{GRINNING FACE}",
        *map(str, range(500)),
    ]
    groups = {"few": names[:3], "many": names}
    df = session.createDataFrame(
        [(g, name) for g in groups for name in groups[g]], ["g", "n"]
    )
    assert tuples(with_dense_ids(df, "n", "id", within=["g"])) == [
        (g, name, rank)
        for g in groups
        for rank, name in enumerate(sorted(groups[g]), start=1)
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((399, leaf) for leaf in range(200, 399)),
        (700, 700),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    expected = reference_connected_components(range(701), edges)
    result = connected_components(spark.createDataFrame(edges, "node int, other int"))
    assert tuples(result) == [
        (node, label) for node, label in expected.items() if node != label
    ]


def test_shortest_paths_match_breadth_first_search(spark):
    rng = random.Random(4)
    edges = {(n, n + 1) for n in range(25)}
    edges |= {(rng.randrange(40), rng.randrange(14)) for _ in range(40)}
    expected = []
    for origin in range(40):
        visited, distance = {origin}, 1
        frontier = {(b, b) for a, b in edges if a == origin}
        while frontier := {
            (node, via) for node, via in frontier if node not in visited
        }:
            first_hops = dict(sorted(frontier, reverse=True))
            expected += [
                (origin, node, distance, via) for node, via in first_hops.items()
            ]
            visited |= first_hops.keys()
            frontier = {(b, first_hops[a]) for a, b in edges if a in first_hops}
            distance += 1
    result = shortest_paths(
        spark.createDataFrame(list(edges), "origin int, target int")
    )
    assert tuples(result) == sorted(expected)


def test_spelling_groups_match_pairwise_comparison(spark):
    rng = random.Random(5)
    alphabet = "ab\N{GRINNING FACE}"
    texts = {"".join(rng.choices(alphabet, k=rng.randrange(3, 10))) for _ in range(400)}
    texts |= {
        "x" * length + suffix
        for length in (62, 63, 64, 300)
        for suffix in ("y", "z", "www")
    }
    candidates = [text for text in texts if len(text) >= 5]
    edges = [pair for pair in combinations(candidates, 2) if one_edit_apart(*pair)]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    result = with_spelling_group(df, "text", "family", min_length=5)
    canonical_df = result.selectExpr("text", "min(text) OVER (PARTITION BY family)")
    assert dict(canonical_df.collect()) == reference_connected_components(texts, edges)


class TestHotKeys:
    @pytest.fixture
    def sides(self, spark_at_scale):
        key = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN IF(id % 2 = 0, NULL, 7777) ELSE id END AS key"
        left = spark_at_scale.range(3000, numPartitions=12).selectExpr(
            key, "id % 2 AS payload"
        )
        return left, spark_at_scale.range(2000).selectExpr(
            "id DIV 2 AS key", "id AS partner"
        )

    def test_detects_hot_keys_including_null(self, sides):
        assert set(joins.find_hot_keys(*sides, "key")) == {0, 7777, None}

    def test_reports_no_hot_keys_for_broadcast_join(self, spark):
        skewed_df = spark.range(3000).selectExpr("0L AS id")
        assert joins.find_hot_keys(skewed_df, spark.range(5), "id") == {}

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_matches_unsalted_join(self, sides, how):
        left, right = sides
        salted = joins.lookup_join(left, right, "key", how)
        assert tuples(salted) == tuples(left.join(right, "key", how))

    def test_hot_key_is_spread_across_partitions(self, spark_at_scale, sides):
        spark_at_scale.conf.set(
            "spark.sql.adaptive.coalescePartitions.enabled", "false"
        )
        joined = joins.lookup_join(*sides, "key").select("key", spark_partition_id())
        partition_counts = Counter(
            partition for key, partition in joined.collect() if key == 0
        )
        assert max(partition_counts.values()) <= partition_counts.total() / 3

    def test_collapsing_duplicates_preserves_total_counts(self, sides):
        left, _ = sides
        collapsed = joins.collapse_hot_key_duplicates(left, "key", {0: 2, None: 2})
        assert collapsed.where("key = 0").count() == 2
        totals = collapsed.groupBy(*left.columns).sum("copies")
        assert tuples(totals) == tuples(left.groupBy(*left.columns).count())
