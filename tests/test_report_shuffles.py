"""Test that the dashboard and market report reduce shuffling without changing results."""

import random

import pytest
from pyspark.sql.functions import col

from jobgauge.analysis.measures import STANDARD_MEASURES, standard_measures
from jobgauge.definitions import load_definition
from jobgauge.named_queries import NAMED_QUERIES
from jobgauge.operators import joins
from jobgauge.operators.order_statistics import counts_around_medians, doubled_medians
from jobgauge.sources.tables import read_table
from tests.comparing import assert_matches_sql
from tests.samples import market, tuples

# Synthetic postings with duplicate, null and unlinked IDs, and with missing values.
EDGE_CASE_POSTINGS = [
    *[{"id": "twice", "salary": 3000, "years": 1, "vacancies": 2}] * 2,
    {"id": "low", "salary": -5.01, "years": 0},
    {"id": "high", "salary": 9_999_999_999.99, "views": 7},
    {"id": "blank"},
    {"id": "unlinked", "salary": 10},
    {"id": None, "salary": 20},
]
EDGE_CASE_LINKS = {
    "twice": ["Law", "Law", "Art"],
    "low": ["Law", "Apart"],
    "high": ["Law", "Apart"],
    "blank": ["Law", "Unknown"],
    "orphan": ["Empty"],
    None: ["Art"],
}


def test_counts_around_medians_preserve_weighted_medians(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["a", "b", None]),
            rng.randint(-bound, bound),
            rng.choice([None, bound]),
            weight,
        )
        for bound in rng.choices([3, 3000, 10**12], k=300)
        for weight in (1, 4)
    ]
    edge_cases = [
        ("apart", 1, None, 2),
        ("apart", 10**9, None, 2),
        ("none", None, None, 1),
    ]
    df = spark.createDataFrame(
        [*rows, *edge_cases], "g string, v bigint, w bigint, copies bigint"
    )
    value_cols = {name: col(name) for name in ("v", "w")}
    counts = counts_around_medians(df, ["g"], list(value_cols), "copies")
    expected = tuples(doubled_medians(df, ["g"], value_cols, "copies"))
    assert tuples(doubled_medians(counts, ["g"], value_cols, "copies")) == expected


def test_two_pass_medians_handle_edge_cases_and_empty_input(spark):
    source = market(spark, EDGE_CASE_POSTINGS, EDGE_CASE_LINKS)
    expected = tuples(source.by_category(STANDARD_MEASURES))
    assert (
        tuples(source.by_category(STANDARD_MEASURES, two_pass_medians=True))
        == expected
        != []
    )
    empty = market(spark, [], EDGE_CASE_LINKS)
    assert tuples(empty.by_category(STANDARD_MEASURES, two_pass_medians=True)) == []


def test_two_pass_medians_reduce_shuffle_size(spark, shuffled_by):
    salaries = random.Random(1).sample(range(100_000, 2_000_000), 20_000)
    postings = [{"id": "J1", "salary": cents / 100} for cents in salaries]
    source = market(spark, postings, {"J1": ["Law"]})
    measures = standard_measures("median_average_salary")
    expected, one_pass_shuffle_size = shuffled_by(
        lambda: tuples(source.by_category(measures))
    )
    medians, two_pass_shuffle_size = shuffled_by(
        lambda: tuples(source.by_category(measures, two_pass_medians=True))
    )
    assert medians == expected
    assert two_pass_shuffle_size < one_pass_shuffle_size / 3


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session that broadcasts only small lookup tables, as at production scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "TINY_TABLE_BYTES", 5000)
    return session


@pytest.mark.parametrize("name", ["market_report", "dashboard_refresh"])
def test_all_joins_share_one_scan_and_shuffle(
    session, sample_folder, rows_read_by, name
):
    tables = (
        read_table(session, sample_folder, table)
        for table in ("job_posting", "job_category")
    )
    posting_count, link_count = (df.count() for df in tables)
    charts, rows_read = rows_read_by(
        lambda: NAMED_QUERIES[name](session, sample_folder)
    )
    assert_matches_sql(charts, load_definition(name), sample_folder)
    # Sampling for hot IDs and computing the default bounds each add a scan of the postings.
    assert posting_count + link_count < rows_read < 3 * posting_count + 2 * link_count


@pytest.mark.parametrize("postings", [EDGE_CASE_POSTINGS, []])
def test_partitioning_preserves_rows_and_unpersists_on_exit(
    session, monkeypatch, postings
):
    monkeypatch.setattr(joins, "TINY_TABLE_BYTES", -1)
    source = market(session, postings, EDGE_CASE_LINKS)
    with source.partitioned_by_id(*source.postings.columns[1:]) as partitioned:
        persisted = partitioned.postings, partitioned.links.bridge
        assert all(
            df.storageLevel.useDisk and not df.storageLevel.useMemory
            for df in persisted
        )
        pairs = tuples(partitioned.pairs(keep_uncategorised=True))
    assert pairs == tuples(source.pairs(keep_uncategorised=True))
    assert not any(df.storageLevel.useDisk for df in persisted)


def test_hot_ids_use_salting_instead_of_repartitioning(session, monkeypatch):
    monkeypatch.setattr(joins, "TINY_TABLE_BYTES", -1)
    skewed = market(session, EDGE_CASE_POSTINGS, EDGE_CASE_LINKS).with_hot_ids(
        {"twice": 4}
    )
    with skewed.partitioned_by_id("average_salary") as partitioned:
        plan = partitioned.pairs()._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan and "REPARTITION" not in plan
