"""Tests for sketch accuracy, bootstrap confidence intervals and fuzzy company name matching."""

import random
from bisect import bisect_left, bisect_right

import pytest

from jobgauge.analysis import queries
from jobgauge.analysis.confidence import ranking_confidence
from jobgauge.analysis.employers import company_name_groups
from jobgauge.analysis.market import Market
from jobgauge.analysis.sketches import approx_frequent_titles, approx_rolling_employers
from jobgauge.definitions import expand_includes
from tests.comparing import connect
from tests.samples import market, table, tuples


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def run_exact_query(folder: str, statement: str) -> list[tuple]:
    return connect(folder).sql(expand_includes(statement)).fetchall()


def assert_counts_are_close(estimates, exact, keys: int) -> None:
    estimates_by_key = {tuple(row[:keys]): row[keys:] for row in estimates}
    assert len(estimates) == len(exact)
    for row in exact:
        assert estimates_by_key[row[:keys]] == pytest.approx(
            row[keys:], rel=0.05, abs=2
        )


def test_category_counts(spark, folder):
    exact = run_exact_query(
        folder,
        """SELECT
            ['category_month', 'category', 'month', 'all'][1 + grouping(category_name, scope)],
            category_name, scope, count(DISTINCT job_post_id), count(DISTINCT company_id)
        FROM {{monthly_pairs}} GROUP BY CUBE (category_name, scope)""",
    )
    assert_counts_are_close(
        queries.approx_category_counts(spark, folder).collect(), exact, keys=3
    )


def test_rolling_employers(spark, folder):
    exact = run_exact_query(
        folder,
        """SELECT DISTINCT category_name, new_posting_date, count(DISTINCT company_id) OVER (
            PARTITION BY category_name ORDER BY new_posting_date RANGE INTERVAL 29 DAYS PRECEDING)
        FROM {{monthly_pairs}} WHERE company_id IS NOT NULL""",
    )
    estimates = queries.approx_rolling_employers(spark, folder).collect()
    assert_counts_are_close(estimates, exact, keys=2)


def test_rolling_employers_when_cardinality_exceeds_sketch_exact_mode(spark):
    postings = spark.range(200_000).selectExpr(
        "'p' AS job_post_id",
        "id AS company_id",
        "date_from_unix_date(int(id % 40)) AS new_posting_date",
    )
    source = Market(postings, market(spark, [], {"p": ["A"]}).links)
    estimates = [row[2] for row in tuples(approx_rolling_employers(source))]
    assert estimates == pytest.approx(
        [5000 * min(day, 30) for day in range(1, 41)], rel=0.05
    )


def test_salary_quantiles(spark, folder):
    salaries_by_company = dict(
        run_exact_query(
            folder,
            """SELECT company_id, list(average_salary ORDER BY average_salary) FROM job_posting
            WHERE company_id IS NOT NULL AND average_salary IS NOT NULL GROUP BY company_id""",
        )
    )
    result = queries.approx_salary_quantiles(spark, folder).collect()
    assert len(result) == len(salaries_by_company)
    for company, count, *quartiles in result:
        salaries = salaries_by_company[company]
        tolerance = 0.01 * count + 1
        assert count == len(salaries)
        for quantile, value in zip((0.25, 0.5, 0.75), quartiles):
            first = bisect_left(salaries, value) + 1
            last = bisect_right(salaries, value)
            assert (
                first <= last
                and first - tolerance <= quantile * count <= last + tolerance
            )


def assert_frequent_titles(estimates: dict, exact: dict) -> None:
    row_count = sum(exact.values())
    assert {
        key for key, count in exact.items() if count >= 0.002 * row_count
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            exact[key] >= 0.001 * row_count
            and abs(estimate - exact[key]) <= 0.0005 * row_count
        )


def test_frequent_titles(spark, folder):
    exact = dict(
        run_exact_query(
            folder, "SELECT title_key, count(*) FROM {{titled_postings}} GROUP BY 1"
        )
    )
    assert_frequent_titles(
        dict(queries.approx_frequent_titles(spark, folder).collect()), exact
    )


def test_frequent_titles_when_rare_titles_exceed_sketch_capacity(spark):
    title_expr = (
        "IF(id % 2 = 0, 'common ' || int(sqrt(id) / 2), 'rare ' || id) AS title"
    )
    postings = spark.range(400_000, numPartitions=4).selectExpr(title_expr)
    estimates = dict(approx_frequent_titles(postings).collect())
    assert len(estimates) > 100
    assert_frequent_titles(estimates, dict(postings.groupBy("title").count().collect()))


def test_ranking_confidence_distinguishes_stable_from_uncertain_ranks(spark):
    rng = random.Random(0)
    # Category -> (posting count, exclusive upper bound on applications and views per posting).
    profiles = {
        "first": (3000, 2),
        **dict.fromkeys("abcde", (600, 40)),
        "last": (150, 900),
    }
    postings = [
        {"id": f"{name}-{n}", "vacancies": 1, "salary": 3000}
        | {
            "applications": rng.randrange(upper_bound),
            "views": rng.randrange(upper_bound),
        }
        for name, (posting_count, upper_bound) in (
            profiles | {"too small": (20, 5)}
        ).items()
        for n in range(posting_count)
    ]
    source = market(
        spark, postings, {row["id"]: [row["id"].split("-")[0]] for row in postings}
    )
    result = {row.category_name: row for row in ranking_confidence(source).collect()}

    assert result.keys() == profiles.keys()
    assert {name for name, row in result.items() if row.is_firm} == {"first", "last"}
    assert (result["first"].score_low, result["first"].rank_worst) == (100, 1)
    for row in result.values():
        assert row.rank_best <= row.shortage_rank <= row.rank_worst
        assert row.score_low <= row.talent_shortage_signal_score <= row.score_high

    repartitioned = Market(source.postings.repartition(3), source.links)
    assert {
        row.category_name: row for row in ranking_confidence(repartitioned).collect()
    } == result


def test_company_name_groups(spark):
    names = [
        "Acme Trading Ltd",
        "ACME TRADING, LTD.",
        "Acme Tradin Ltd",
        "Acme Tredin Ltd",
        "Acme Rtading Ltd",
        "Bo Ltd",
        "Bo, Ltd",
        "Jo Ltd",
        "!!!",
        "???",
    ]
    postings = [{"id": "a", "company": 2}] * 3 + [
        {"id": post_id, "company": 3} for post_id in "bc"
    ]
    groups = company_name_groups(
        table(spark, "company", list(enumerate(names, start=1))),
        table(spark, "job_posting", postings),
    )
    canonical_ids = [3, 3, 3, 3, 5, 6, 6, 8, 9, 10]
    assert tuples(groups) == [
        (
            company_id,
            name,
            canonical_id,
            names[canonical_id - 1],
            canonical_ids.count(canonical_id),
        )
        for company_id, (name, canonical_id) in enumerate(
            zip(names, canonical_ids), start=1
        )
    ]
