"""Test category opportunity and shortage scores against hand-calculated values."""

from decimal import Decimal

import pytest

from jobgauge.analysis.interpretation import shortage_diagnosis, weight_sensitivity
from jobgauge.analysis.reports import entry_level_categories, salary_by_category
from jobgauge.analysis.scores import MIN_POSTINGS, OPPORTUNITY, SHORTAGE
from jobgauge.analysis.series import rank_by, resort_top_k
from tests.samples import market, tuples


@pytest.fixture(scope="module")
def categories(spark):
    """Return category metrics where E has too few postings to be scored and F has no salary."""
    return spark.sql("""SELECT
            *,
            beginners / total_job_postings AS entry_level_share,
            applications / total_vacancies AS applications_per_vacancy,
            views / total_job_postings AS views_per_posting
        FROM VALUES
            ('A', 400, 500, 7000, 5, 40, 2000, 40000),
            ('B', 200, 900, 3000, 1, 120, 450, 10000),
            ('C', 200, 300, 4000, 2, 60, 600, 4000),
            ('D', 100, 100, 5000, 1, 70, 300, 8000),
            ('E', 99, 999, 9000, 0, 99, 1, 1),
            ('F', 300, 400, NULL, 3, 30, 100, 100)
        AS t(category_name, total_job_postings, total_vacancies, median_average_salary,
             median_min_years_experience, beginners, applications, views)""")


def test_opportunity_scores(categories):
    columns = (
        "demand_score",
        "salary_score",
        "accessibility_score",
        "opportunity_score",
    )
    assert tuples(
        OPPORTUNITY.apply(categories, MIN_POSTINGS), "category_name", *columns
    ) == [
        ("A", 87.5, 100, 25, 72.5),
        ("B", 81.25, 25, 81.25, 64.375),
        ("C", 56.25, 50, 50, 52.5),
        ("D", 25, 75, 93.75, 60.625),
    ]


@pytest.mark.parametrize("apply", [SHORTAGE.apply, SHORTAGE.apply_distributed])
def test_shortage_scores(categories, apply):
    scored = apply(categories, MIN_POSTINGS)
    assert tuples(
        scored, "category_name", "weak_interest_score", SHORTAGE.headline
    ) == [
        ("A", 25, 62.5),
        ("B", 92.5, 85.75),
        ("C", 82.5, 66.75),
        ("D", 50, 35),
    ]


def test_single_category_scores_100_on_all_components(categories):
    assert tuples(OPPORTUNITY.apply(categories, 400), *OPPORTUNITY.components) == [
        (100,) * 8
    ]


def test_custom_weights_are_applied_and_validated(categories):
    weights = {"demand_score": 1 / 3, "salary_score": 2 / 3, "accessibility_score": 0}
    scored = OPPORTUNITY.reweighted(opportunity_score=weights).apply(
        categories, MIN_POSTINGS
    )
    assert dict(tuples(scored, "category_name", "opportunity_score"))["B"] == 43.75
    with pytest.raises(ValueError, match="not a blend of"):
        OPPORTUNITY.reweighted(opportunity_score={"demand_score": 1})


def test_diagnosis_threshold_of_50_is_exclusive(categories):
    diagnosed = shortage_diagnosis(SHORTAGE.apply(categories, MIN_POSTINGS))
    assert dict(tuples(diagnosed, "category_name", "diagnosis")) == {
        "A": "no_signal",
        "B": "under_attractive",
        "C": "under_attractive",
        "D": "no_signal",
    }


def test_weight_sensitivity(categories):
    result = weight_sensitivity(SHORTAGE.apply(categories, MIN_POSTINGS), SHORTAGE)
    assert [row[1:] for row in tuples(result)] == [
        ("A", 3, 1, 4, 11),
        ("B", 1, 1, 2, 11),
        ("C", 2, 2, 3, 11),
        ("D", 4, 3, 4, 11),
    ]


def test_nulls_sort_last_in_both_directions(categories):
    def concat_ranked_names(df):
        return "".join(name for _, name in tuples(df, "position", "category_name"))

    top_k = rank_by(categories, "total_job_postings", ascending=False, n=3)
    assert concat_ranked_names(top_k) == "AFB"
    assert (
        concat_ranked_names(
            resort_top_k(top_k, "median_average_salary", ascending=True)
        )
        == "BAF"
    )
    assert (
        concat_ranked_names(
            resort_top_k(top_k, "median_average_salary", ascending=False)
        )
        == "ABF"
    )


def test_median_salary_truncates_half_cents_toward_zero(spark):
    salaries = {"a": "1.01", "b": "1.02", "c": "-1.01", "d": "-1.02"}
    postings = [{"id": job_id, "salary": salary} for job_id, salary in salaries.items()]
    source = market(
        spark, postings, {"a": ["up"], "b": ["up"], "c": ["down"], "d": ["down"]}
    )
    medians = tuples(salary_by_category(source), "median_average_salary")
    assert medians == [(Decimal("-1.01"),), (Decimal("1.01"),)]


def test_entry_level_threshold_is_configurable(spark):
    postings = [{"id": str(years), "years": years} for years in (-1, 1, 2, None)]
    source = market(spark, postings, {row["id"]: ["A"] for row in postings})
    assert tuples(entry_level_categories(source)) == [(1, "A", 2, None, 0.0)]
    assert tuples(entry_level_categories(source, max_years=2)) == [
        (1, "A", 3, None, 1.0)
    ]
