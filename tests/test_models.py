"""Model tests: holdout accuracy, label leakage, and comparison with brute-force solutions."""

import itertools
import statistics
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, when

from jobgauge.analysis.market import Market
from jobgauge.definitions import expand_includes
from jobgauge.models import segments, term_regression
from jobgauge.models.categories import predict_categories
from jobgauge.models.forecast import forecast_category_demand
from jobgauge.models.interest import low_interest_risk
from jobgauge.models.occupations import assign_occupations, title_role_families
from jobgauge.models.pay_premiums import employer_pay_premiums
from jobgauge.models.salaries import estimate_salaries
from jobgauge.models.segments import employer_segments
from jobgauge.operators.joins import lookup_join
from tests.comparing import connect
from tests.samples import market, table, tuples

OLD, NEW = date(2024, 3, 31), date(2024, 4, 1)


@pytest.fixture(scope="module")
def sample(spark, sample_folder) -> Market:
    return Market.open(spark, sample_folder)


@pytest.fixture(scope="module")
def truth(sample_folder) -> pd.DataFrame:
    """Return the sample postings with each ID's holdout flag and category names."""
    query = """
        SELECT
            *,
            coalesce(max(new_posting_date) OVER id >= DATE '2024-04-01', false) AS held_out,
            coalesce(average_salary > 1 AND average_salary <= 30000, false) AS usable,
            names IS NOT NULL AS categorised
        FROM job_posting
        LEFT JOIN (
            SELECT job_post_id, list(category_name) AS names FROM {{category_pairs}} GROUP BY ALL
        )
        USING (job_post_id)
        WINDOW id AS (PARTITION BY job_post_id)"""
    return connect(sample_folder).sql(expand_includes(query)).df()


def test_category_predictions_meet_accuracy_threshold(sample, truth):
    fit = predict_categories(sample)
    predictions = fit.predictions.toPandas()
    expected = truth[truth.held_out | ~truth.categorised].drop_duplicates("job_post_id")
    joined = expected.merge(predictions, on=["job_post_id", "held_out"])
    assert len(joined) == len(expected) == predictions.predicted_category.count()
    holdout = joined[joined.categorised]
    hits = [row.predicted_category in row.names for row in holdout.itertuples()]
    assert fit.quality == pytest.approx(statistics.mean(hits))
    assert fit.quality >= 0.75


def test_salary_estimates_are_within_error_threshold(sample, truth):
    fit = estimate_salaries(sample)
    estimates = fit.predictions.toPandas()
    expected = truth[
        truth.held_out | ~truth.groupby("job_post_id").usable.transform("any")
    ]
    assert sorted(estimates.job_post_id) == sorted(set(expected.job_post_id))
    assert (estimates.estimated_salary > 0).all()
    holdout = expected[expected.usable].merge(estimates, on=["job_post_id", "held_out"])
    error = (
        (holdout.estimated_salary / holdout.average_salary.astype(float) - 1)
        .abs()
        .median()
    )
    assert fit.quality == pytest.approx(error, abs=0.002)
    assert error <= 0.15


def test_interest_risk_meets_auc_threshold_and_is_calibrated(sample, truth):
    fit = low_interest_risk(sample)
    risks = fit.predictions.toPandas()
    assert sorted(risks.job_post_id) == sorted(set(truth[truth.held_out].job_post_id))
    assert risks.risk.between(0, 1).all()
    holdout = truth.merge(risks).dropna(
        subset=["number_of_vacancies", "total_applications"]
    )
    holdout = holdout[holdout.number_of_vacancies > 0]
    is_low = holdout.total_applications < holdout.number_of_vacancies
    differences = (
        holdout.risk[is_low].to_numpy()[:, None] - holdout.risk[~is_low].to_numpy()
    )
    assert fit.quality == pytest.approx((np.sign(differences).mean() + 1) / 2)
    assert fit.quality >= 0.7
    assert holdout.risk.mean() == pytest.approx(is_low.mean(), abs=0.05)


@pytest.mark.parametrize(
    ("model", "answers"),
    [
        (predict_categories, {}),
        (estimate_salaries, dict.fromkeys(["salary_minimum", "average_salary"], 777)),
        (low_interest_risk, dict.fromkeys(["total_applications", "total_views"], 777)),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_folder, model, answers
):
    source = Market.open(spark, awkward_folder)
    holdout_ids = source.postings.where(col("new_posting_date") >= NEW).select(
        "job_post_id"
    )
    is_held_out = col("job_post_id").isin(
        [row[0] for row in holdout_ids.distinct().collect()]
    )
    altered = source
    for column, value in answers.items():
        altered = altered.with_column(
            column, when(is_held_out, value).otherwise(col(column))
        )
    if not answers:
        training_links = replace(
            source.links, bridge=source.links.bridge.where(~is_held_out)
        )
        altered = Market(source.postings, training_links)
    assert tuples(model(altered).predictions) == tuples(model(source).predictions)


@pytest.mark.parametrize(
    ("model", "expected"),
    [(predict_categories, "Law"), (estimate_salaries, 3000), (low_interest_risk, 1)],
)
def test_models_fit_one_row_and_predict_null_without_training_data(
    spark, model, expected
):
    labelled = {
        "id": "old",
        "posted": OLD,
        "salary": 3000,
        "vacancies": 2,
        "applications": 0,
    }
    unlabelled = {"id": "new", "posted": NEW}
    categories = {"old": ["Law"]}
    assert (
        model(market(spark, [labelled, unlabelled], categories)).predictions.first()[-1]
        == expected
    )
    untrained = model(market(spark, [unlabelled, unlabelled], categories))
    assert [row[-1] for row in untrained.predictions.collect()] == [None]
    assert untrained.quality is None


def test_rare_word_and_employer_affect_predictions_with_large_vocabulary(spark):
    words = [
        "".join(letters) for letters in itertools.product("abcdefghijklmno", repeat=3)
    ]
    baseline = {
        "posted": OLD,
        "vacancies": 2,
        "salary": 3000,
        "applications": 5,
        "company": 0,
    }
    postings = [
        {
            **baseline,
            "id": f"{n} {copy}",
            "title": " ".join(words[n : n + 25]),
            "company": n,
        }
        for n in range(0, len(words), 25)
        for copy in range(4)
    ]
    outlier = {**baseline, "salary": 9000, "applications": 0, "title": "aaa"}
    postings += [
        {**outlier, "id": f"word {n}", "title": "aaa zookeeper"} for n in range(3)
    ]
    postings += [{**outlier, "id": f"employer {n}", "company": -1} for n in range(3)]
    cases = {
        "plain": ("aaa", 25),
        "word": ("aaa zookeeper", 25),
        "employer": ("aaa", -1),
    }
    postings += [
        {"id": n, "posted": NEW, "title": t, "company": c}
        for n, (t, c) in cases.items()
    ]
    source = market(spark, postings, {"plain": []})
    for model in (estimate_salaries, low_interest_risk):
        predicted = {row[0]: row[-1] for row in model(source).predictions.collect()}
        assert min(predicted["word"], predicted["employer"]) > 1.05 * predicted["plain"]


def test_models_raise_when_fit_does_not_converge(spark, awkward_folder, monkeypatch):
    source = Market.open(spark, awkward_folder)
    monkeypatch.setattr(term_regression, "MAX_PASSES", 1)
    monkeypatch.setattr(segments, "MAX_PASSES", 1)
    monkeypatch.setattr(segments, "MAX_STARTS", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        low_interest_risk(source)
    with pytest.raises(RuntimeError, match="did not converge"):
        employer_pay_premiums(source.postings, source.links.bridge, max_passes=1)
    with pytest.raises(RuntimeError, match="k-means"):
        employer_segments(source.postings)


def test_segments_have_low_within_cluster_variance(sample):
    employers = employer_segments(sample.postings).toPandas()
    features = np.column_stack(
        [
            np.log(employers.posting_rows),
            np.log(employers.mean_salary),
            employers.entry_level_share,
            np.log1p(employers.mean_applications),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = employers.segment.to_numpy() - 1
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.55 * (features**2).sum()


def test_segments_are_independent_of_row_order(sample):
    reordered = sample.postings.orderBy(desc("title")).repartition(3)
    assert tuples(employer_segments(reordered)) == tuples(
        employer_segments(sample.postings)
    )


@pytest.mark.parametrize("kinds", [1, 5, 6])
def test_no_segment_is_empty_given_enough_distinct_points(spark, kinds):
    salaries = [1000] * 300 + [1000 + offset for offset in range(kinds)]
    rows = [
        {"company": n, "salary": pay, "applications": 1}
        for n, pay in enumerate(salaries)
    ]
    employers = employer_segments(table(spark, "job_posting", rows), min_rows=1)
    assert {row.segment for row in employers.collect()} == set(
        range(1, min(kinds, 5) + 1)
    )


@pytest.mark.parametrize("folder", ["sample_folder", "awkward_folder"])
def test_pay_premiums_match_dense_ridge_solution(request, spark, folder):
    folder = request.getfixturevalue(folder)
    query = """
        SELECT *, concat(category_id, ' ', position_level_id) AS role, ln(average_salary) AS y
        FROM job_posting
        JOIN (SELECT job_post_id, min((category_order, category_id))[2] AS category_id
              FROM job_category GROUP BY job_post_id) USING (job_post_id)
        WHERE company_id IS NOT NULL AND average_salary > 1 AND average_salary <= 30000"""
    pdf = connect(folder).sql(query).df()
    employers = pd.get_dummies(pdf.company_id, dtype=float)
    design = np.hstack([employers, pd.get_dummies(pdf.role, dtype=float)])
    normal_matrix = design.T @ design + 5 * np.eye(design.shape[1])
    effects = np.linalg.solve(
        normal_matrix, design.T @ (pdf.y - pdf.y.mean()).to_numpy(float)
    )

    source = Market.open(spark, folder)
    links = source.links.bridge
    result = tuples(employer_pay_premiums(source.postings, links))
    assert [row[:2] for row in result] == list(employers.sum().items())
    assert [row[2] for row in result] == pytest.approx(
        np.exp(effects[: len(result)]), rel=2e-4
    )


def test_forecast_is_no_worse_than_naive_baseline(sample, sample_folder):
    query = """
        SELECT
            category_name, date_trunc('week', new_posting_date)::DATE, count(DISTINCT job_post_id)
        FROM {{monthly_pairs}} GROUP BY ALL"""
    counts = {
        row[:2]: row[2]
        for row in connect(sample_folder).sql(expand_includes(query)).fetchall()
    }
    last_week = max(week for _, week in counts)
    weeks = [last_week + timedelta(weeks=offset) for offset in range(-3, 5)]

    result = tuples(forecast_category_demand(sample))
    assert [row[:3] for row in result] == [
        (name, week, counts.get((name, week), 0) if week <= last_week else None)
        for name in sorted({name for name, _ in counts})
        for week in weeks
    ]
    assert all(row[3] >= 0 for row in result)
    holdout = [row for row in result if row[1] <= last_week]
    cutoff = last_week - timedelta(weeks=4)
    naive_error = sum(
        abs(counts.get((name, cutoff), 0) - actual) for name, _, actual, _ in holdout
    )
    assert (
        sum(abs(forecast - actual) for *_, actual, forecast in holdout) <= naive_error
    )


def test_holdout_weeks_are_forecast_without_leakage(spark):
    weekly_counts = {"steady": [3] * 6 + [30] * 4, "young": [0] * 8 + [2, 2]}
    postings = [
        {"id": f"{name} {week} {n}", "posted": date(2024, 1, 3) + timedelta(weeks=week)}
        for name, counts in weekly_counts.items()
        for week, count in enumerate(counts)
        for n in range(count)
    ]
    source = market(
        spark, postings, {row["id"]: row["id"].split()[:1] for row in postings}
    )
    forecasts = [row[3] for row in tuples(forecast_category_demand(source))]
    assert forecasts == pytest.approx([3] * 4 + [30] * 4 + [0] * 4 + [2] * 4)


def test_titles_are_grouped_by_occupation(spark):
    expected = {
        "Analyst": "analyst",
        "Data Analyst": "data analyst",
        "SENIOR  DATA\nANALYST #1D6E0": "data analyst",
        "Junior Data Analyst (Night Shift)": "data analyst",
        "URGENT! Bilingual Data Analyst wanted": "data analyst",
        "Analyst, reporting to the Data Analyst": "analyst",
        "Lead Clean-up Helper - East Wing": "clean up helper",
        "Lead": "lead",
    }
    titles = [*expected, *["Data Analyst", "Analyst"] * 3, "#123", "", None]
    postings = table(spark, "job_posting", [{"title": title} for title in titles])
    assert (
        dict(tuples(assign_occupations(postings), "title", "role_family")) == expected
    )


def test_long_occupation_name_gets_separate_role_family(spark):
    long_title = "Anti Money Laundering and Compliance Officer"
    titles = [long_title, "Officer"] * 3 + [
        f"Urgent {long_title} wanted",
        "Anti Fraud Officer",
    ]
    postings = table(spark, "job_posting", [{"title": title} for title in titles])
    families = dict(tuples(assign_occupations(postings), "title", "role_family"))
    assert [families[title] for title in titles] == [long_title.lower(), "officer"] * 4


def test_role_families_have_low_cardinality_and_cover_titled_postings(sample, truth):
    families = title_role_families(sample).toPandas()
    assert families.role_family.is_unique
    assert 100 < len(families) < truth.title.nunique() / 5
    titled_postings = truth[truth.title.fillna("").str.strip() != ""]
    assert families.total_vacancies.sum() == titled_postings.number_of_vacancies.sum()
    scored = families.dropna(subset="talent_shortage_signal_score")
    assert len(scored) > 50 and scored.total_job_postings.min() >= 20
