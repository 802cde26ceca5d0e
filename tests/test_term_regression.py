"""Test bag-of-terms regressions against a dense Newton's method solver on synthetic data."""

import numpy as np
import pytest

from jobgauge.models import term_regression
from jobgauge.models.term_regression import LOGISTIC_LOSS, SQUARED_LOSS, fit_on_terms

SCHEMA = "terms array<string>, label double"
PENALTY = 3


def examples(is_logistic: bool) -> list[tuple[list[str], float]]:
    """Generate training rows with collinear title and category terms, levels and rare terms."""
    rng = np.random.default_rng(0)
    effects, rows = rng.normal(size=20), []
    for role, level, rare_id in rng.integers([20, 4, 1000], size=(2000, 3)):
        terms = [
            f"first {role}",
            f"second {role}",
            f"field {role // 4}",
            f"level {level}",
        ]
        terms += [f"rare {rare_id}"] * (2 if rare_id < 150 else 0)
        label = effects[role] + level / 2 + rng.logistic()
        rows.append((terms, float(label > 0 if is_logistic else label)))
    return rows


def dense_scores(rows: list[tuple[list[str], float]], is_logistic: bool) -> np.ndarray:
    vocabulary = sorted({term for terms, _ in rows for term in terms})
    design = np.array(
        [[*(term in terms for term in vocabulary), 1] for terms, _ in rows], float
    )
    labels = np.array([label for _, label in rows])
    ridge = np.diag([PENALTY] * len(vocabulary) + [0])
    weights = np.zeros(len(vocabulary) + 1)
    for _ in range(10):
        predictions = (
            1 / (1 + np.exp(-design @ weights)) if is_logistic else design @ weights
        )
        variance = predictions * (1 - predictions) if is_logistic else 1
        gradient = (predictions - labels) @ design + ridge @ weights
        weights -= np.linalg.lstsq(
            (design.T * variance) @ design + ridge, gradient, rcond=None
        )[0]
    return design @ weights


@pytest.mark.parametrize("is_logistic", [False, True])
def test_converges_to_dense_solution_in_few_passes(spark, monkeypatch, is_logistic):
    monkeypatch.setattr(term_regression, "COMMON_SLOTS", 60)
    rows = examples(is_logistic)
    train_df = spark.createDataFrame(rows, SCHEMA)
    model = fit_on_terms(
        train_df, LOGISTIC_LOSS if is_logistic else SQUARED_LOSS, PENALTY
    )
    scores = [row.score for row in model.with_scores(train_df).collect()]
    assert len(model.slots) > 2 * term_regression.COMMON_SLOTS
    assert scores == pytest.approx(dense_scores(rows, is_logistic), abs=0.01)
    assert model.passes <= 12


def test_ignores_unlabelled_rows_and_unseen_terms(spark):
    rows = [(["a"], 3.0), (["b"], 1.0), ([], 2.0), (None, 2.0), (["c"], None)]
    train_df = spark.createDataFrame(rows, SCHEMA)
    scored_df = fit_on_terms(train_df, SQUARED_LOSS, 1).with_scores(train_df)
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [2.5, 1.5, 2, 2, 2]
    )


def test_single_class_gives_infinite_log_odds_and_all_null_labels_raise(spark):
    train_df = spark.createDataFrame([(["a"], 0.0), (["b"], None)], SCHEMA)
    assert (
        fit_on_terms(train_df, LOGISTIC_LOSS, 1).with_scores(train_df).first().score
        == -np.inf
    )
    with pytest.raises(ValueError, match="needs a row"):
        fit_on_terms(train_df.where("label IS NULL"), LOGISTIC_LOSS, 1)
