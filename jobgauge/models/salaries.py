"""Impute pay for postings with a missing or implausible salary."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from jobgauge.analysis.market import Market
from jobgauge.analysis.selection import USABLE_SALARY
from jobgauge.models.examples import (
    HOLDOUT_START_DATE,
    FitResult,
    role_terms,
    split_postings,
)
from jobgauge.models.term_regression import SQUARED_LOSS, fit_on_terms
from jobgauge.operators.joins import lookup_join
from jobgauge.schema import POSTING_ID
from jobgauge.sources.scratch import materialize, materialize_and_count, release

_METRIC = "median relative error"
_IS_TRAINING = "NOT held_out AND label IS NOT NULL"
# L2 regularization strength, equivalent to this many extra postings with zero effect.
_SHRINKAGE = 3


def _median_relative_error(examples: DataFrame, estimates: DataFrame) -> float | None:
    labeled_estimates = lookup_join(
        examples.where("held_out AND label IS NOT NULL"), estimates, POSTING_ID
    )
    error_expr = "abs(estimated_salary / exp(label) - 1)"
    return labeled_estimates.selectExpr(
        f"approx_percentile({error_expr}, 0.5)"
    ).first()[0]


def estimate_salaries(
    market: Market, holdout_start: date = HOLDOUT_START_DATE
) -> FitResult:
    """Estimate pay for ids that are held out or lack a usable salary, and report the holdout error.

    A ridge regression predicts log pay from the role features, and each employer's regularized
    mean residual is added with a join. Estimates are rounded to the nearest cent.
    """
    examples, training_count = materialize_and_count(
        split_postings(market, holdout_start).select(
            POSTING_ID,
            "held_out",
            "has_salary",
            "company_id",
            role_terms().alias("terms"),
            expr(f"IF({USABLE_SALARY}, ln(average_salary), NULL) AS label"),
        ),
        _IS_TRAINING,
    )
    training = examples.where(_IS_TRAINING)
    inference_examples = examples.where("held_out OR NOT has_salary").drop("label")
    if not training_count:
        null_predictions = inference_examples.selectExpr(
            POSTING_ID, "held_out", "double(NULL) AS estimated_salary"
        )
        return FitResult(null_predictions.distinct(), _METRIC, None)

    model = fit_on_terms(training, SQUARED_LOSS, _SHRINKAGE)
    premium = expr(f"sum(label - score) / (count(*) + {_SHRINKAGE}) AS premium")
    premiums = materialize(
        model.with_scores(training).groupBy("company_id").agg(premium)
    )
    estimate_expr = "greatest(round(exp(avg(score + coalesce(premium, 0))), 2), 0.01D)"
    estimates = materialize(
        model.with_scores(
            lookup_join(inference_examples, premiums, "company_id", "left")
        )
        .groupBy(POSTING_ID, "held_out")
        .agg(expr(f"{estimate_expr} AS estimated_salary"))
    )
    error = _median_relative_error(examples, estimates)
    release(examples, premiums)
    return FitResult(estimates, _METRIC, error)
