"""Predict which postings will receive fewer applications than they have vacancies."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, concat, exp, expr, lit

from jobgauge.analysis.market import Market
from jobgauge.analysis.selection import USABLE_SALARY
from jobgauge.models.examples import (
    HOLDOUT_START_DATE,
    FitResult,
    fact_terms,
    role_terms,
    split_postings,
)
from jobgauge.models.term_regression import LOGISTIC_LOSS, fit_on_terms
from jobgauge.operators.joins import lookup_join
from jobgauge.operators.order_statistics import DOUBLED_RANK, ranked_values
from jobgauge.schema import POSTING_ID
from jobgauge.sources.scratch import materialize, materialize_and_count, release

_METRIC = "area under the ROC curve"
_IS_TRAINING = "NOT held_out AND label IS NOT NULL"
# L2 regularization strength, relative to the loss of one training row.
_PENALTY = 10


def _area_under_roc(labeled_predictions: DataFrame) -> float | None:
    """Compute ROC AUC: the probability that a positive outranks a negative, ties counting half."""
    positive_counts = labeled_predictions.groupBy("risk").agg(
        F.sum("label").alias("low")
    )
    u_statistic = f"(sum(low * {DOUBLED_RANK}) - sum(low) * (sum(low) + 1)) / 2"
    return (
        ranked_values(labeled_predictions, [], "risk")
        .join(positive_counts, "risk")
        .selectExpr(f"try_divide({u_statistic}, sum(low) * sum(ties - low))")
        .first()[0]
    )


def low_interest_risk(
    market: Market, holdout_start: date = HOLDOUT_START_DATE
) -> FitResult:
    """Predict each held-out id's risk of too few applications, and report the ROC AUC.

    The logistic regression uses only features known at posting time: the role, and bucketed pay,
    vacancies and duration. Employer effects are then fitted with one regularized Newton step and
    added with a join. Log-odds are averaged over rows with the same id.
    """
    offer_terms = fact_terms(
        vacancies="floor(3 * log2(number_of_vacancies))",
        pay=f"IF({USABLE_SALARY}, floor(4 * log2(average_salary)), NULL)",
        days_open="floor(log2(datediff(expiry_date, new_posting_date)))",
        renewed="original_posting_date < new_posting_date",
    )
    label = "IF(number_of_vacancies > 0, double(total_applications < number_of_vacancies), NULL)"
    examples, training_count = materialize_and_count(
        split_postings(market, holdout_start).select(
            POSTING_ID,
            "held_out",
            "company_id",
            concat(role_terms(), offer_terms).alias("terms"),
            expr(label).alias("label"),
        ),
        _IS_TRAINING,
    )
    training = examples.where(_IS_TRAINING)
    holdout = examples.where("held_out")
    if not training_count:
        null_predictions = holdout.selectExpr(POSTING_ID, "double(NULL) AS risk")
        return FitResult(null_predictions.distinct(), _METRIC, None)

    model = fit_on_terms(training, LOGISTIC_LOSS, _PENALTY)
    probability = 1 / (1 + exp(-col("score")))
    effect = F.sum(col("label") - probability) / (
        F.sum(probability * (1 - probability)) + _PENALTY
    )
    employer_effects = (
        model.with_scores(training).groupBy("company_id").agg(effect.alias("effect"))
    )
    employer_effects = materialize(employer_effects)
    log_odds = avg(col("score") + coalesce("effect", lit(0.0)))
    scored = model.with_scores(
        lookup_join(holdout, employer_effects, "company_id", "left")
    )
    risks = materialize(
        scored.groupBy(POSTING_ID).agg((1 / (1 + exp(-log_odds))).alias("risk"))
    )
    auc = _area_under_roc(
        lookup_join(holdout.where("label IS NOT NULL"), risks, POSTING_ID)
    )
    release(examples, employer_effects)
    return FitResult(risks, _METRIC, auc)
