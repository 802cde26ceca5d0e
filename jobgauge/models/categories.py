"""Predict a category for uncategorized postings."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat,
    explode,
    expr,
    struct,
)

from jobgauge.analysis.market import Market
from jobgauge.functions.text import word_ngrams, title_words
from jobgauge.models.examples import (
    HOLDOUT_START_DATE,
    FitResult,
    fact_terms,
    split_postings,
)
from jobgauge.operators.joins import lookup_join
from jobgauge.schema import POSTING_ID
from jobgauge.sources.scratch import materialize

# Pseudocount added to the denominator of each rule's confidence, to down-weight rare terms.
_CONFIDENCE_SMOOTHING = 2


def _learn_rules(training: DataFrame) -> DataFrame:
    """Return each term's most frequent category and its smoothed confidence."""
    # Append a null name so that the same aggregation also counts the postings per term.
    counts = (
        training.selectExpr("names", "explode(terms) AS term")
        .selectExpr("term", "explode(array_append(names, NULL)) AS name")
        .groupBy("term", "name")
        .count()
    )
    return (
        counts.groupBy("term")
        .agg(
            expr("max(IF(name IS NULL, NULL, struct(count, name))) AS best"),
            F.max("count").alias("postings"),
        )
        .selectExpr(
            "term",
            "best.name",
            f"best.count / (postings + {_CONFIDENCE_SMOOTHING}) AS reliability",
        )
    )


def predict_categories(
    market: Market, holdout_start: date = HOLDOUT_START_DATE
) -> FitResult:
    """Predict a category for each held-out or uncategorized id, and report the holdout hit rate.

    The model is a decision list (Yarowsky, 1994). Each title word, bigram and employer maps to its
    most frequent category, and a posting is classified by its highest-confidence term. Rules are
    applied with a join, so there is no limit on vocabulary size or the number of categories.
    """
    # Every posting has the term "any", so the majority class is the fallback for unseen terms.
    attribute_terms = fact_terms(company="company_id", any="true")
    bigrams = word_ngrams(array_join("words", " "), 2)
    examples = materialize(
        split_postings(market, holdout_start)
        .withColumn("words", title_words("title"))
        .withColumn("terms", array_distinct(concat("words", bigrams, attribute_terms)))
        .select(POSTING_ID, "held_out", "names", "terms")
    )
    rules = materialize(
        _learn_rules(examples.where("NOT held_out AND size(names) > 0"))
    )
    inference_terms = examples.where("held_out OR size(names) = 0").withColumn(
        "term", explode("terms")
    )
    predictions = materialize(
        lookup_join(inference_terms, rules, "term", "left")
        .groupBy(POSTING_ID, "held_out", "names")
        .agg(F.max(struct("reliability", "name"))["name"].alias("predicted_category"))
    )
    labeled_predictions = predictions.where("size(names) > 0")
    (hit_rate,) = labeled_predictions.selectExpr(
        "avg(int(array_contains(names, predicted_category)))"
    ).first()
    return FitResult(predictions.drop("names"), "hit rate", hit_rate)
