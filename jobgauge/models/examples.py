"""Shared helpers for the posting models: a date-based holdout split and bag-of-terms features."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, count_if

from jobgauge.analysis.market import Market
from jobgauge.analysis.selection import USABLE_SALARY
from jobgauge.functions.text import title_words
from jobgauge.operators.joins import lookup_join
from jobgauge.schema import POSTING_ID

log = logging.getLogger(__name__)

# Postings on or after this date are excluded from training, so models are evaluated on later data.
HOLDOUT_START_DATE = date(2024, 4, 1)


@dataclass(frozen=True)
class FitResult:
    """A model's predictions and its holdout metric, which is ``None`` if nothing was evaluated."""

    predictions: DataFrame
    metric: str
    quality: float | None

    def __post_init__(self) -> None:
        log.info("Held-out %s: %s", self.metric, self.quality)


def split_postings(market: Market, holdout_start: date) -> DataFrame:
    """Add the per-id columns ``held_out``, ``has_salary`` and ``names`` to the postings.

    All rows with the same id fall on the same side of the split, to prevent data leakage.
    """
    id_attributes = (
        market.postings.groupBy(POSTING_ID)
        .agg(
            (count_if(col("new_posting_date") >= holdout_start) > 0).alias("held_out"),
            F.expr(f"count_if({USABLE_SALARY}) > 0 AS has_salary"),
        )
        .join(market.links.name_sets(), POSTING_ID, "left")
        .withColumn("names", coalesce("names", array()))
    )
    return lookup_join(market.postings, id_attributes, POSTING_ID)


def fact_terms(**features: str) -> Column:
    """Build one ``name=value`` term per SQL expression. Nulls are encoded as ``name=?``."""
    terms = (
        f"'{name}=' || coalesce(string({expr}), '?')" for name, expr in features.items()
    )
    return F.expr(f"array({', '.join(terms)})")


def role_terms() -> Column:
    """Build the role features: title words, categories, level, employment type and experience."""
    return concat(
        title_words("title"),
        F.expr("transform(names, name -> 'category=' || name)"),
        fact_terms(
            level="position_level_id",
            type="employment_type_id",
            years="minimum_years_experience",
        ),
    )
