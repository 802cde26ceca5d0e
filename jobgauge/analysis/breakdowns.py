"""Shortage, opportunity and applicant interest, broken down by month, employment type and title."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import add_months, desc, lag, rank, trunc, when

from jobgauge.analysis.market import Market
from jobgauge.analysis.measures import standard_measures, summarize
from jobgauge.analysis.scores import (
    OPPORTUNITY,
    SHORTAGE_SIGNAL,
    filter_by_min_postings,
)
from jobgauge.functions.text import has_title, title_key
from jobgauge.operators.joins import lookup_join
from jobgauge.operators.top_k import top_k
from jobgauge.schema import CATEGORY_NAME


def by_month(market: Market) -> Market:
    """Drop undated postings and add ``month_start``, the posting date truncated to the month."""
    dated = market.where("new_posting_date IS NOT NULL")
    return dated.with_column("month_start", trunc("new_posting_date", "month"))


def monthly_shortage_trend(market: Market, min_postings: int = 0) -> DataFrame:
    """Return each category's monthly shortage signal and rank, with the previous month's score."""
    keys = ["month_start", CATEGORY_NAME]
    inputs = summarize(by_month(market).pairs(), keys, SHORTAGE_SIGNAL.inputs)
    scored = SHORTAGE_SIGNAL.apply(inputs, min_postings, within=["month_start"])

    signal_col = SHORTAGE_SIGNAL.headline
    rank_window = Window.partitionBy("month_start").orderBy(desc(signal_col))
    trend_window = Window.partitionBy(CATEGORY_NAME).orderBy("month_start")
    is_consecutive = lag("month_start").over(trend_window) == add_months(
        "month_start", -1
    )
    return scored.select(
        *keys,
        "total_job_postings",
        signal_col,
        rank().over(rank_window).alias("month_rank"),
        when(is_consecutive, lag(signal_col).over(trend_window)).alias(
            "previous_score"
        ),
    )


def opportunity_by_employment_type(
    market: Market, employment_types: DataFrame, min_postings: int = 10
) -> DataFrame:
    """Compute opportunity scores that compare categories within each employment type."""
    keys = ["employment_type_name", CATEGORY_NAME]
    pairs = lookup_join(market.pairs(), employment_types, "employment_type_id")
    inputs = summarize(pairs, keys, OPPORTUNITY.inputs)
    return OPPORTUNITY.apply(
        inputs, min_postings, within=["employment_type_name"]
    ).select(
        *keys,
        "total_job_postings",
        "demand_score",
        "salary_score",
        "accessibility_score",
        "opportunity_score",
    )


def hard_to_fill_titles(market: Market, n: int = 5, min_postings: int = 5) -> DataFrame:
    """Return the ``n`` titles with the fewest applications per vacancy in each category."""
    titled = market.where(has_title("title")).with_column(
        "title_key", title_key("title")
    )
    measures = standard_measures(
        "total_job_postings",
        "total_vacancies",
        "total_applications",
        "applications_per_vacancy",
    )
    title_stats = summarize(titled.pairs(), [CATEGORY_NAME, "title_key"], measures)
    eligible_titles = filter_by_min_postings(title_stats, min_postings).where(
        "total_vacancies > 0 AND total_applications IS NOT NULL"
    )
    order_by = ["applications_per_vacancy", desc("total_vacancies"), "title_key"]
    return top_k(eligible_titles, order_by, n, within=[CATEGORY_NAME])
