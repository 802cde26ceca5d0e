"""Batch reports for a table of saved dashboard selections.

Selections are processed as a DataFrame, and identical filters are computed only once. Filters are
never joined to individual postings. They are evaluated against cells, which are buckets defined
by the range boundaries of all filters.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, desc, expr

from jobgauge.analysis.cells import MarketCells
from jobgauge.analysis.filters import SELECTION_ID, Filters
from jobgauge.analysis.headline_cells import HeadlineCells
from jobgauge.analysis.market import Market
from jobgauge.analysis.measures import Measure, Median, Total
from jobgauge.analysis.overview import HEADLINE_COUNTS
from jobgauge.analysis.profile import Profile
from jobgauge.analysis.reports import IS_LISTED, TOP_LISTS, TopList
from jobgauge.analysis.scores import (
    OPPORTUNITY,
    SCORES,
    SHORTAGE,
    SHORTAGE_MEASURES,
    Score,
    filter_by_min_postings,
)
from jobgauge.operators.top_k import with_position
from jobgauge.operators.unions import union_all
from jobgauge.schema import CATEGORY_NAME
from jobgauge.sources.scratch import materialized


def threshold_of(score: Score) -> Column:
    """Return the selection column holding the minimum postings a category needs to be scored."""
    return col(f"{score.name}_min_postings")


@materialized
def _aggregate_measures(
    selections: DataFrame, market: Market, measures: Mapping[str, Measure]
) -> DataFrame:
    """Aggregate measures per selection and category, and join in ``top_n`` and the thresholds."""
    filters = Filters(selections)
    measures_df = filters.hand_out(MarketCells(market, filters, measures).summarize())
    settings = selections.select(SELECTION_ID, "top_n", *map(threshold_of, SCORES))
    return measures_df.join(settings, SELECTION_ID)


def selection_profile(
    market: Market, selections: DataFrame, reports: Sequence[TopList | Score]
) -> Profile:
    """Build a profile of the reports' measures per selection and category in one aggregation."""
    return Profile(
        partial(_aggregate_measures, selections, market),
        *(report.measures for report in reports),
    )


@materialized
def _compute_summaries(
    selections: DataFrame, market: Market, companies: DataFrame
) -> DataFrame:
    filters = Filters(selections)
    headline_metrics = filters.hand_out(
        HeadlineCells(market, companies, filters).summarize()
    )
    return (
        selections.select(SELECTION_ID)
        .join(headline_metrics, SELECTION_ID, "left")
        .fillna(0, list(HEADLINE_COUNTS))
    )


def selection_summaries(
    market: Market, companies: DataFrame, selections: DataFrame
) -> DataFrame:
    """Return headline metrics for every selection, including those that match no postings."""
    return _compute_summaries(selections, market, companies)


def selection_shortage_metrics(market: Market, selections: DataFrame) -> DataFrame:
    """Return shortage metrics for the categories that meet each selection's threshold."""
    metrics = _aggregate_measures(selections, market, SHORTAGE_MEASURES)
    return filter_by_min_postings(metrics, threshold_of(SHORTAGE)).select(
        SELECTION_ID, CATEGORY_NAME, *SHORTAGE_MEASURES
    )


def categories_included(market: Market, selections: DataFrame) -> DataFrame:
    """Count the included and scored categories per selection and score.

    A category is included if it meets the threshold, and scored if it also has no null inputs.
    """
    # We only need to know whether a median is non-null, so use a much cheaper count instead.
    counted = "IF({} IS NULL, NULL, 1)"
    inputs = {
        name: (
            Total(counted.format(measure.expression))
            if isinstance(measure, Median)
            else measure
        )
        for name, measure in (OPPORTUNITY.inputs | SHORTAGE.inputs).items()
    }
    count_exprs = []
    for score in SCORES:
        meets_threshold = col("total_job_postings") >= threshold_of(score)
        has_all_inputs = expr(
            " AND ".join(f"{name} IS NOT NULL" for name in score.inputs)
        )
        count_exprs.append(count_if(meets_threshold).alias(f"{score.name}_included"))
        count_exprs.append(
            count_if(meets_threshold & has_all_inputs).alias(f"{score.name}_scored")
        )
    counted = (
        _aggregate_measures(selections, market, inputs)
        .groupBy(SELECTION_ID)
        .agg(*count_exprs)
    )
    return selections.select(SELECTION_ID).join(counted, SELECTION_ID, "left").fillna(0)


def top_list_per_selection(profile: Profile, top_list: TopList) -> DataFrame:
    """Return each selection's top list from a ``selection_profile``, limited to its ``top_n``."""
    categories = profile.select(top_list.measures).where(IS_LISTED)
    return with_position(categories, top_list.sort_order, [SELECTION_ID]).where(
        "position <= top_n"
    )


def selection_top_lists(market: Market, selections: DataFrame) -> DataFrame:
    """Return each selection's five top lists, limited to its ``top_n``, with the ranking metric."""
    profile = selection_profile(market, selections, TOP_LISTS)
    return union_all(
        top_list_per_selection(profile, top_list).selectExpr(
            SELECTION_ID,
            f"'{top_list.name}' AS report",
            "position",
            CATEGORY_NAME,
            f"double({top_list.headline}) AS value",
        )
        for top_list in TOP_LISTS
    )


def selection_rankings(
    market: Market, selections: DataFrame, whole: bool = False
) -> DataFrame:
    """Return both score rankings for each selection, using its filters, thresholds and ``top_n``.

    If ``whole`` is true, ignore ``top_n`` and return all scored categories.
    """
    inputs = _aggregate_measures(
        selections, market, OPPORTUNITY.inputs | SHORTAGE.inputs
    )
    scored_df = union_all(
        score.apply(inputs, threshold_of(score), within=[SELECTION_ID]).selectExpr(
            SELECTION_ID,
            f"'{score.name}' AS score_name",
            CATEGORY_NAME,
            "total_job_postings",
            f"{score.headline} AS score",
            "top_n",
        )
        for score in SCORES
    )
    ranked_df = with_position(
        scored_df, [desc("score"), CATEGORY_NAME], [SELECTION_ID, "score_name"]
    )
    return (ranked_df if whole else ranked_df.where("position <= top_n")).drop("top_n")
