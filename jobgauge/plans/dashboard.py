"""Dashboard job: builds everything a career coach sees for one set of filters."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from jobgauge.analysis.market import MARKET_TABLES, Market
from jobgauge.analysis.overview import category_names
from jobgauge.analysis.reports import TOP_LISTS, TOP_N
from jobgauge.analysis.scores import MIN_POSTINGS, SCORES, Score, filter_by_min_postings
from jobgauge.analysis.selection import (
    Selection,
    default_filter_bounds,
    selection_from_bounds,
)
from jobgauge.analysis.series import resort_top_k
from jobgauge.plans.report_pack import (
    Report,
    ReportPack,
    build_profile_and_summary,
    build_top_list_reports,
)
from jobgauge.sources.tables import open_tables

log = logging.getLogger(__name__)

# The sort keys that each report supports, with the default first.
SORT_KEYS = {
    **{top_list.name: top_list.sort_keys for top_list in TOP_LISTS},
    **{score.ranking_name: score.sort_keys for score in SCORES},
}


@dataclass(frozen=True)
class Dashboard(ReportPack):
    """The reports filtered by ``selection``, and the options for the filter controls.

    ``categories_included`` counts, per score, the categories that reach its threshold. Some of
    them may still lack an input and go unscored.
    """

    selection: Selection
    category_names: DataFrame
    default_bounds: DataFrame
    categories_included: Mapping[str, int]

    def tables(self) -> dict[str, DataFrame]:
        options = {
            "category_names": self.category_names,
            "default_bounds": self.default_bounds,
        }
        return options | super().tables()


def _validate_sort_orders(orders: Mapping[str, tuple[str, bool]]) -> None:
    for report, (key, _) in orders.items():
        if key not in SORT_KEYS.get(report, ()):
            raise ValueError(
                f"{report} can't be sorted by {key}; the choices are {SORT_KEYS}"
            )


def _count_included(score: Score, candidates: DataFrame) -> int:
    included_count, scorable_count = candidates.selectExpr(
        "count(*)", f"count({', '.join(score.inputs)})"
    ).first()
    if not scorable_count:
        log.warning(
            "No category has enough postings and all inputs for the %s score. "
            "Lower its threshold or widen the filters.",
            score.name,
        )
    return included_count


def refresh_dashboard(
    spark: SparkSession,
    folder: str,
    selection: Selection | Mapping[str, tuple] | None = None,
    top_n: int = TOP_N,
    opportunity_min_postings: int = MIN_POSTINGS,
    shortage_min_postings: int = MIN_POSTINGS,
    orders: Mapping[str, tuple[str, bool]] | None = None,
) -> Dashboard:
    """Build the dashboard from a warehouse, using the default selection if none is given.

    Passing a mapping as ``selection`` overrides only those fields of the default.
    The five top lists and both rankings are all derived from one aggregation of the postings.
    ``orders`` overrides the sort order per report, as (key from ``SORT_KEYS``, ascending).
    """
    orders = orders or {}
    _validate_sort_orders(orders)
    tables = open_tables(spark, folder, *MARKET_TABLES, "company")
    market = Market.of(tables).with_hot_ids()
    bounds = default_filter_bounds(market.postings)
    if not isinstance(selection, Selection):
        bounds = spark.createDataFrame(bounds.toArrow())
        selection = replace(selection_from_bounds(bounds), **(selection or {}))
    measures = [report.measures for report in TOP_LISTS + SCORES]
    profile, summary = build_profile_and_summary(
        market, tables["company"], *measures, selection=selection
    )

    reports = build_top_list_reports(profile, top_n)
    for name in reports.keys() & orders.keys():
        sort_key, ascending = orders[name]
        reports[name] = Report(
            resort_top_k(reports[name].rows, sort_key, ascending), sort_key
        )

    included_counts = {}
    for score, min_postings in zip(
        SCORES, (opportunity_min_postings, shortage_min_postings)
    ):
        candidates = filter_by_min_postings(
            profile.select(score.measures), min_postings
        )
        included_counts[score.name] = _count_included(score, candidates)
        sort_key, ascending = orders.get(score.ranking_name, (score.headline, False))
        ranking = score.ranking(score.apply(candidates), top_n, sort_key, ascending)
        reports[score.ranking_name] = Report(ranking, sort_key)

    return Dashboard(
        summary=summary,
        reports=reports,
        selection=selection,
        category_names=category_names(market),
        default_bounds=bounds,
        categories_included=included_counts,
    )
