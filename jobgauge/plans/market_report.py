"""The analyst's report on the whole market, without any filter."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from jobgauge.analysis.market import MARKET_TABLES, Market
from jobgauge.analysis.reports import DESCENDING, TOP_LISTS, TOP_N
from jobgauge.analysis.scores import (
    MIN_POSTINGS,
    SCORES,
    SHORTAGE_MEASURES,
    SUMMARY_MEASURES,
    filter_by_min_postings,
    shortage_candidates,
)
from jobgauge.analysis.series import rank_by
from jobgauge.plans.report_pack import (
    Report,
    ReportPack,
    build_profile_and_summary,
    build_top_list_reports,
)
from jobgauge.plans.warehouse import VIEWS
from jobgauge.sources.tables import open_tables


@dataclass(frozen=True)
class MarketReport(ReportPack):
    """The reports and the names of their source tables and views."""

    relations: Sequence[str]


def build_market_report(
    spark: SparkSession,
    folder: str,
    top_n: int = TOP_N,
    min_postings: int = MIN_POSTINGS,
) -> MarketReport:
    """Build the summary, the five top lists, and the inputs and top categories of both scores.

    Undated postings and outliers are included. All nine reports are derived from one aggregation.
    """
    tables = open_tables(spark, folder, *MARKET_TABLES, "company")
    market = Market.of(tables).with_hot_ids()
    measures = [report.measures for report in TOP_LISTS + SCORES]
    profile, summary = build_profile_and_summary(
        market, tables["company"], SUMMARY_MEASURES, SHORTAGE_MEASURES, *measures
    )
    full_reports = {
        "category_summary": Report(
            filter_by_min_postings(profile.select(SUMMARY_MEASURES), min_postings),
            "total_job_postings",
        ),
        "shortage_candidates": Report(
            shortage_candidates(profile.select(SHORTAGE_MEASURES), min_postings).drop(
                "position"
            ),
            "total_vacancies",
        ),
    }
    for score in SCORES:
        scored = score.apply(profile.select(score.measures), min_postings)
        full_reports[f"{score.name}_scores"] = Report(scored, score.headline)

    reports = build_top_list_reports(profile, top_n)
    for name, (df, sort_key) in full_reports.items():
        reports[name] = Report(rank_by(df, sort_key, DESCENDING, top_n), sort_key)
    return MarketReport(summary, reports, relations=[*tables, *VIEWS])
