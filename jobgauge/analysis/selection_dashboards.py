"""Dashboard tables for every saved selection, in all supported sort orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from jobgauge.analysis.filters import SELECTION_ID
from jobgauge.analysis.market import Market
from jobgauge.analysis.profile import Profile
from jobgauge.analysis.reports import TOP_LISTS, TopList
from jobgauge.analysis.saved_selections import (
    top_list_per_selection,
    selection_profile,
    threshold_of,
)
from jobgauge.analysis.scores import SCORES, Score
from jobgauge.operators.top_k import with_position
from jobgauge.schema import CATEGORY_NAME

REPORTS = {top.name: top for top in TOP_LISTS} | {
    score.ranking_name: score for score in SCORES
}
DIRECTIONS = ("asc", "desc")

# The measures of all reports, in output column order.
_MEASURES = (
    "total_job_postings",
    "total_vacancies",
    "total_applications",
    "entry_level_job_postings",
    "median_salary_minimum",
    "median_salary_maximum",
    "median_average_salary",
    "median_min_years_experience",
    "average_min_years_experience",
    "entry_level_share_percent",
    "applications_per_vacancy",
    "views_per_posting",
    "demand_score",
    "salary_score",
    "accessibility_score",
    "opportunity_score",
    "weak_interest_score",
    "salary_attractiveness_score",
    "talent_shortage_signal_score",
)


def _report_categories(profile: Profile, report: TopList | Score) -> DataFrame:
    """Return the categories to sort: the top N for a top list, or all scored ones for a score."""
    if isinstance(report, TopList):
        df = top_list_per_selection(profile, report)
        output_cols = report.columns
    else:
        measures_df = profile.select(report.measures)
        df = report.apply(measures_df, threshold_of(report), [SELECTION_ID])
        output_cols = report.shown
    return df.select(SELECTION_ID, "top_n", CATEGORY_NAME, *output_cols)


def selection_dashboards(
    market: Market,
    selections: DataFrame,
    report: str | None = None,
    sort_key: str | None = None,
    direction: str | None = None,
) -> DataFrame:
    """Return ranked rows for each selection, ``report``, ``sort_key`` and ``direction``.

    Each optional argument defaults to all supported values. Measures that don't belong to a
    row's report are null. Nulls sort last, and ties are broken by category name.
    """
    sort_keys_by_report = {
        name: keys
        for name, report_spec in REPORTS.items()
        if report in (None, name)
        and (keys := [key for key in report_spec.sort_keys if sort_key in (None, key)])
    }
    if not sort_keys_by_report or direction not in (None, *DIRECTIONS):
        raise ValueError(
            f"The dashboard doesn't offer {report} by {sort_key}, {direction}"
        )
    profile = selection_profile(
        market, selections, [REPORTS[name] for name in sort_keys_by_report]
    )

    combined_df = None
    for name, keys in sort_keys_by_report.items():
        stack_args = ", ".join(f"'{key}', double({key})" for key in keys)
        report_df = _report_categories(profile, REPORTS[name]).selectExpr(
            "*",
            f"'{name}' AS report",
            f"stack({len(keys)}, {stack_args}) AS (sort_key, value)",
        )
        combined_df = (
            report_df
            if combined_df is None
            else combined_df.unionByName(report_df, allowMissingColumns=True)
        )

    directions = [direction] if direction else list(DIRECTIONS)
    exploded_df = combined_df.withColumn("direction", explode(lit(directions)))
    sort_expr = expr("IF(direction = 'asc', value, -value)").asc_nulls_last()
    partition_cols = [SELECTION_ID, "report", "sort_key", "direction"]
    return (
        with_position(exploded_df, [sort_expr, CATEGORY_NAME], partition_cols)
        .where("position <= top_n")
        .select(
            *partition_cols,
            "position",
            CATEGORY_NAME,
            *(m for m in _MEASURES if m in combined_df.columns),
        )
    )
