"""The bundle of summary and reports produced by the dashboard and the analyst report."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from jobgauge.analysis.market import Market
from jobgauge.analysis.overview import HEADLINE_COUNTS, dataset_summary
from jobgauge.analysis.profile import CategoryProfile, Measures
from jobgauge.analysis.reports import TOP_LISTS
from jobgauge.analysis.selection import Selection
from jobgauge.analysis.series import metric_series
from jobgauge.operators.unions import union_all
from jobgauge.session import run_concurrently
from jobgauge.sources.scratch import materialize

# Posting columns required by the summary and the report measures, in addition to the posting ID.
_REPORTED_COLUMNS = (
    "company_id",
    "new_posting_date",
    "minimum_years_experience",
    "number_of_vacancies",
    "salary_minimum",
    "salary_maximum",
    "average_salary",
    "total_applications",
    "total_views",
)


class Report(NamedTuple):
    """A report's full DataFrame and the name of the column to chart."""

    rows: DataFrame
    headline: str


@dataclass(frozen=True)
class ReportPack:
    """A single-row summary of headline metrics, plus reports keyed by name."""

    summary: DataFrame
    reports: Mapping[str, Report]

    def tables(self) -> dict[str, DataFrame]:
        """Return the summary and all report DataFrames, keyed by name."""
        reports = {name: report.rows for name, report in self.reports.items()}
        return {"dataset_summary": self.summary, **reports}

    def chart_data(self) -> DataFrame:
        """Union all tile and chart series as ``report``, ``position``, ``label`` and ``value``."""
        return union_all(
            series_df.selectExpr(f"'{name}' AS report", "*")
            for name, series_df in self._series()
        )

    def _series(self) -> Iterator[tuple[str, DataFrame]]:
        stack_args = ", ".join(
            f"{position}, '{column}', double({column})"
            for position, column in enumerate(HEADLINE_COUNTS, start=1)
        )
        stack_expr = (
            f"stack({len(HEADLINE_COUNTS)}, {stack_args}) AS (position, label, value)"
        )
        yield "dataset_summary", self.summary.selectExpr(stack_expr)
        for name, report in self.reports.items():
            yield name, metric_series(*report)


def build_profile_and_summary(
    market: Market,
    companies: DataFrame,
    *measure_sets: Measures,
    selection: Selection | None = None,
) -> tuple[CategoryProfile, DataFrame]:
    """Compute and materialize the category profile and the dataset summary.

    Totals, medians and the summary all join postings to category links, so they share one shuffle.
    """
    filtered_market = market.select(selection) if selection else market
    with filtered_market.partitioned_by_id(*_REPORTED_COLUMNS) as partitioned_market:
        profile, summary = run_concurrently(
            market.sparkSession,
            lambda: CategoryProfile(
                partitioned_market, *measure_sets, two_pass_medians=True
            ),
            lambda: materialize(
                dataset_summary(partitioned_market, companies, selection)
            ),
        )
    return profile, summary


def build_top_list_reports(profile: CategoryProfile, n: int) -> dict[str, Report]:
    """Build the five top-N reports from a profile that includes their measures."""
    return {
        spec.name: Report(spec.cut(profile.select(spec.measures), n), spec.headline)
        for spec in TOP_LISTS
    }
