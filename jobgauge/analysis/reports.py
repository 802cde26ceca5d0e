"""The five top-N lists that compare categories by demand, salary and required experience."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from jobgauge.analysis.market import Market
from jobgauge.analysis.measures import (
    ENTRY_LEVEL_YEARS,
    Measure,
    Median,
    PostingCount,
    Ratio,
    Total,
    is_entry_level,
    standard_measures,
)
from jobgauge.operators.top_k import nulls_last, top_k
from jobgauge.schema import CATEGORY_NAME

TOP_N = 10

ASCENDING, DESCENDING = True, False

# A category appears in a list only if it has a posting in the list's scope.
IS_LISTED = "postings_in_scope > 0"

_HAS_SALARY = "average_salary IS NOT NULL"
_HAS_EXPERIENCE = "minimum_years_experience IS NOT NULL"


@dataclass(frozen=True)
class TopList:
    """A top-N list of categories sorted by ``order``, with ties broken by name.

    Each measure applies the ``scope`` filter itself, so lists with different scopes can be
    derived from one shared aggregation. ``sort_keys`` are the sort options for display.
    """

    name: str
    columns: Mapping[str, Measure]
    order: Mapping[str, bool]
    sort_keys: Sequence[str]
    scope: str = "true"

    @property
    def headline(self) -> str:
        """The primary sort column."""
        return next(iter(self.order))

    @property
    def measures(self) -> dict[str, Measure]:
        """The per-category measures that ``cut`` requires."""
        return {**self.columns, "postings_in_scope": PostingCount(self.scope)}

    @property
    def sort_order(self) -> list[Column | str]:
        """The sort expressions for ``order``, with the category name as the tiebreaker."""
        return [*(nulls_last(*key) for key in self.order.items()), CATEGORY_NAME]

    def cut(self, metrics_df: DataFrame, n: int = TOP_N) -> DataFrame:
        """Select the top ``n`` categories, given one row of ``measures`` per category."""
        in_scope_df = metrics_df.where(IS_LISTED).select(CATEGORY_NAME, *self.columns)
        return top_k(in_scope_df, self.sort_order, n)

    def run(self, market: Market, n: int = TOP_N) -> DataFrame:
        """Compute the list directly from a market, without a shared aggregation."""
        return self.cut(market.where(self.scope).by_category(self.measures), n)


def _entry_level_list(max_years: int) -> TopList:
    scope = is_entry_level(max_years)
    return TopList(
        name="entry_level_categories",
        columns={
            "entry_level_job_postings": PostingCount(scope),
            "median_average_salary": Median(
                f"IF({scope}, average_salary, NULL)", money=True
            ),
            "median_min_years_experience": Median(
                f"IF({scope}, minimum_years_experience, NULL)"
            ),
        },
        order={"entry_level_job_postings": DESCENDING},
        sort_keys=["entry_level_job_postings"],
        scope=scope,
    )


BY_POSTINGS = TopList(
    name="top_categories_by_postings",
    columns=standard_measures("total_job_postings"),
    order={"total_job_postings": DESCENDING},
    sort_keys=["total_job_postings"],
)
BY_VACANCIES = TopList(
    name="top_categories_by_vacancies",
    columns=standard_measures("total_vacancies"),
    order={"total_vacancies": DESCENDING},
    sort_keys=["total_vacancies"],
)
BY_SALARY = TopList(
    name="salary_by_category",
    columns={
        "total_job_postings": PostingCount(_HAS_SALARY),
        "median_salary_minimum": Median(
            f"IF({_HAS_SALARY}, salary_minimum, NULL)", money=True
        ),
        "median_salary_maximum": Median(
            f"IF({_HAS_SALARY}, salary_maximum, NULL)", money=True
        ),
        **standard_measures("median_average_salary"),
    },
    order={"median_average_salary": DESCENDING},
    sort_keys=[
        "median_average_salary",
        "median_salary_minimum",
        "median_salary_maximum",
        "total_job_postings",
    ],
    scope=_HAS_SALARY,
)
BY_EXPERIENCE = TopList(
    name="experience_by_category",
    columns={
        "total_job_postings": PostingCount(_HAS_EXPERIENCE),
        **standard_measures("median_min_years_experience"),
        "average_min_years_experience": Ratio(
            Total("minimum_years_experience"), Total(f"int({_HAS_EXPERIENCE})")
        ),
    },
    order={"median_min_years_experience": ASCENDING, "total_job_postings": DESCENDING},
    sort_keys=[
        "median_min_years_experience",
        "average_min_years_experience",
        "total_job_postings",
    ],
    scope=_HAS_EXPERIENCE,
)
TOP_LISTS = (
    BY_POSTINGS,
    BY_VACANCIES,
    BY_SALARY,
    BY_EXPERIENCE,
    _entry_level_list(ENTRY_LEVEL_YEARS),
)


def top_categories_by_postings(market: Market, n: int = TOP_N) -> DataFrame:
    """Return the categories with the most distinct postings."""
    return BY_POSTINGS.run(market, n)


def top_categories_by_vacancies(market: Market, n: int = TOP_N) -> DataFrame:
    """Return the categories with the most vacancies."""
    return BY_VACANCIES.run(market, n)


def salary_by_category(market: Market, n: int = TOP_N) -> DataFrame:
    """Return the categories with the highest median salary, ignoring postings without a salary."""
    return BY_SALARY.run(market, n)


def experience_by_category(market: Market, n: int = TOP_N) -> DataFrame:
    """Return the categories requiring the least experience, with ties broken by most postings."""
    return BY_EXPERIENCE.run(market, n)


def entry_level_categories(
    market: Market, n: int = TOP_N, max_years: int = ENTRY_LEVEL_YEARS
) -> DataFrame:
    """Return the categories with the most entry-level postings.

    The salary and experience medians cover only the entry-level postings.
    """
    return _entry_level_list(max_years).run(market, n)
