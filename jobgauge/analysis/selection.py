"""User-selected filters shared by all reports."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from jobgauge.schema import CATEGORY_NAME
from jobgauge.sources.months import month_partition_filter

# By default, monthly salaries and years of experience above these caps count as data entry errors.
SALARY_CAP = 30_000
EXPERIENCE_CAP = 20
# Employers who don't want to disclose pay enter 0 or 1.
PLACEHOLDER_SALARY = 1

USABLE_SALARY = (
    f"(average_salary > {PLACEHOLDER_SALARY} AND average_salary <= {SALARY_CAP})"
)


def is_null_or_between(column: str, low: object, high: object) -> Column:
    """Return a predicate that is true if the column is null or within the inclusive range."""
    return isnull(column) | col(column).between(low, high)


@dataclass(frozen=True)
class Selection:
    """A filter on exact category names (empty means all) and three optional inclusive ranges.

    The salary and experience filters keep nulls. The date filter drops nulls, and applies only
    if both bounds are set.
    """

    categories: Sequence[str] = ()
    salary: tuple[int | Decimal, int | Decimal] | None = None
    experience: tuple[int, int] | None = None
    dates: tuple[date | None, date | None] | None = None

    def posting_filter(self, by_month: bool = False) -> Column:
        """Build the predicate on posting columns, with a month partition filter if ``by_month``."""
        predicate = lit(True)
        if self.salary:
            predicate &= is_null_or_between("average_salary", *self.salary)
        if self.experience:
            predicate &= is_null_or_between(
                "minimum_years_experience", *self.experience
            )
        if self.dates and None not in self.dates:
            # Cast from strings: date objects before year 1000 (typos) can't be passed to Spark.
            date_bounds = (lit(day.isoformat()).cast("date") for day in self.dates)
            predicate &= col("new_posting_date").between(*date_bounds)
            if by_month:
                predicate &= month_partition_filter(*self.dates)
        return predicate

    def category_filter(self) -> Column:
        """Build the category predicate, which always excludes null categories."""
        category_col = col(CATEGORY_NAME)
        return (
            category_col.isin(*self.categories)
            if self.categories
            else category_col.isNotNull()
        )


def filter_postings(view: DataFrame, selection: Selection) -> DataFrame:
    """Filter the posting-category view. Rows for a posting's unselected categories are dropped."""
    return view.where(selection.category_filter() & selection.posting_filter())


def value_ranges(postings: DataFrame) -> DataFrame:
    """Return one row with the minimum and maximum salary, experience and posting date."""
    return postings.selectExpr(
        "min(average_salary) AS min_average_salary",
        "max(average_salary) AS max_average_salary",
        "min(minimum_years_experience) AS min_years_experience",
        "max(minimum_years_experience) AS max_years_experience",
        "min(new_posting_date) AS min_posting_date",
        "max(new_posting_date) AS max_posting_date",
    )


def default_filter_bounds(
    postings: DataFrame,
    salary_cap: int = SALARY_CAP,
    experience_cap: int = EXPERIENCE_CAP,
) -> DataFrame:
    """``value_ranges`` in whole numbers with capped upper ends. An empty column has no bounds."""
    return value_ranges(postings).selectExpr(
        "bigint(min_average_salary) AS salary_from",
        f"bigint(IF(max_average_salary > {salary_cap:d}, {salary_cap:d}, max_average_salary))"
        " AS salary_to",
        "min_years_experience AS experience_from",
        f"IF(max_years_experience > {experience_cap:d}, {experience_cap:d}, max_years_experience)"
        " AS experience_to",
        "min_posting_date AS date_from",
        "max_posting_date AS date_to",
    )


def selection_from_bounds(bounds: DataFrame) -> Selection:
    """Build a selection of all categories from the single ``default_filter_bounds`` row.

    The bounds are collected as literals to allow predicate pushdown to the Parquet scan.
    """
    row = bounds.first()

    def get_range(prefix: str) -> tuple | None:
        low = row[f"{prefix}_from"]
        high = row[f"{prefix}_to"]
        return None if low is None else (low, high)

    dates = get_range("date") or (date.min, date.max)
    return Selection(
        salary=get_range("salary"), experience=get_range("experience"), dates=dates
    )


def default_selection(postings: DataFrame) -> Selection:
    """Return the dashboard's default selection.

    Unlike an empty selection, it drops undated postings and those above the caps.
    """
    return selection_from_bounds(default_filter_bounds(postings))
