"""Salary analysis: bands, outliers, and how pay relates to applicant interest and experience."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from jobgauge.analysis.market import Market
from jobgauge.analysis.measures import standard_measures, summarize
from jobgauge.analysis.selection import (
    EXPERIENCE_CAP,
    PLACEHOLDER_SALARY,
    USABLE_SALARY,
)
from jobgauge.functions.arithmetic import from_cents, to_cents
from jobgauge.operators.joins import lookup_join
from jobgauge.operators.order_statistics import (
    DOUBLED_RANK,
    doubled_medians,
    percentiles,
    ranked_values,
)
from jobgauge.schema import CATEGORY_NAME, POSTING_ID
from jobgauge.sources.scratch import materialize


def _salaried_pairs(market: Market) -> DataFrame:
    return market.where("average_salary IS NOT NULL").pairs()


def salary_bands(
    market: Market,
    position_levels_df: DataFrame,
    percents: Sequence[int] = (10, 25, 50, 75, 90),
) -> DataFrame:
    """Compute exact salary percentiles per category and position level."""
    pairs_df = lookup_join(
        _salaried_pairs(market), position_levels_df, "position_level_id"
    )
    bands_df = percentiles(
        pairs_df, [CATEGORY_NAME, "position_level_name"], "average_salary", percents
    )
    return bands_df.withColumnRenamed("total", "salary_count")


def salary_outliers(market: Market, factor: int = 4) -> DataFrame:
    """Find placeholder salaries and those over ``factor`` times above or below the category median."""
    pairs_df = _salaried_pairs(market)
    median_inputs = {"doubled": to_cents(col("average_salary"))}
    medians_df = doubled_medians(pairs_df, [CATEGORY_NAME], median_inputs).select(
        CATEGORY_NAME, from_cents(expr("doubled DIV 2")).alias("category_median")
    )
    reason_expr = f"""CASE
        WHEN average_salary <= {PLACEHOLDER_SALARY} THEN 'placeholder'
        WHEN average_salary * {factor:d} < category_median THEN 'low'
        WHEN average_salary > category_median * {factor:d} THEN 'high'
    END AS reason"""
    return (
        lookup_join(pairs_df, materialize(medians_df), CATEGORY_NAME)
        .selectExpr(
            POSTING_ID, CATEGORY_NAME, "average_salary", "category_median", reason_expr
        )
        .where("reason IS NOT NULL")
    )


def interest_by_salary_quartile(market: Market) -> DataFrame:
    """Compute application and view rates by salary quartile within each category.

    Tied salaries get the quartile of their mean rank, so a quartile may be absent. Rows are
    assigned to quartiles with a range join, which needs four lookup rows per category instead of
    one per salary.
    """
    pairs_df = _salaried_pairs(market)
    quartile_expr = f"int((2 * {DOUBLED_RANK} + total - 1) DIV total) AS quartile"
    quartile_bounds_df = materialize(
        ranked_values(pairs_df, [CATEGORY_NAME], "average_salary")
        .groupBy(CATEGORY_NAME, expr(quartile_expr))
        .agg(
            F.min("average_salary").alias("lowest_salary"),
            F.max("average_salary").alias("highest_salary"),
        )
    )
    binned_df = lookup_join(pairs_df, quartile_bounds_df, CATEGORY_NAME).where(
        "average_salary BETWEEN lowest_salary AND highest_salary"
    )
    keys = [CATEGORY_NAME, "quartile"]
    measures = standard_measures(
        "total_job_postings", "applications_per_vacancy", "views_per_posting"
    )
    return quartile_bounds_df.join(summarize(binned_df, keys, measures), keys)


def salary_experience_slopes(market: Market) -> DataFrame:
    """Fit a linear regression of salary on experience per category, excluding implausible values."""
    salary = col("average_salary")
    years = col("minimum_years_experience")
    filtered_market = market.where(
        expr(USABLE_SALARY) & years.between(0, EXPERIENCE_CAP)
    )
    return (
        filtered_market.pairs()
        .groupBy(CATEGORY_NAME)
        .agg(
            count("*").alias("pair_count"),
            regr_intercept(salary, years).alias("starting_salary"),
            regr_slope(salary, years).alias("salary_per_year"),
            when(F.min(salary) < F.max(salary), regr_r2(salary, years)).alias(
                "r_squared"
            ),
            (F.min(years) < F.max(years)).alias("has_slope"),
        )
        .where("has_slope")
        .drop("has_slope")
    )
