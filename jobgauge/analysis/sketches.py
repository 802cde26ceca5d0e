"""Fast approximations for exploration, using fixed-size mergeable sketches. Not used in scoring."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from jobgauge.analysis.breakdowns import by_month
from jobgauge.analysis.market import Market
from jobgauge.functions.arithmetic import from_cents, to_cents
from jobgauge.functions.text import has_title, title_key
from jobgauge.schema import CATEGORY_NAME, POSTING_ID

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard errors.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Number of intermediate groups that per-task sketches are merged into before the final merge.
_MERGE_GROUPS = 256


def _merged_estimate(sketch_col: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def approx_category_counts(market: Market) -> DataFrame:
    """Estimate distinct postings and employers per category-month, category, month and overall.

    HLL sketches are built once at the finest grain, then merged for the rollups.
    """
    base_sketches = (
        by_month(market)
        .pairs()
        .groupBy(CATEGORY_NAME, "month_start")
        .agg(
            # Hash the ID first: HLL sketches ignore the empty string, which is a valid ID.
            hll_sketch_agg(xxhash64(POSTING_ID), _HLL_BITS).alias("postings"),
            hll_sketch_agg("company_id", _HLL_BITS).alias("companies"),
        )
    )
    grains_expr = f"""stack(4,
        'category_month', {CATEGORY_NAME}, month_start,
        'category', {CATEGORY_NAME}, NULL,
        'month', NULL, month_start,
        'all', NULL, NULL
    ) AS (grain, {CATEGORY_NAME}, month_start)"""
    return (
        base_sketches.selectExpr(grains_expr, "postings", "companies")
        .groupBy("grain", CATEGORY_NAME, "month_start")
        .agg(
            _merged_estimate("postings").alias("approx_postings"),
            _merged_estimate("companies").alias("approx_companies"),
        )
    )


def approx_rolling_employers(market: Market, days: int = 30) -> DataFrame:
    """Estimate distinct employers per category over a trailing window of ``days`` days.

    Returns a row for each day on which the category had a posting. Daily sketches are built once
    and merged over the window.
    """
    daily_sketches = (
        market.where("new_posting_date IS NOT NULL AND company_id IS NOT NULL")
        .pairs()
        .groupBy(CATEGORY_NAME, col("new_posting_date").alias("window_end"))
        .agg(hll_sketch_agg("company_id", _HLL_BITS).alias("companies"))
    )
    trailing_window = (
        Window.partitionBy(CATEGORY_NAME)
        .orderBy(unix_date("window_end"))
        .rangeBetween(1 - days, 0)
    )
    estimate = hll_sketch_estimate(hll_union_agg("companies").over(trailing_window))
    return daily_sketches.select(
        CATEGORY_NAME, "window_end", estimate.alias("approx_companies")
    )


def approx_salary_quantiles(postings: DataFrame) -> DataFrame:
    """Estimate salary quartiles per employer. Results are observed salaries, not interpolated."""
    percentiles = (25, 50, 75)
    quantile_cents = percentile_approx(
        to_cents(col("average_salary")),
        [p / 100 for p in percentiles],
        _QUANTILE_ACCURACY,
    )
    return (
        postings.where("company_id IS NOT NULL AND average_salary IS NOT NULL")
        .groupBy("company_id")
        .agg(count("*").alias("salary_count"), quantile_cents.alias("cents"))
        .select(
            "company_id",
            "salary_count",
            *(
                from_cents(col("cents")[i]).alias(f"approx_p{p}")
                for i, p in enumerate(percentiles)
            ),
        )
    )


def approx_frequent_titles(
    postings: DataFrame, min_share: float = 0.002, tolerance: float = 0.0005
) -> DataFrame:
    """Find every title that appears in at least ``min_share`` of the rows with a title.

    Only sketches are shuffled. The count error is at most ``tolerance`` times the row count, so
    titles with a share as low as ``min_share - 2 * tolerance`` may also be returned.
    """
    if not 0 < tolerance < min_share / 2:
        raise ValueError("tolerance must be positive and less than half of min_share")
    # A frequent-items sketch with m counters has an error of at most 3.5 / m times the row count.
    num_counters = math.ceil(3.5 / tolerance)
    cutoff = min_share - tolerance
    partial_sketches = (
        postings.where(has_title("title"))
        .withColumns(
            {"key": title_key("title"), "part": spark_partition_id() % _MERGE_GROUPS}
        )
        .groupBy("part")
        .agg(
            expr(f"approx_top_k_accumulate(key, {num_counters}) AS sketch"),
            count("*").alias("n"),
        )
    )
    # Group by a constant so that empty input yields no rows. Merging zero sketches would fail.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("n").alias("n"),
    )
    return (
        merged_sketch.selectExpr(
            "n", f"inline(approx_top_k_estimate(sketch, {num_counters}))"
        )
        .where(col("count") >= cutoff * col("n"))
        .selectExpr("item AS title_key", "count AS approx_rows")
    )
