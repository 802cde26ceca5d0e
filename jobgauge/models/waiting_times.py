"""Estimate how long postings take to receive as many applications as they have vacancies.

Postings are observed intermittently, so the event time is censored: it lies between two
observations or after the last. Ignoring this would overstate the wait. Turnbull's self-consistency
algorithm (1976) gives the nonparametric maximum likelihood curve. Postings with the same bounds
form one weighted interval, so the size of a fit depends only on the date range.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_diff,
    explode,
    explode_outer,
    expr,
)

from jobgauge.functions.category_cells import with_category_items
from jobgauge.loading.normalize import clean_columns, filter_rows_with_id
from jobgauge.schema import POSTING_ID

# A fit's mean log-likelihood is guaranteed to be within this distance of the maximum.
TOLERANCE = 2e-4

# Sentinel ages for left-censored (already met when first seen) and right-censored intervals.
_BEFORE_POSTING, _NEVER = -1, 2**31 - 1
_CURVE_SCHEMA = (
    "category_id long, age_days int, total_job_postings long, first_met_postings long, "
    "met_share double"
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def waiting_intervals(updates: DataFrame) -> DataFrame:
    """Count ``postings`` per category and censoring interval (``after``, ``by``].

    ``by`` is the earliest age, in days since the original posting date, observed with enough
    applications. ``after`` is the latest earlier age observed without enough. A posting is counted
    in each of its categories.
    """
    typed_cols = clean_columns(
        "number_of_vacancies", "total_applications", "original_posting_date"
    )
    is_met = "total_applications >= number_of_vacancies"
    return (
        with_category_items(filter_rows_with_id(updates))
        .select(POSTING_ID, "exported_at", *typed_cols, "items")
        .withColumn(
            "age", date_diff(col("exported_at").cast("date"), "original_posting_date")
        )
        .where(
            "age >= 0 AND number_of_vacancies > 0 AND total_applications IS NOT NULL"
        )
        .withColumn("category_id", explode_outer(col("items.id").cast("array<long>")))
        .groupBy(POSTING_ID)
        .agg(
            expr(f"min(IF({is_met}, age, {_NEVER})) AS by"),
            expr(f"collect_set(IF({is_met}, {_BEFORE_POSTING}, age)) AS unmet"),
            collect_set("category_id").alias("category_ids"),
        )
        .withColumn("after", expr("array_max(filter(unmet, age -> age < by))"))
        .select(explode("category_ids").alias("category_id"), "after", "by")
        .groupBy("category_id", "after", "by")
        .agg(count("*").alias("postings"))
    )


def _max_likelihood_masses(
    starts: np.ndarray, stops: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Estimate each support point's probability mass from weighted [start, stop) index ranges."""
    size = stops.max()
    masses = np.full(size, 1 / size)
    while True:
        cdf = np.append(0, masses.cumsum())
        ratios = weights / (cdf[stops] - cdf[starts])
        deltas = np.bincount(starts, ratios, size + 1) - np.bincount(
            stops, ratios, size + 1
        )
        gradient = deltas.cumsum()[:-1]
        # By Jensen's inequality, this bounds the remaining gain in mean log-likelihood.
        if np.log(gradient.max()) <= TOLERANCE:
            return masses
        masses *= gradient.clip(0)


def _estimate_curve(intervals: pa.Table) -> pa.Table:
    intervals = intervals.sort_by([("after", "ascending"), ("by", "ascending")])
    lower, upper, counts = (
        intervals[name].to_numpy() for name in ("after", "by", "postings")
    )
    # The support only needs the first upper bound that follows each lower bound.
    upper_bounds = np.unique(upper)
    support = np.unique(upper_bounds[upper_bounds.searchsorted(lower, "right")])
    index_bounds = (support.searchsorted(ages, "right") for ages in (lower, upper))
    cdf = np.append(
        0, _max_likelihood_masses(*index_bounds, counts / counts.sum()).cumsum()
    )

    ages = np.setdiff1d([lower, upper], [_BEFORE_POSTING, _NEVER])
    first_met = np.bincount(ages.searchsorted(upper), counts, len(ages) + 1)[:-1]
    return pa.table(
        {
            "category_id": pa.repeat(intervals["category_id"][0], len(ages)),
            "age_days": ages,
            "total_job_postings": np.full(len(ages), counts.sum()),
            "first_met_postings": first_met.astype(np.int64),
            "met_share": cdf[support.searchsorted(ages, "right")] / cdf[-1],
        }
    )


def time_to_enough_applicants(updates: DataFrame) -> DataFrame:
    """Estimate the share of postings with enough applications, per category and observed age.

    ``met_share`` is cumulative up to ``age_days``. ``first_met_postings`` counts postings first
    observed with enough at exactly that age. Observations without an id, age, vacancies or
    application count are skipped. Input order and duplicates don't affect the result.
    """
    return (
        waiting_intervals(updates)
        .groupBy("category_id")
        .applyInArrow(_estimate_curve, _CURVE_SCHEMA)
    )
