"""Compute a monthly pay index that controls for changes in the job mix.

As in a repeat-sales house price index (Bailey, Muth and Nourse, 1963), it uses only pay changes
between two months in which the same employer advertised the same role.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag

from jobgauge.analysis.market import Market
from jobgauge.analysis.selection import USABLE_SALARY
from jobgauge.functions.text import has_title, title_key
from jobgauge.schema import CATEGORY_NAME

_ROLE_KEY = (
    CATEGORY_NAME,
    "company_id",
    "title_key",
    "employment_type_id",
    "position_level_id",
)
_INDEX_SCHEMA = (
    f"{CATEGORY_NAME} string, month_start date, link_count bigint, pay_index double"
)

# Pickle the solver by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _build_month_links(market: Market) -> DataFrame:
    """Count re-advertised roles and sum their log pay changes, per category and month pair."""
    eligible = market.where(has_title("title")).where(
        f"new_posting_date IS NOT NULL AND company_id IS NOT NULL AND {USABLE_SALARY}"
    )
    role_window = Window.partitionBy(*_ROLE_KEY).orderBy("month")
    return (
        eligible.with_column("title_key", title_key("title"))
        .pairs()
        .groupBy(
            *_ROLE_KEY, expr("unix_date(trunc(new_posting_date, 'month')) AS month")
        )
        .agg(expr("avg(ln(average_salary)) AS pay"))
        .withColumn("earlier", lag("month").over(role_window))
        .withColumn("change", col("pay") - lag("pay").over(role_window))
        .where("earlier IS NOT NULL")
        .groupBy(CATEGORY_NAME, "earlier", "month")
        .agg(count("*").alias("links"), F.sum("change").alias("change"))
    )


def _solve_category_index(pairs: pa.Table) -> pa.Table:
    """Fit one category's index by least squares. The system grows with months, not postings."""
    epoch_days = np.concatenate(
        [pairs["earlier"].to_numpy(), pairs["month"].to_numpy()]
    )
    months, month_indices = np.unique(epoch_days, return_inverse=True)
    earlier, later = month_indices.reshape(2, -1)
    adjacency = np.zeros((len(months), len(months)), np.int64)
    adjacency[earlier, later] = adjacency[later, earlier] = pairs["links"].to_numpy()
    changes = pairs["change"].to_numpy()
    rhs = np.bincount(month_indices, np.concatenate([-changes, changes]))

    connected = frontier = np.arange(len(months)) == 0
    while frontier.any():
        frontier = adjacency[frontier].any(axis=0) & ~connected
        connected = connected | frontier
    free_indices = np.flatnonzero(connected)[1:]
    laplacian = np.diag(adjacency.sum(axis=1)) - adjacency
    effects = np.zeros(len(months))
    effects[free_indices] = np.linalg.solve(
        laplacian[np.ix_(free_indices, free_indices)], rhs[free_indices]
    )
    return pa.table(
        {
            CATEGORY_NAME: pa.repeat(pairs[CATEGORY_NAME][0], len(months)),
            "month_start": pa.array(months, pa.date32()),
            "link_count": adjacency.sum(axis=1),
            "pay_index": pa.array(100 * np.exp(effects), mask=~connected),
        }
    )


def like_for_like_pay_index(market: Market) -> DataFrame:
    """Compute the pay index per category and month, with the category's first month as 100.

    A role is an employer's title, employment type and level. A link connects two successive months
    with plausible pay for a role. The index is null for months with no path to the first month.
    """
    return (
        _build_month_links(market)
        .groupBy(CATEGORY_NAME)
        .applyInArrow(_solve_category_index, _INDEX_SCHEMA)
    )
