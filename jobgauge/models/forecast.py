"""Forecast weekly posting counts per category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    trunc,
)

from jobgauge.analysis.market import Market
from jobgauge.analysis.measures import POSTINGS, summarize
from jobgauge.schema import CATEGORY_NAME
from jobgauge.sources.scratch import materialize

# Candidate weights for the latest week. A factor of 1 gives a naive last-value forecast.
_SMOOTHING_FACTORS = (0.1, 0.2, 0.3, 0.5, 0.7, 1.0)
# Weekly discount applied to past errors when selecting the smoothing factor.
_ERROR_DECAY = 0.97


def _smoothed_level(series: str) -> str:
    """Return SQL for the final exponential smoothing level, using the lowest-error factor."""
    smoothing_expr = f"""aggregate(
        {series},
        named_struct('error', 0D, 'level', double(NULL)),
        (state, count) -> named_struct(
            'error', {_ERROR_DECAY}D * state.error + coalesce(pow(count - state.level, 2), 0),
            'level', coalesce(state.level + weight * (count - state.level), count)
        )
    )"""
    weights = ", ".join(f"{weight}D" for weight in _SMOOTHING_FACTORS)
    return f"coalesce(array_min(transform(array({weights}), weight -> {smoothing_expr})).level, 0)"


def forecast_category_demand(market: Market, horizon: int = 4) -> DataFrame:
    """Backtest the last ``horizon`` weeks and forecast the next ``horizon`` for each category.

    Backtest weeks are forecast from earlier weeks only, and include their actual counts.
    Weeks start on Monday. Each category's time series has one value per calendar week.
    """
    dated_market = market.where("new_posting_date IS NOT NULL")
    pairs = dated_market.with_column("week", trunc("new_posting_date", "week")).pairs()
    weekly_counts = materialize(
        summarize(pairs, [CATEGORY_NAME, "week"], {"postings": POSTINGS})
    )

    span_weeks = "int(datediff(last_week, first_week) / 7)"
    week_offsets = f"sequence(greatest({span_weeks}, {horizon - 1}), 0, -1)"
    training_series = f"slice(series, 1, size(series) - {horizon})"
    return (
        weekly_counts.groupBy(CATEGORY_NAME)
        .agg(
            F.min("week").alias("first_week"),
            map_from_entries(collect_list(struct("week", "postings"))).alias("counts"),
        )
        .withColumn("last_week", weekly_counts.select(F.max("week")).scalar())
        .selectExpr(
            "*",
            f"transform({week_offsets}, back -> coalesce(counts[last_week - 7 * back], 0)) AS series",
        )
        .selectExpr(
            "*",
            f"{_smoothed_level(training_series)} AS tested",
            f"{_smoothed_level('series')} AS coming",
        )
        .withColumn("step", explode(sequence(lit(1 - horizon), lit(horizon))))
        .selectExpr(
            CATEGORY_NAME,
            "last_week + 7 * step AS week_start",
            "IF(step <= 0, element_at(series, step - 1), NULL) AS actual_postings",
            "IF(step <= 0, tested, coming) AS forecast_postings",
        )
    )
