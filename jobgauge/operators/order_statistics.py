"""Exact ranks, medians and percentiles for groups of any size.

Spark's ``percentile`` keeps all of a group's values in one task's memory, and a ranking window
sorts them in one task. Here equal values are pre-aggregated before any shuffle, and a group's
distinct values are split into narrow bins that are ranked in parallel.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    expr,
    greatest,
    isnotnull,
    least,
    posexplode,
    when,
)

# Bins are 0.2% wide, so 30,000 of them cover all monetary amounts.
_BINS_PER_LOG_UNIT = 512
# Bins used only to locate a median are 6% wide, which keeps each task's shuffle output small.
_COARSE_BINS_PER_LOG_UNIT = 16

# Twice the average rank of tied values; doubling keeps it an integer.
DOUBLED_RANK = "(2 * below + ties + 1)"
DOUBLED_RANK_DESCENDING = "(2 * (total - below) - ties + 1)"


def partition_by(columns: Sequence[str]) -> str:
    """Build the ``PARTITION BY`` clause of a SQL window, or an empty string for no columns."""
    return f"PARTITION BY {', '.join(columns)}" if columns else ""


def _bin_index(value_col: str, bins_per_log_unit: int) -> str:
    """Build the SQL for a value's log-scale bin index, which is non-decreasing in the value."""
    return f"bigint(signum({value_col}) * floor(log1p(abs(double({value_col}))) * {bins_per_log_unit}))"


def ranked_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: str = "1"
) -> DataFrame:
    """Return one row per group and distinct non-null value of the numeric column ``value_col``.

    ``ties`` counts the group's rows with that value, ``below`` those with a smaller one, and
    ``total`` all with a non-null value. Each row is weighted by ``weight``.
    """
    bin_index = _bin_index(value_col, _BINS_PER_LOG_UNIT)
    counts = (
        df.where(f"{value_col} IS NOT NULL")
        .groupBy(*group_cols, value_col)
        .agg(expr(f"sum({weight}) AS ties"))
        .selectExpr("*", f"{bin_index} AS _band")
    )
    # Each bin gets a sentinel row with a null value, which holds the row count of all lower bins.
    group_partition = partition_by(group_cols)
    bin_offsets = (
        counts.groupBy(*group_cols, "_band")
        .agg(F.sum("ties").alias("_size"))
        .selectExpr(
            *group_cols,
            "_band",
            f"sum(_size) OVER ({group_partition} ORDER BY _band) - _size AS ties",
            f"sum(_size) OVER ({group_partition} ORDER BY _band"
            " ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS _total",
        )
    )
    bin_window = (
        f"{partition_by([*group_cols, '_band'])} ORDER BY {value_col} NULLS FIRST"
    )
    return (
        counts.unionByName(bin_offsets, allowMissingColumns=True)
        .selectExpr(
            *group_cols,
            value_col,
            "ties",
            f"sum(ties) OVER ({bin_window}) - ties AS below",
            f"max(_total) OVER ({bin_window}) AS total",
        )
        .where(f"{value_col} IS NOT NULL")
    )


def _contains_position(position: str) -> str:
    """Build a SQL predicate for whether a ``ranked_values`` row covers a 0-based sort position."""
    return f"({position} >= below AND {position} < below + ties)"


def doubled_medians(
    df: DataFrame,
    group_cols: Sequence[str],
    values: Mapping[str, Column],
    weight: str = "1",
) -> DataFrame:
    """Sum the two middle values of each of several integer expressions, per group.

    Halving is left to the caller, who decides how to round. Nulls are ignored, and a group with
    only nulls is omitted.
    """
    unpivoted = df.select(
        "*", posexplode(array(*values.values())).alias("_slot", "_value")
    )
    lower = _contains_position("(total - 1) DIV 2")
    upper = _contains_position("total DIV 2")
    ranked = ranked_values(unpivoted, [*group_cols, "_slot"], "_value", weight)
    middle_values = ranked.where(f"{lower} OR {upper}")

    def sum_middle_values(index: int) -> Column:
        value_expr = f"IF(_slot = {index}, _value, NULL)"
        return expr(f"min({value_expr}) + max({value_expr})")

    return middle_values.groupBy(*group_cols).agg(
        *(sum_middle_values(index).alias(name) for index, name in enumerate(values))
    )


def _unpivot_values(df: DataFrame, values: Sequence[Column | str]) -> DataFrame:
    """Unpivot ``values`` into one row per non-null ``_value``, with its index in ``_slot``."""
    unpivoted = df.select("*", posexplode(array(*values)).alias("_slot", "_value"))
    return unpivoted.where("_value IS NOT NULL")


def _median_bounds(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str], weight: str
) -> DataFrame:
    """Compute per-group ``<column>_low`` and ``<column>_high`` bounds around both middle values."""
    bin_index = expr(_bin_index("_value", _COARSE_BINS_PER_LOG_UNIT)).alias("_band")
    column_partition = partition_by([*group_cols, "_slot"])
    median_bins = (
        _unpivot_values(df, columns)
        .groupBy(*group_cols, "_slot", bin_index)
        .agg(
            F.sum(weight).alias("ties"),
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
        )
        .selectExpr(
            "*",
            f"sum(ties) OVER ({column_partition} ORDER BY _band) - ties AS below",
            f"sum(ties) OVER ({column_partition}) AS total",
        )
        .where(
            f"{_contains_position('(total - 1) DIV 2')} OR {_contains_position('total DIV 2')}"
        )
    )
    return median_bins.groupBy(*group_cols).agg(
        *(
            expr(f"{agg_func}(IF(_slot = {index}, {bound}, NULL)) AS {column}{bound}")
            for index, column in enumerate(columns)
            for agg_func, bound in (("min", "_low"), ("max", "_high"))
        )
    )


def counts_around_medians(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str], weight: str
) -> DataFrame:
    """Reduce to far fewer weighted rows, preserving each group's exact medians of ``columns``.

    The first pass finds a narrow range around each median. The second clamps values to that range,
    which leaves the middle values unchanged, so only in-range values are shuffled individually.
    One row per group is broadcast, so the number of groups must be small.
    """
    bounds = broadcast(_median_bounds(df, group_cols, columns, weight))
    clamped = [
        when(
            isnotnull(column),
            least(greatest(column, f"{column}_low"), f"{column}_high"),
        )
        for column in columns
    ]
    pivot_exprs = (
        f"IF(_slot = {i}, _value, NULL) AS {name}" for i, name in enumerate(columns)
    )
    return (
        _unpivot_values(df.join(bounds, list(group_cols), "left"), clamped)
        .groupBy(*group_cols, "_slot", "_value")
        .agg(F.sum(weight).alias(weight))
        .selectExpr(*group_cols, *pivot_exprs, weight)
    )


def percentiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Compute per group ``total`` and a linearly interpolated ``p<percent>`` per integer percent."""

    def interpolate(percent: int) -> Column:
        position = f"{percent} * (total - 1)"
        lower = (
            f"max(IF({_contains_position(f'{position} DIV 100')}, {value_col}, NULL))"
        )
        upper = f"max(IF({_contains_position(f'({position} + 99) DIV 100')}, {value_col}, NULL))"
        return expr(
            f"double({lower} + ({upper} - {lower}) * int(max({position} % 100)) / 100)"
        )

    return (
        ranked_values(df, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(
            F.max("total").alias("total"),
            *(interpolate(p).alias(f"p{p}") for p in percents),
        )
    )
