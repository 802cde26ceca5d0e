"""Mergeable quantile sketches of non-negative numbers, stored as DataFrames.

A sketch counts values in buckets of equal relative width (Masson, Rim and Lee, 2019), so its size
depends on the value range, not the row count. Sketches merge bucket by bucket, which spreads even
the largest group over all tasks, and gives the same result however the rows are partitioned.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    expr,
    floor,
    grouping,
    lit,
    ln,
    when,
)

_BUCKET_KEY = ("measure", "bucket")


def build_sketches(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Mapping[str, Column],
    accuracy: int,
) -> DataFrame:
    """Compute the ``size`` and the ``least`` and ``greatest`` value per group, measure and bucket.

    Values in a bucket have a relative difference of at most about 1 / ``accuracy``. Zeros go to the
    null bucket, which sorts first, and null values are skipped.
    """
    map_args = (
        arg
        for name, column in measures.items()
        for arg in (lit(name), column.cast("double"))
    )
    unpivoted = df.select(
        *group_cols, explode(create_map(*map_args)).alias("measure", "value")
    )
    bucket = floor(ln("value") * accuracy).alias("bucket")
    bounds = F.min("value").alias("least"), F.max("value").alias("greatest")
    grouped = unpivoted.where("value IS NOT NULL").groupBy(
        *group_cols, "measure", bucket
    )
    return grouped.agg(count("*").alias("size"), *bounds)


def roll_up(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Roll up sketches over ``group_cols``; ``merged`` counts the trailing columns rolled up."""
    grouping_sets = [
        [*group_cols[:depth], *_BUCKET_KEY] for depth in range(len(group_cols) + 1)
    ]
    return sketches.groupingSets(grouping_sets, *group_cols, *_BUCKET_KEY).agg(
        sum(grouping(name) for name in group_cols).alias("merged"),
        F.sum("size").alias("size"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
    )


def group_sketches(sketches: DataFrame, group_cols: Sequence[str]) -> GroupedData:
    """Add cumulative counts and group the sketches for ``quantile`` and ``value_count``."""
    running_window = Window.partitionBy(*group_cols, "measure").orderBy("bucket")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count_below = F.sum("size").over(running_window) - col("size")
    total = F.sum("size").over(full_window)
    return sketches.withColumns({"below": count_below, "total": total}).groupBy(
        *group_cols
    )


def quantile(measure: str, probability: float) -> Column:
    """Estimate a measure's nearest-rank quantile at ``probability``; null if it has no values.

    The result is exact at a bucket's minimum and maximum, and interpolated between them.
    """
    rank_in_bucket = expr(f"greatest(ceil({probability}D * total), 1) - 1 - below")
    value = col("least") + rank_in_bucket * expr(
        "(greatest - least) / greatest(size - 1, 1)"
    )
    return F.max(
        when(
            (col("measure") == measure) & rank_in_bucket.between(0, col("size") - 1),
            value,
        )
    )


def value_count(measure: str) -> Column:
    """Count the values recorded for a measure."""
    return F.sum(when(col("measure") == measure, col("size")).otherwise(0))
