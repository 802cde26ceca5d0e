"""Partition postings by month so that date filters can use partition pruning."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, when

# Maps each month-partitioned table to the date column that determines the partition.
PARTITION_DATE_COLUMNS = {"job_posting": "new_posting_date"}
# The partition column, a yyyyMM integer such as 202403. It is not part of the table schema.
MONTH_COLUMN = "stored_month"

# Clamp months to this range so that mistyped years don't each create a partition.
_FIRST, _LAST = 199912, 205001


def partition_by_month(
    df: DataFrame, date_column: str, clustered: bool = False
) -> DataFrame:
    """Add ``MONTH_COLUMN`` (null for null dates), then rebalance and sort for a partitioned write.

    Rebalancing gives each month a few evenly sized files, regardless of skew. Sorting also lets
    filters skip row groups within a file. Input already ``clustered`` by month, such as rows read
    from monthly partitions, produces few files anyway, so the shuffle is skipped.
    """
    month_expr = f"year({date_column}) * 100 + month({date_column})"
    clamped_month = when(
        isnotnull(date_column),
        expr(f"least(greatest({month_expr}, {_FIRST}), {_LAST})"),
    )
    with_month_df = df.withColumn(MONTH_COLUMN, clamped_month)
    balanced_df = (
        with_month_df if clustered else with_month_df.hint("rebalance", MONTH_COLUMN)
    )
    return balanced_df.sortWithinPartitions(MONTH_COLUMN, date_column)


def month_partition_filter(start_date: date, end_date: date) -> Column:
    """Return the partition filter that covers an inclusive date range."""
    bounds = (
        min(max(day.year * 100 + day.month, _FIRST), _LAST)
        for day in (start_date, end_date)
    )
    return col(MONTH_COLUMN).between(*bounds)
