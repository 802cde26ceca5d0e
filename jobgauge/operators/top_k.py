"""Ordered lists with an explicit ``position``, which survives writing and re-reading."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, row_number


def nulls_last(column: str, ascending: bool) -> Column:
    """Return a sort expression that puts nulls last in either direction."""
    return asc_nulls_last(column) if ascending else desc_nulls_last(column)


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` right after the ``within`` columns. Intended for small groups."""
    position = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    other_cols = [column for column in df.columns if column not in within]
    return df.select(*within, position.alias("position"), *other_cols)


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], n: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows per group. Spark applies the limit per task before shuffling."""
    return with_position(df, order_by, within).where(col("position") <= n)
