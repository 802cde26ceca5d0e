"""Row id assignment without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id

from jobgauge.sources.scratch import materialize


def with_unique_ids(df: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col``, an arbitrary unique id. The result is materialized to keep ids stable."""
    return materialize(df.withColumn(output_col, monotonically_increasing_id()))


def with_dense_ids(
    df: DataFrame, order_col: str, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``output_col``, the 1-based row number by ``order_col`` in each ``within`` group.

    Rows are range-partitioned, sorted and numbered within each partition. The window that computes
    the offsets sees only one row per group and partition. Range boundaries are sampled, so the
    sorted rows are materialized: a retried task could otherwise see different ranges.
    """
    partitioned = materialize(
        df.repartitionByRange(*within, order_col)
        .sortWithinPartitions(*within, order_col)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _row",
        )
    )
    ranges = partitioned.groupBy(*within, "_range").agg(
        count("*").alias("_size"), F.max("_row").alias("_last_row")
    )
    last_id = F.sum("_size").over(Window.partitionBy(*within).orderBy("_range"))
    offsets = ranges.select(
        *within, "_range", (last_id - col("_last_row")).alias("_shift")
    )
    return partitioned.join(offsets, [*within, "_range"]).select(
        *df.columns, expr("_row + _shift").alias(output_col)
    )
