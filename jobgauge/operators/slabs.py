"""Splitting sorted rows into chunks (slabs) that fit in one task, regardless of group size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from jobgauge.sources.scratch import materialize

# Maximum number of rows per slab.
SLAB_ROWS = 2**15


def assign_range_partitions(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Add ``place``, a row id increasing with ``order``, and ``slab``, a contiguous chunk's id.

    Range boundaries are sampled, so the result is materialized to keep the ids stable.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = sorted_df.withColumn("place", monotonically_increasing_id())
    return materialize(indexed_df.withColumn("slab", expr(f"place DIV {SLAB_ROWS}")))
