"""Build each posting's version history (SCD Type 2) from its repeated exports.

The number of exports per id is unbounded, so no window covers all of an id's rows. Changes are
detected within hourly partitions, then reconciled across hour boundaries using one row per hour.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lag,
    last,
    lead,
    max_by,
    row_number,
    struct,
)

from jobgauge.loading.normalize import clean_columns, filter_rows_with_id
from jobgauge.schema import POSTING_ID

TRACKED_COLUMNS = ("average_salary", "number_of_vacancies", "expiry_date")


def _build_snapshots(updates: DataFrame, tracked_columns: Sequence[str]) -> DataFrame:
    """Return the typed ``state`` per id and export time, keeping the highest ``source_order``."""
    return (
        filter_rows_with_id(updates)
        .where("exported_at IS NOT NULL")
        .withColumn("state", struct(*clean_columns(*tracked_columns)))
        .groupBy(POSTING_ID, "exported_at")
        .agg(max_by("state", "source_order").alias("state"))
        .withColumn(
            "hour", expr("unix_date(date(exported_at)) * 24L + hour(exported_at)")
        )
    )


def _steps(snapshots: DataFrame) -> DataFrame:
    """Return each hour's first snapshot and subsequent changes, numbered from 1 in ``step``."""
    hour_window = Window.partitionBy(POSTING_ID, "hour").orderBy("exported_at")
    full_hour_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        snapshots.withColumn(
            "is_repeat", lag("state").over(hour_window).eqNullSafe(col("state"))
        )
        .where("NOT is_repeat")
        .withColumns(
            {
                "step": row_number().over(hour_window),
                "next_step_at": lead("exported_at").over(hour_window),
                "steps": count("*").over(full_hour_window),
                "closing_state": last("state").over(full_hour_window),
            }
        )
    )


def _reconcile_hour_boundaries(hourly_changes: DataFrame) -> DataFrame:
    """Return one row per id and hour with the columns needed to link versions across hours.

    ``carries_on`` is true if the hour's first snapshot matches the previous state.
    ``version_shift`` is the offset from step numbers to version numbers, and ``next_change_at`` is
    the start time of the first version after the hour.
    """
    id_window = Window.partitionBy(POSTING_ID)
    ordered_window = id_window.orderBy("hour")
    later_hours_window = id_window.orderBy(desc("hour")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cumulative_versions = F.sum(expr("steps - int(carries_on)")).over(ordered_window)
    first_change_at = expr("IF(carries_on, next_step_at, exported_at)")
    return (
        hourly_changes.where("step = 1")
        .withColumn(
            "carries_on",
            lag("closing_state").over(ordered_window).eqNullSafe(col("state")),
        )
        .select(
            POSTING_ID,
            "hour",
            "carries_on",
            (cumulative_versions - col("steps")).alias("version_shift"),
            F.min(first_change_at).over(later_hours_window).alias("next_change_at"),
        )
    )


def posting_history(
    updates: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Collapse consecutive exports with equal tracked values into versions with validity ranges."""
    hourly_changes = _steps(_build_snapshots(updates, tracked_columns))
    return (
        hourly_changes.join(
            _reconcile_hour_boundaries(hourly_changes), [POSTING_ID, "hour"]
        )
        .where("step > 1 OR NOT carries_on")
        .selectExpr(
            POSTING_ID,
            "int(version_shift + step) AS version_number",
            "exported_at AS valid_from",
            "coalesce(next_step_at, next_change_at) AS valid_to",
            "state.*",
        )
    )
