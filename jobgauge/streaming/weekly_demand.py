"""Aggregate postings, vacancies and applications by week and category, including late data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, explode, lit, max_by, trunc
from pyspark.sql.streaming import StreamingQuery

from jobgauge.functions.category_cells import with_category_items
from jobgauge.loading.normalize import clean_columns, filter_rows_with_id
from jobgauge.schema import POSTING_ID
from jobgauge.sources.store import TableStore
from jobgauge.streaming.runner import publish_changes

WEEKLY_DEMAND = "weekly_demand"

_GROUP_KEYS = ("week_start", "category_id")
_SUM_COLUMNS = ("total_vacancies", "total_applications")


def _update_weekly_demand(store: TableStore, changes: DataFrame) -> None:
    """Add newly seen posting ids to each group's count and overwrite its running sums."""
    group_rows = changes.selectExpr(
        *_GROUP_KEYS,
        f"bigint({POSTING_ID} IS NOT NULL AND first_batch = last_batch) AS total_job_postings",
        *_SUM_COLUMNS,
        f"IF({POSTING_ID} IS NULL, 2, 0) AS precedence",
    )
    if WEEKLY_DEMAND in store:
        group_rows = group_rows.unionByName(
            store[WEEKLY_DEMAND].withColumn("precedence", lit(1))
        )
    updated_totals = group_rows.groupBy(*_GROUP_KEYS).agg(
        F.sum("total_job_postings").alias("total_job_postings"),
        *(max_by(name, "precedence").alias(name) for name in _SUM_COLUMNS),
    )
    store.replace(WEEKLY_DEMAND, updated_totals)


def track_weekly_demand(
    raw: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``weekly_demand`` table in ``folder``. Weeks start on Monday.

    Streaming doesn't support distinct counts, so each group's state has one row per posting id
    and one with a null id for its sums. An id is new if it has appeared only in the current
    batch. Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle.
    """
    typed_columns = clean_columns(
        "new_posting_date", "number_of_vacancies", "total_applications"
    )
    stack_expr = (
        f"stack(2, {POSTING_ID}, NULL, NULL, NULL, number_of_vacancies, total_applications)"
        f" AS ({POSTING_ID}, {', '.join(_SUM_COLUMNS)})"
    )
    state = (
        with_category_items(filter_rows_with_id(raw))
        .select(POSTING_ID, "items", *typed_columns)
        .where("new_posting_date IS NOT NULL")
        .withColumn("week_start", trunc("new_posting_date", "week"))
        .withColumn(
            "category_id", explode(array_distinct("items.id").cast("array<bigint>"))
        )
        .selectExpr(*_GROUP_KEYS, stack_expr, "current_timestamp() AS batch_time")
        .groupBy(*_GROUP_KEYS, POSTING_ID)
        .agg(
            F.min("batch_time").alias("first_batch"),
            F.max("batch_time").alias("last_batch"),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        )
    )
    return publish_changes(state, folder, _update_weekly_demand, interval)
