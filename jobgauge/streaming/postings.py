"""Posting-level streams: typed ingestion, current state and daily application gains."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, datediff, expr, lag, lit, max_by, size, struct
from pyspark.sql.streaming import StreamingQuery

from jobgauge.functions.category_cells import with_category_items
from jobgauge.loading.merge import get_latest_exports
from jobgauge.loading.normalize import (
    clean_columns,
    filter_rows_with_id,
    get_source_columns,
)
from jobgauge.schema import EXPORT_ID, LABEL_NAMES, POSTING_ID, TYPED_COLUMNS
from jobgauge.sources.scratch import materialize
from jobgauge.sources.store import TableStore
from jobgauge.streaming.keyed_table import KeyedTable
from jobgauge.streaming.runner import publish_changes, start

LATEST_POSTINGS = KeyedTable("latest_postings", [POSTING_ID])
APPLICATION_GAINS = KeyedTable("application_gains", [POSTING_ID, "export_day"])

_CURRENT_STATE_COLUMNS = (
    "company_name",
    "number_of_vacancies",
    "average_salary",
    "total_applications",
    "total_views",
    "expiry_date",
)


def load_postings(
    raw: DataFrame, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Append cleaned rows to ``<folder>/postings`` and rows without an id to ``quarantine``.

    Both are Spark file sinks, whose metadata logs guarantee exactly-once output.
    """
    outputs = {
        "postings": with_category_items(filter_rows_with_id(raw)).select(
            "source_order",
            POSTING_ID,
            "title",
            *clean_columns(*LABEL_NAMES, *TYPED_COLUMNS),
            size("items").alias("category_count"),
        ),
        "quarantine": raw.where(f"{EXPORT_ID} IS NULL"),
    }
    return [
        start(
            df.writeStream.format("parquet").option("path", f"{folder}/{name}"),
            f"{folder}/_checkpoint/{name}",
            interval,
        )
        for name, df in outputs.items()
    ]


def upsert_latest_postings(
    updates: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each posting's latest export into ``LATEST_POSTINGS``, regardless of arrival order."""
    latest = filter_rows_with_id(
        get_latest_exports(
            updates, ["title", *get_source_columns(*_CURRENT_STATE_COLUMNS)]
        )
    )
    state = latest.select(
        POSTING_ID,
        "source_order",
        "exported_at",
        "title",
        *clean_columns(*_CURRENT_STATE_COLUMNS),
    )
    return publish_changes(state, folder, LATEST_POSTINGS.upsert, interval)


def _update_gains(store: TableStore, closing_counts: DataFrame) -> None:
    """Upsert gains for each day with a new closing count and the posting's next observed day."""
    daily_counts = closing_counts.withColumn("is_new", lit(True))
    if APPLICATION_GAINS.name in store:
        daily_counts = materialize(daily_counts, store.spark)
        unchanged_counts = (
            APPLICATION_GAINS.current(store, among=daily_counts.select(POSTING_ID))
            .join(daily_counts, list(APPLICATION_GAINS.keys), "left_anti")
            .select(*closing_counts.columns, lit(False).alias("is_new"))
        )
        daily_counts = daily_counts.unionByName(unchanged_counts)

    window = Window.partitionBy(POSTING_ID).orderBy("export_day")
    count = col("closing_applications").cast("bigint")
    gains = daily_counts.select(
        *closing_counts.columns,
        (count - lag(count).over(window)).alias("applications_gained"),
        datediff("export_day", lag("export_day").over(window)).alias(
            "days_since_previous"
        ),
        (col("is_new") | lag("is_new").over(window)).alias("is_revised"),
    )
    APPLICATION_GAINS.upsert(store, gains.where("is_revised").drop("is_revised"))


def track_application_gains(
    updates: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``APPLICATION_GAINS``: each posting's daily closing count and its change.

    A late-arriving record updates both its own day and the posting's next observed day.
    """
    latest_count = max_by("total_applications", struct("exported_at", "source_order"))
    closing_counts = (
        filter_rows_with_id(updates)
        .select(
            POSTING_ID,
            "exported_at",
            "source_order",
            *clean_columns("total_applications"),
        )
        .dropna()
        .groupBy(POSTING_ID, expr("date(exported_at) AS export_day"))
        .agg(latest_count.alias("closing_applications"))
    )
    return publish_changes(closing_counts, folder, _update_gains, interval)
