"""Generate alerts for new postings that match the filters of saved selections.

The stream is stateless: each micro-batch is matched as a static DataFrame, and its matches are
deduplicated against the existing alerts.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from jobgauge.analysis.filters import SELECTION_ID, Filters
from jobgauge.loading.normalize import extract_categories, with_stored_names
from jobgauge.operators.joins import lookup_join
from jobgauge.schema import CATEGORY_NAME, POSTING_ID, Tables
from jobgauge.sources.scratch import materialize
from jobgauge.sources.store import TableStore
from jobgauge.streaming.keyed_table import KeyedTable
from jobgauge.streaming.runner import publish_changes

ALERTS = KeyedTable("alerts", [SELECTION_ID, POSTING_ID])

_FILTERED_COLUMNS = ("average_salary", "minimum_years_experience")


def _new_posting_variants(items: DataFrame, warehouse: Tables) -> DataFrame:
    """Return the distinct combinations of filter values for each posting not in the warehouse."""
    posting_ids = materialize(items.select(POSTING_ID).distinct())
    # An anti-join against all stored postings would shuffle them in every batch. A semi-join on
    # the batch's ids first only needs to scan them.
    existing_ids = lookup_join(
        warehouse["job_posting"].select(POSTING_ID),
        posting_ids,
        POSTING_ID,
        "left_semi",
    )
    new_items = lookup_join(
        items, materialize(existing_ids.distinct()), POSTING_ID, "left_anti"
    )
    return (
        with_stored_names(new_items, warehouse["category"])
        .groupBy(POSTING_ID, CATEGORY_NAME, *_FILTERED_COLUMNS)
        .agg(F.min("source_order").alias("source_order"))
    )


def _add_alerts(
    warehouse: Tables, filters: Filters, store: TableStore, items: DataFrame
) -> None:
    candidates = materialize(
        _new_posting_variants(materialize(items, store.spark), warehouse)
    )
    matches = filters.hand_out(
        filters.match(candidates)
        .groupBy("filter_id", POSTING_ID)
        .agg(F.min("source_order").alias("first_source_order"))
    )
    alerted_at = current_timestamp()
    if ALERTS.name in store:
        existing_alerts = ALERTS.current(
            store, among=candidates.select(POSTING_ID).distinct()
        )
        existing_alerts = existing_alerts.withColumnRenamed(
            "first_source_order", "known_order"
        )
        matches = matches.join(existing_alerts, list(ALERTS.keys), "left").where(
            "known_order IS NULL OR first_source_order < known_order"
        )
        alerted_at = coalesce("alerted_at", alerted_at)
    columns = *ALERTS.keys, "first_source_order", alerted_at.alias("alerted_at")
    ALERTS.upsert(store, matches.select(*columns))


def alert_selections(
    updates: DataFrame,
    warehouse: Tables,
    selections: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Add a row to ``ALERTS`` when a posting not in the warehouse first matches a selection.

    A selection's date filters are ignored because they refer to historical data. Later matching
    exports add no rows. An earlier export that arrives late updates ``first_source_order`` but
    preserves ``alerted_at``, so a consumer tracking that timestamp sees each alert once.
    """
    add_alerts = partial(_add_alerts, warehouse, Filters(selections, dated=False))
    items = extract_categories(updates, *_FILTERED_COLUMNS)
    return publish_changes(items, folder, add_alerts, interval)
