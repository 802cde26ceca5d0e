"""Upsert re-exported postings into an existing warehouse.

Only files containing an updated id are rewritten, and all tables are committed atomically. The
merge is idempotent: replaying updates or retrying after an interruption gives the same tables.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from jobgauge.loading.normalize import (
    as_lookup,
    build_category_tables,
    distinct_labels,
    filter_rows_with_id,
    job_postings,
    assign_label_ids,
    get_source_columns,
)
from jobgauge.operators.unions import union_all
from jobgauge.schema import (
    EXPORT_ID,
    LABEL_NAMES,
    LOOKUPS,
    POSTING_ID,
    POSTING_JOIN_TABLES,
    TYPED_COLUMNS,
)
from jobgauge.session import run_concurrently
from jobgauge.sources.scratch import materialize, short_lived_scratch
from jobgauge.sources.store import TableStore
from jobgauge.sources.tables import open_store

POSTING_TABLES = ("job_posting", *LOOKUPS)
LINK_TABLES = ("job_category", "category")

_POSTING_SOURCES = ("title", *get_source_columns(*LABEL_NAMES, *TYPED_COLUMNS))


def get_latest_exports(updates: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest row per posting id by ``exported_at`` (null is oldest), ``source_order``.

    Only the given export columns are carried through. Also supports streaming DataFrames.
    """
    latest_row = F.max(struct("exported_at", "source_order", *columns))
    return (
        updates.where(f"{EXPORT_ID} IS NOT NULL")
        .groupBy(EXPORT_ID)
        .agg(latest_row.alias("newest"))
        .select(EXPORT_ID, "newest.*")
    )


def _assign_label_ids(store: TableStore, latest: DataFrame) -> DataFrame:
    """Map labels in ``latest`` to existing ids, assigning new ids above each lookup's maximum."""
    stored_labels = union_all(
        store[lookup].selectExpr(
            f"'{lookup}' AS lookup", f"{lookup}_name AS label", f"{lookup}_id AS id"
        )
        for lookup in LOOKUPS
    )
    labels = materialize(
        distinct_labels(latest)
        .join(stored_labels, ["lookup", "label"], "left")
        .groupBy("lookup", "label")
        .agg(F.min("id").alias("id"))
    )
    max_ids = stored_labels.groupBy("lookup").agg(F.max("id").alias("largest"))
    new_labels = (
        assign_label_ids(labels.where("id IS NULL").drop("id"))
        .join(max_ids, "lookup", "left")
        .selectExpr(
            "lookup", "label", "coalesce(largest, 0) + id AS id", "true AS is_new"
        )
    )
    matched_labels = labels.where("id IS NOT NULL").withColumn("is_new", lit(False))
    return materialize(matched_labels.unionByName(new_labels), partition_by="lookup")


def _merge_postings(store: TableStore, latest: DataFrame) -> None:
    label_ids = _assign_label_ids(store, latest)
    postings = job_postings(
        latest, {lookup: as_lookup(label_ids, lookup) for lookup in LOOKUPS}
    )
    run_concurrently(
        store.spark,
        partial(
            store.replace_keys,
            "job_posting",
            filter_rows_with_id(latest).select(POSTING_ID),
            postings,
        ),
        *(
            partial(store.append, name, as_lookup(label_ids.where("is_new"), name))
            for name in LOOKUPS
        ),
    )


def _merge_links(store: TableStore, latest: DataFrame) -> None:
    category_tables = build_category_tables(latest)
    new_categories = category_tables["category"].join(
        store["category"], "category_id", "left_anti"
    )
    updated_ids = filter_rows_with_id(latest).select(POSTING_ID)
    run_concurrently(
        store.spark,
        partial(
            store.replace_keys,
            "job_category",
            updated_ids,
            category_tables["job_category"],
        ),
        partial(store.append, "category", new_categories),
    )


def merge_updates(
    updates: DataFrame, warehouse_dir: str, postings: bool = True, links: bool = True
) -> TableStore:
    """Upsert each id's latest export, replacing all of its existing rows and links.

    Lookups are append-only: existing ids and category names never change. Set ``postings`` or
    ``links`` to False to merge only the other group of tables.
    """
    required_tables = (POSTING_TABLES if postings else ()) + (
        LINK_TABLES if links else ()
    )
    source_columns = (_POSTING_SOURCES if postings else ()) + (
        ("categories",) if links else ()
    )
    store = open_store(updates.sparkSession, warehouse_dir, *required_tables)
    with short_lived_scratch(store.spark):
        latest = materialize(get_latest_exports(updates, source_columns))
        if links:
            _merge_links(store, latest)
        if postings:
            _merge_postings(store, latest)
            store.note_hot_keys("job_posting", POSTING_JOIN_TABLES)
    store.publish()
    return store
