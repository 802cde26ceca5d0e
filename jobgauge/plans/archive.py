"""Moving expired postings from a live warehouse into an archive, which is also a warehouse.

Two folders can't be updated atomically, so this uses the transactional outbox pattern. First the
live warehouse moves the rows from its tables to an outbox. Then the archive appends them and
records the outbox path in the same commit. Finally the outbox is dropped. Every run starts by
flushing any outbox left by an interrupted run, unless the archive has already recorded it, so no
row is lost or duplicated even if updates were merged into the live warehouse in between.
"""

import logging
from collections import Counter
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, isnotnull, lit, signum, some

from jobgauge.operators.joins import lookup_join
from jobgauge.operators.unions import union_all
from jobgauge.schema import LOOKUPS, POSTING_ID, POSTING_JOIN_TABLES, WAREHOUSE_TABLES
from jobgauge.session import run_concurrently
from jobgauge.sources import files
from jobgauge.sources.scratch import (
    materialize,
    materialize_and_count,
    short_lived_scratch,
)
from jobgauge.sources.store import FILE_COLUMN, TableStore
from jobgauge.sources.tables import open_store

log = logging.getLogger(__name__)

# The archived tables with their outboxes, and the lookup tables that both warehouses hold in full.
_OUTBOXES = {
    "job_posting": "outgoing_job_posting",
    "job_category": "outgoing_job_category",
}
_SHARED_TABLES = ("category", *LOOKUPS)
# Archived rows are written twice and retained indefinitely, so stronger compression pays off.
_COMPRESSION = "zstd"


def _is_expired(cutoff: date) -> Column:
    return isnotnull("expiry_date") & (
        col("expiry_date") < lit(str(cutoff)).cast("date")
    )


def find_expired_ids(postings: DataFrame, cutoff: date) -> DataFrame:
    """Return the ids with a row that expired before ``cutoff``. A null expiry date never expires.

    An id is flagged ``held_back`` unless all of its rows have expired.
    """
    expired = some(_is_expired(cutoff)).alias("expired")
    held_back = some(~_is_expired(cutoff)).alias("held_back")
    return (
        postings.groupBy(POSTING_ID)
        .agg(expired, held_back)
        .where("expired")
        .drop("expired")
    )


def _lookups_changed(live: TableStore, archive: TableStore) -> bool:
    """Return whether the archive lacks a live label. Raise if it has a conflicting or extra one."""
    if not archive.version:
        return True
    labels = union_all(
        store[name]
        .toDF("id", "label")
        .selectExpr("*", f"'{name}' AS lookup", f"{side} AS side")
        for side, store in ((1, live), (-1, archive))
        for name in _SHARED_TABLES
    )
    diffs = labels.groupBy("lookup", "id", "label").agg(
        signum(F.sum("side")).alias("balance")
    )
    diff_signs = {row.balance for row in diffs.select("balance").distinct().collect()}
    if -1 in diff_signs:
        raise ValueError(
            f"The archive at {archive.folder} has labels that {live.folder} lacks or numbers "
            "differently, as after a rebuild. Start a new archive."
        )
    return 1 in diff_signs


def _split_postings(
    postings: DataFrame, ids: DataFrame, cutoff: date
) -> list[DataFrame]:
    """Split postings into rows to archive (expired ``ids`` not held back) and rows to retain.

    Rows are split by their own expiry date, unless their id also has an unexpired row. Only those
    held-back ids are joined, which avoids shuffling full posting rows to join all expired ids.
    """
    expired = postings.where(_is_expired(cutoff))
    active = postings.where(~_is_expired(cutoff))
    held_back_ids, held_back_count = materialize_and_count(
        ids.where("held_back").select(POSTING_ID)
    )
    if not held_back_count:
        return [expired, active]
    to_archive, held_back = (
        lookup_join(expired, held_back_ids, POSTING_ID, how) for how in ("anti", "semi")
    )
    return [to_archive, active.unionByName(held_back)]


def _split_links(links: DataFrame, ids: DataFrame) -> list[DataFrame]:
    """Split links into rows to archive (expired ``ids`` not held back) and to retain, in one join.

    An id has at most one link per category, so there is no need to sample for hot keys.
    """
    flags = ids.where("NOT held_back").select(POSTING_ID, lit(True).alias("goes"))
    flagged = materialize(lookup_join(links, flags, POSTING_ID, "left", hot={}))
    return [
        flagged.where(predicate).drop("goes") for predicate in ("goes", "goes IS NULL")
    ]


def _move_to_outbox(live: TableStore, ids: DataFrame, cutoff: date) -> dict[str, int]:
    """Move archivable rows to the outbox. The same write observes their count and source files."""
    splitters = {
        "job_posting": partial(_split_postings, cutoff=cutoff),
        "job_category": _split_links,
    }

    def move_rows(name: str) -> int:
        to_archive, to_retain = splitters[name](live.with_files(name), ids)
        observation = Observation()
        to_archive = to_archive.observe(
            observation,
            count("*").alias("rows"),
            collect_set(FILE_COLUMN).alias("files"),
        )
        live.replace(_OUTBOXES[name], to_archive.drop(FILE_COLUMN))
        live.remove_rows(name, observation.get["files"], to_retain)
        return observation.get["rows"]

    counts = run_concurrently(
        live.spark, *(partial(move_rows, name) for name in _OUTBOXES)
    )
    live.note_hot_keys("job_posting", POSTING_JOIN_TABLES)
    live.publish()
    return dict(zip(_OUTBOXES, counts))


def _flush_outbox(live: TableStore, archive: TableStore, lookups_stale: bool) -> None:
    """Flush any pending outbox to the archive, refreshing its lookups if ``lookups_stale``."""
    if _OUTBOXES["job_posting"] not in live:
        return
    (outbox_path,) = live.paths(_OUTBOXES["job_posting"])
    received_paths = archive.notes.get("received", [])
    if outbox_path not in received_paths:
        if lookups_stale:
            archive.replace_all({name: live[name] for name in _SHARED_TABLES})
        for name, outbox in _OUTBOXES.items():
            archive.append(name, live[outbox], clustered=live.is_by_month(name))
        archive.note_hot_keys("job_posting", POSTING_JOIN_TABLES)
        archive.notes["received"] = [*received_paths, outbox_path]
        archive.publish()
    live.drop(*_OUTBOXES.values())
    live.publish()


def archive_expired(
    spark: SparkSession, folder: str, archive_folder: str, cutoff: date
) -> dict[str, int]:
    """Archive all rows and links of fully expired ids unchanged, and return row counts by table.

    Rows are appended to the archive, which also gets the live lookups. Orphaned links stay live.
    Only live files with an expired id are rewritten, and a no-op run writes nothing.
    """
    if files.is_same_path(spark, folder, archive_folder):
        raise ValueError("A warehouse can't be its own archive")
    live = open_store(spark, folder, *WAREHOUSE_TABLES)
    archive = TableStore(spark, archive_folder)
    live.compression = archive.compression = _COMPRESSION
    lookups_stale = _lookups_changed(live, archive)
    # Only an outbox left by an interrupted run has to be read to count its rows.
    moved_counts = Counter(
        {
            name: live[outbox].count()
            for name, outbox in _OUTBOXES.items()
            if outbox in live
        }
    )
    _flush_outbox(live, archive, lookups_stale)
    with short_lived_scratch(spark):
        expired_ids = materialize(find_expired_ids(live["job_posting"], cutoff))
        if (lookups_stale and not moved_counts) or not expired_ids.where(
            "NOT held_back"
        ).isEmpty():
            moved_counts.update(_move_to_outbox(live, expired_ids, cutoff))
    _flush_outbox(live, archive, lookups_stale)
    log.info(
        "Archived %d postings and %d links", *(moved_counts[name] for name in _OUTBOXES)
    )
    return {name: moved_counts[name] for name in _OUTBOXES}
