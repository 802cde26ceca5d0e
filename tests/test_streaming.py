"""Test streams against their SQL definitions with out-of-order batches, restarts and replays."""

import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from jobgauge.cli import main
from jobgauge.definitions import load_definition
from jobgauge.named_queries import NAMED_QUERIES
from jobgauge.schema import TABLE_SCHEMAS
from jobgauge.sources.store import TableStore
from jobgauge.sources.tables import open_tables, read_table
from jobgauge.streaming import alerts, live_ranking, postings, weekly_demand
from jobgauge.streaming.keyed_table import KeyedTable
from jobgauge.streaming.runner import read_parquet_stream
from tests.awkward_tables import generate_edge_case_tables, write_rows
from tests.comparing import assert_matches_sql
from tests.samples import cell, rows_of, tuples

# Job name -> (source table, function that starts the job, function that reads its result).
JOBS = {
    "stream_load_postings": (
        "jobs_raw",
        lambda df, tables, folder: postings.load_postings(df, folder),
        lambda spark, folder: spark.read.parquet(f"{folder}/postings"),
    ),
    "stream_latest_postings": (
        "job_updates",
        lambda df, tables, folder: [postings.upsert_latest_postings(df, folder)],
        postings.LATEST_POSTINGS.read,
    ),
    "stream_application_gains": (
        "job_updates",
        lambda df, tables, folder: [postings.track_application_gains(df, folder)],
        postings.APPLICATION_GAINS.read,
    ),
    "stream_weekly_demand": (
        "jobs_raw",
        lambda df, tables, folder: [weekly_demand.track_weekly_demand(df, folder)],
        lambda spark, folder: read_table(spark, folder, weekly_demand.WEEKLY_DEMAND),
    ),
    "stream_shortage_ranking": (
        "job_updates",
        lambda df, tables, folder: [
            live_ranking.track_shortage_ranking(df, tables["category"], folder)
        ],
        lambda spark, folder: read_table(spark, folder, live_ranking.LIVE_RANKING),
    ),
    "stream_selection_matches": (
        "job_updates",
        lambda df, tables, folder: [
            alerts.alert_selections(df, tables, tables["filter_selections"], folder)
        ],
        lambda spark, folder: alerts.ALERTS.read(spark, folder).drop("alerted_at"),
    ),
}


class StreamHarness:
    """Run one streaming job in isolated folders. Each ``deliver`` call restarts its queries."""

    def __init__(self, spark, name: str, warehouse: str, root: Path):
        self.spark = spark
        self.tables = open_tables(spark, warehouse)
        self.table, self.start, self.read = JOBS[name]
        self.inbox = root / "inbox"
        self.output = root / "output"
        self.files = 0

    def deliver(self, *batches: list[tuple]) -> None:
        for rows in batches:
            self.files += 1
            write_rows(self.table, rows, self.inbox / f"{self.files}.parquet")
        stream_df = read_parquet_stream(
            self.spark, str(self.inbox), self.table, max_files=1
        )
        for query in self.start(stream_df, self.tables, str(self.output)):
            query.awaitTermination()

    def forget_last_commit(self) -> None:
        """Simulate a crash after a batch's output is written but before its checkpoint commit."""
        for commit_log in self.output.glob("_checkpoint/**/commits"):
            last_commit = max(
                commit_log.glob("[0-9]*"), key=lambda path: int(path.name)
            )
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)

    def result(self):
        return self.read(self.spark, str(self.output))


@pytest.fixture
def feed(spark, awkward_folder, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return lambda name: StreamHarness(session, name, awkward_folder, tmp_path)


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_sql_despite_late_data_restarts_and_replays(
    feed, awkward_folder, name
):
    job = feed(name)
    rows = generate_edge_case_tables()[job.table]
    random.Random(0).shuffle(rows)
    job.deliver(rows[0::3], rows[1::3])
    job.forget_last_commit()
    job.deliver(rows[2::3], [])
    assert_matches_sql(job.result(), load_definition(name), awkward_folder)


def test_batch_retried_after_failed_publish_is_applied_exactly_once(feed, monkeypatch):
    def fail_publish(*_):
        raise OSError("stopped")

    job = feed("stream_weekly_demand")
    posting = {"categories": cell((1, "Law")), "posted": "2024-03-10", "vacancies": "2"}
    first, *others = rows_of(
        "jobs_raw", [{"id": posting_id, **posting} for posting_id in "aab"]
    )
    job.deliver([first])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "publish", fail_publish)
        job.deliver(others)
    assert tuples(job.result()) == [(date(2024, 3, 4), 1, 1, 2, None)]
    job.deliver()
    assert tuples(job.result()) == [(date(2024, 3, 4), 1, 2, 6, None)]


def test_late_snapshot_updates_gains_for_its_day_and_next_observed_day(feed):
    job = feed("stream_application_gains")
    *on_time_rows, late_row = rows_of(
        "job_updates",
        [
            {"id": "a", "exported_at": datetime(2024, 7, day), "applications": count}
            for day, count in [(1, "10"), (5, "20"), (6, "21"), (3, "25")]
        ],
    )
    job.deliver(on_time_rows)
    assert [row[2:] for row in tuples(job.result())] == [
        (10, None, None),
        (20, 10, 4),
        (21, 1, 1),
    ]
    job.deliver([late_row])
    assert [row[3:] for row in tuples(job.result())] == [
        (None, None),
        (15, 2),
        (-5, 2),
        (1, 1),
    ]


def test_alerts_are_deduplicated_across_batches(feed):
    job = feed("stream_selection_matches")
    updates = [{"id": "fresh", "categories": cell((9, "Any")), "salary": "20000"}] * 3
    for row in rows_of("job_updates", updates):
        job.deliver([row])
    alerts_df = TableStore(job.spark, str(job.output))[alerts.ALERTS.name]
    assert tuples(alerts_df, "selection_id", "job_post_id", "first_source_order") == [
        (1, "fresh", 1)
    ]
    assert not (job.output / "_checkpoint" / "state").exists()


@pytest.mark.parametrize("name", JOBS)
def test_empty_source_returns_empty_result_with_schema(
    spark, empty_folder, tmp_path, name
):
    for table in TABLE_SCHEMAS:
        (tmp_path / f"{table}.parquet").mkdir()
    assert_matches_sql(
        NAMED_QUERIES[name](spark, str(tmp_path)), load_definition(name), empty_folder
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    (tmp_path / "category.parquet").mkdir()
    with pytest.raises(FileNotFoundError, match="lack: job_updates"):
        NAMED_QUERIES["stream_latest_postings"](spark, str(tmp_path))


def test_rows_with_null_id_are_quarantined(spark, tmp_path):
    rows = rows_of("jobs_raw", [{"id": "a"}, {"id": None, "title": "Nameless"}])
    write_rows("jobs_raw", rows, tmp_path / "inbox" / "1.parquet")
    main(["stream", "load", str(tmp_path / "inbox"), str(tmp_path / "output")])
    assert (
        tuples(spark.read.parquet(str(tmp_path / "output" / "quarantine"))) == rows[1:]
    )


def test_keyed_table_compacts_parts_on_upsert(spark, tmp_path):
    keyed_table = KeyedTable("t", ["id"], max_parts=3)
    store = TableStore(spark, str(tmp_path))
    for batch in range(4):
        keyed_table.upsert(
            store, spark.range(batch, batch + 2).selectExpr("id", f"{batch} AS batch")
        )
        store.publish(batch)
        assert len(store.paths("t")) < 3
    assert tuples(keyed_table.read(spark, str(tmp_path))) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
    ]
