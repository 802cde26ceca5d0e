"""Tests for archiving expired postings and publishing a warehouse as a CSV export."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from jobgauge.cli import main
from jobgauge.loading.merge import merge_updates
from jobgauge.operators import joins
from jobgauge.plans.archive import archive_expired
from jobgauge.plans.publishing import publish_clean_export
from jobgauge.plans.warehouse import build_warehouse, open_warehouse
from jobgauge.sources import csv_export
from jobgauge.sources.csv_export import publish_csv, read_raw_csv
from jobgauge.sources.store import TableStore
from jobgauge.sources.tables import open_store, open_tables, read_table, write_tables
from tests.samples import table, tuples

MARCH, APRIL, MAY = (date(2024, month, 1) for month in (3, 4, 5))
EXPIRIES = [("old", MARCH)] * 2 + [
    ("Old", APRIL),
    ("open", MARCH),
    ("open", None),
    ("new", MAY),
]
CELLS = {"title": ' A "b",\n\\c ', "company": 7, "salary": 0.5}
STORED = {
    "job_posting": [
        {"id": name, "posted": day, "expires": day, **CELLS} for name, day in EXPIRIES
    ],
    "job_category": [
        ("old", 2, 1),
        ("old", 1, 2),
        ("Old", 1, 1),
        ("open", 1, 1),
        ("orphan", 2, 1),
    ],
    "category": [(1, "Café / Bar"), (2, 'Say "\\"')],
    "company": [(7, "Acme, Ltd")],
    "employment_type": [],
    "position_level": [],
}


@pytest.fixture
def live(spark, tmp_path) -> str:
    tables = {name: table(spark, name, rows) for name, rows in STORED.items()}
    return write_tables(spark, tables, str(tmp_path / "live")).folder


@pytest.fixture
def archive(tmp_path) -> str:
    return str(tmp_path / "archive")


def read_posting_ids(spark, folder: str) -> list[str]:
    tables = (
        read_table(spark, folder, name) for name in ("job_posting", "job_category")
    )
    return [
        " ".join(post_id for (post_id,) in tuples(df, "job_post_id")) for df in tables
    ]


def test_archive_is_incremental_and_idempotent(spark, live, archive, tmp_path):
    assert archive_expired(spark, live, archive, APRIL) == {
        "job_posting": 2,
        "job_category": 2,
    }
    assert read_posting_ids(spark, archive) == ["old old", "old old"]
    main(["archive", live, archive, "--before", "2024-05-01"])
    assert read_posting_ids(spark, archive) == ["Old old old", "Old old old"]
    assert read_posting_ids(spark, live) == ["new open open", "open orphan"]
    assert (
        set(open_tables(spark, live)) == set(open_tables(spark, archive)) == set(STORED)
    )
    assert any(
        "outgoing" in folder for folder in open_store(spark, live).superseded_folders()
    )

    paths_before = set(tmp_path.rglob("*"))
    assert archive_expired(spark, live, archive, APRIL) == {
        "job_posting": 0,
        "job_category": 0,
    }
    assert set(tmp_path.rglob("*")) == paths_before


@pytest.mark.parametrize("steps_done", [1, 2])
def test_retry_archives_rows_exactly_once(
    spark, live, archive, monkeypatch, steps_done
):
    original_publish = TableStore.publish
    allowed_calls = iter(range(steps_done))

    def publish_or_fail(store):
        if next(allowed_calls, None) is None:
            raise OSError("stopped")
        original_publish(store)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(TableStore, "publish", publish_or_fail)
        archive_expired(spark, live, archive, APRIL)
    # Before the retry, upsert a new row that reuses the archived posting ID.
    new_row = {"id": "old", "company": "Other", "expires": "2024-01-01"}
    merge_updates(table(spark, "job_updates", [new_row]), live, links=False)
    archive_expired(spark, live, archive, APRIL)
    assert read_posting_ids(spark, archive) == ["old old old", "old old"]
    assert read_posting_ids(spark, live) == ["Old new open open", "Old open orphan"]
    assert tuples(read_table(spark, archive, "company")) == [
        (7, "Acme, Ltd"),
        (8, "Other"),
    ]


def test_join_with_expired_ids_does_not_shuffle_postings(
    spark, live, archive, monkeypatch, shuffled_by
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "TINY_TABLE_BYTES", 5000)
    # Generate incompressible 1,024-character titles so that they dominate the data size.
    title = (
        "array_join(transform(sequence(1, 16), n -> sha2(concat(id, '-', n), 256)), '')"
    )
    columns = {"job_post_id": expr("string(id)"), "title": expr(title)}
    stored = read_table(spark, live, "job_posting")
    added = (
        spark.range(5000)
        .crossJoin(stored.where("job_post_id = 'Old'"))
        .withColumns(columns)
    )
    write_tables(spark, {"job_posting": stored.unionByName(added.drop("id"))}, live)

    archived, shuffle_bytes = shuffled_by(
        lambda: archive_expired(session, live, archive, MAY)
    )
    assert archived == {"job_posting": 5003, "job_category": 3}
    assert read_posting_ids(spark, live) == ["new open open", "open orphan"]
    assert 0 < shuffle_bytes < 5000 * 1024 / 4


def test_archived_rows_are_not_rescanned_for_counts_or_file_paths(
    spark, live, archive, monkeypatch, rows_read_by
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "TINY_TABLE_BYTES", 5000)
    ids = range(5000)
    tables = {
        "job_posting": [
            {"id": f"P{n}", "posted": MARCH, "expires": MARCH} for n in ids
        ],
        "job_category": [(f"P{n}", category, 1) for n in ids for category in (1, 2)],
    }
    write_tables(
        spark, {name: table(spark, name, rows) for name, rows in tables.items()}, live
    )

    archived, rows_read = rows_read_by(
        lambda: archive_expired(session, live, archive, MAY)
    )
    assert archived == {"job_posting": 5000, "job_category": 10000}
    assert 15000 < rows_read < 5 * 15000


def test_handles_null_ids_and_duplicate_links_and_skips_unaffected_files(
    spark, live, archive
):
    expiries = [
        (None, MARCH),
        (None, None),
        ("held", MARCH),
        ("held", MAY),
        ("gone", MARCH),
    ]
    tables = {
        "job_posting": [
            {"id": post_id, "posted": day, "expires": day} for post_id, day in expiries
        ],
        "job_category": [(None, 1, 1), ("held", 1, 1), ("gone", 1, 1), ("gone", 1, 1)],
    }
    write_tables(
        spark, {name: table(spark, name, rows) for name, rows in tables.items()}, live
    )
    files_before = read_table(spark, live, "job_posting").inputFiles()

    assert archive_expired(spark, live, archive, APRIL) == {
        "job_posting": 2,
        "job_category": 2,
    }
    postings, links = (
        [
            tuples(read_table(spark, folder, name), "job_post_id")
            for folder in (live, archive)
        ]
        for name in tables
    )
    assert postings == [[(None,), ("held",), ("held",)], [(None,), ("gone",)]]
    assert links == [[(None,), ("held",)], [("gone",), ("gone",)]]
    rewritten = set(files_before) - set(
        read_table(spark, live, "job_posting").inputFiles()
    )
    assert rewritten == {path for path in files_before if "stored_month=202403" in path}


def test_lookup_tables_are_recopied_only_when_changed(spark, live, archive):
    archive_expired(spark, live, archive, APRIL)
    paths_before = open_store(spark, archive).paths("company")
    archive_expired(spark, live, archive, MAY)
    assert open_store(spark, archive).paths("company") == paths_before

    companies = [(7, "Acme, Ltd"), (8, "Other")]
    write_tables(spark, {"company": table(spark, "company", companies)}, live)
    assert archive_expired(spark, live, archive, MAY) == {
        "job_posting": 0,
        "job_category": 0,
    }
    assert tuples(read_table(spark, archive, "company")) == companies


def test_rejects_archive_with_conflicting_lookup_ids_or_same_path(spark, live, archive):
    assert archive_expired(spark, live, archive, MARCH) == {
        "job_posting": 0,
        "job_category": 0,
    }
    write_tables(spark, {"company": table(spark, "company", [(7, "Renumbered")])}, live)
    with pytest.raises(ValueError, match="new archive"):
        archive_expired(spark, live, archive, MAY)
    with pytest.raises(ValueError, match="its own archive"):
        archive_expired(spark, live, f"file:{live}/", MAY)


def test_published_export_round_trips(spark, live, tmp_path, capsys):
    export_path = str(tmp_path / "export")
    main(["publish", live, export_path])
    files = list(Path(capsys.readouterr().out.strip()).glob("*.csv"))
    assert files and all(
        path.read_text().startswith('"metadata_jobpostid"') for path in files
    )
    rebuilt = build_warehouse(spark, export_path, str(tmp_path / "rebuilt")).relations
    original = open_warehouse(spark, live)
    assert tuples(rebuilt["posting_categories"]) == tuples(
        original["posting_categories"]
    )


def test_publish_replaces_previous_export_atomically(spark, tmp_path, monkeypatch):
    def publish(count: int) -> None:
        publish_csv(
            spark.range(count, numPartitions=2).selectExpr("string(id)"), str(tmp_path)
        )

    def fail(*_):
        raise OSError("stopped")

    publish(3)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(csv_export, "publish_version", fail)
        publish(5)
    assert read_raw_csv(spark, str(tmp_path)).count() == 3
    publish(2)
    assert tuples(read_raw_csv(spark, str(tmp_path)), "id") == [("0",), ("1",)]


def test_publish_fails_without_writing_when_warehouse_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No warehouse"):
        publish_clean_export(spark, str(tmp_path / "missing"), str(tmp_path / "export"))
    assert not any(tmp_path.iterdir())
