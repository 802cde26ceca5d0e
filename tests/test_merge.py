"""Tests for upserting updates into a warehouse and building posting history (SCD Type 2)."""

from datetime import datetime

import pytest

from jobgauge.loading.history import posting_history
from jobgauge.loading.merge import merge_updates
from jobgauge.sources.store import TableStore
from jobgauge.sources.tables import open_tables, write_tables
from tests.samples import cell, table, tuples


def at(hour: int, minute: int = 0) -> datetime:
    return datetime(2024, 7, 1, hour, minute)


def update(
    post_id: str | None, exported_at: datetime | None, company: str, **fields: str
) -> dict:
    return {"id": post_id, "exported_at": exported_at, "company": company, **fields}


STORED = {
    "job_posting": [
        {"id": name, "company": 7, "views": 1} for name in ("kept", "changed") * 2
    ],
    "job_category": [
        ("kept", 1, 1),
        ("changed", 1, 1),
        ("changed", 2, 2),
        ("emptied", 2, 1),
    ],
    "category": [(1, "Law"), (2, "Tax")],
    "company": [(7, "Old"), (40, "Unused")],
    "employment_type": [],
    "position_level": [],
}
UPDATES = [
    update("changed", at(9), "Zed", categories=cell((3, "Art"), (2, "Levy"))),
    update("changed", at(8), "Late", categories=cell((4, "Late"))),
    update("changed", None, "Undated"),
    update("emptied", at(9), "Superseded"),
    update("emptied", at(9), " Old ", level="Staff"),
    update("new", None, "Abe", categories=cell((3, "Arts"), (3, "Arts"))),
    update(None, at(9), "No id"),
]


@pytest.fixture
def warehouse(spark, tmp_path) -> str:
    tables = {name: table(spark, name, rows) for name, rows in STORED.items()}
    return write_tables(spark, tables, str(tmp_path)).folder


def read_table_rows(spark, folder: str) -> dict[str, list[tuple]]:
    return {name: tuples(df) for name, df in open_tables(spark, folder).items()}


def test_merge_upserts_latest_record_and_is_idempotent(spark, warehouse):
    updates = table(spark, "job_updates", UPDATES)
    merged = merge_updates(updates, warehouse)
    assert tuples(
        merged["job_posting"], "job_post_id", "company_id", "total_views"
    ) == [
        ("changed", 42, None),
        ("emptied", 7, None),
        ("kept", 7, 1),
        ("kept", 7, 1),
        ("new", 41, None),
    ]
    snapshot = read_table_rows(spark, warehouse)
    assert snapshot["company"] == [(7, "Old"), (40, "Unused"), (41, "Abe"), (42, "Zed")]
    assert snapshot["position_level"] == [(1, "Staff")]
    assert snapshot["category"] == [(1, "Law"), (2, "Tax"), (3, "Art")]
    assert snapshot["job_category"] == [
        ("changed", 2, 2),
        ("changed", 3, 1),
        ("kept", 1, 1),
        ("new", 3, 1),
    ]

    merge_updates(updates, warehouse)
    assert read_table_rows(spark, warehouse) == snapshot


def test_failed_merge_leaves_warehouse_unchanged(spark, warehouse, monkeypatch):
    def fail(*_):
        raise OSError("stopped")

    snapshot = read_table_rows(spark, warehouse)
    monkeypatch.setattr(TableStore, "replace_keys", fail)
    with pytest.raises(OSError, match="stopped"):
        merge_updates(table(spark, "job_updates", UPDATES), warehouse)
    assert read_table_rows(spark, warehouse) == snapshot


def test_history_tracks_changes_within_and_across_hours(spark):
    observations = [
        (at(8), "1"),
        (at(8, 30), "1.0"),
        (at(9), "1"),
        (at(11), "9"),
        (at(11), "1"),
        (at(11, 10), None),
        (at(12), "n/a"),
        (at(14), "1"),
        (None, "7"),
        (at(11, 5), "2"),
    ]
    rows = [
        {"id": "a", "exported_at": ts, "vacancies": value} for ts, value in observations
    ]
    history = posting_history(
        table(spark, "job_updates", rows), ["number_of_vacancies"]
    )
    assert tuples(history) == [
        ("a", 1, at(8), at(11, 5), 1),
        ("a", 2, at(11, 5), at(11, 10), 2),
        ("a", 3, at(11, 10), at(14), None),
        ("a", 4, at(14), None, 1),
    ]
