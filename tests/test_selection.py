"""Test the default selection on edge-case values and all-null columns."""

from datetime import date

from jobgauge.analysis.selection import (
    Selection,
    default_filter_bounds,
    default_selection,
)
from tests.samples import table, tuples

DAY = date(2024, 3, 5)


def default_selection_ids(postings) -> list[tuple]:
    return tuples(
        postings.where(default_selection(postings).posting_filter()), "job_post_id"
    )


def test_bounds_truncate_toward_zero_and_exclude_fractional_extremes(spark):
    salaries = {
        "lowest": "-1.50",
        "middle": "5000",
        "highest": "9000.50",
        "unknown": None,
    }
    rows = [
        {"id": job_id, "salary": salary, "posted": DAY}
        for job_id, salary in salaries.items()
    ]
    postings = table(spark, "job_posting", rows)
    assert default_selection(postings) == Selection(salary=(-1, 9000), dates=(DAY, DAY))
    assert default_selection_ids(postings) == [("middle",), ("unknown",)]


def test_all_null_columns_have_no_bounds_and_null_dates_are_excluded(spark):
    postings = table(spark, "job_posting", [{"id": "a", "years": 25}])
    assert tuples(default_filter_bounds(postings)) == [(None, None, 25, 20, None, None)]
    assert (
        default_selection_ids(table(spark, "job_posting", [{"id": "a", "years": 2}]))
        == []
    )
