"""Test queries against hand-computed results for edge cases where a rule is easy to misread."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from jobgauge.named_queries import NAMED_QUERIES
from tests.awkward_tables import write_tables
from tests.comparing import assert_same_rows
from tests.samples import cell, rows_of

DAY = date(2024, 1, 1)
# Two ids share the name Law.
CATEGORIES = [(1, "Art"), (2, "Law"), (3, "Law"), (4, "Sea")]
ART, LAW, OTHER_LAW, SEA = 1, 2, 3, 4


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


@pytest.fixture
def expect(spark, tmp_path):
    """Return a query assertion helper. Postings link to Art unless overridden in ``links``."""

    def assert_query(
        name: str, postings: list[dict], expected: list[tuple], links=None, **tables
    ) -> None:
        links = {row["id"]: [ART] for row in postings} | (links or {})
        tables = {
            "job_posting": rows_of("job_posting", postings),
            "job_category": [
                (posting_id, category_id, 1)
                for posting_id, ids in links.items()
                for category_id in ids
            ],
            "category": CATEGORIES,
            **tables,
        }
        result_df = NAMED_QUERIES[name](spark, write_tables(tables, tmp_path))
        assert_same_rows(result_df.collect(), expected)

    return assert_query


class TestSavedSelections:
    """Posting a has two rows that differ in filter columns, b duplicate rows, c both Law ids."""

    POSTINGS = rows(
        "id company salary years posted vacancies applications views",
        ("a", 1, 1000, 0, DAY, 1, 1, 10),
        ("a", 1, 3000, 0, day(5), 2, 3, 10),
        ("b", 2, 2000, 2, day(9), 4, 0, 5),
        ("b", 2, 2000, 2, day(9), 4, 0, 5),
        ("c", 9, 2000.01, None, None, 1, 6, 30),
    )
    TABLES = {
        "links": {"a": [ART, LAW], "c": [LAW, OTHER_LAW]},
        "company": [(1, "Acme"), (2, "Beta")],
        "filter_selections": [
            (1, [], 0, 9000, 0, 9, None, None, 2, 1, 1),
            (2, [], 0, 9000, 0, 9, None, None, 1, 3, 2),
            (3, ["Law", "Art", "Law"], 1000, 2000, 0, 9, DAY, day(8), 1, 2, 1),
            (4, ["law"], 0, 9000, 0, 9, None, None, 5, 0, 0),
        ],
    }

    def test_summaries(self, expect):
        full_summary = 3, 2, 2, DAY, day(9)
        expected = [(1, *full_summary), (2, *full_summary), (3, 1, 2, 1, DAY, DAY)]
        expected.append((4, 0, 0, 0, None, None))
        expect("dataset_summary_filtered", self.POSTINGS, expected, **self.TABLES)

    def test_shortage_metrics(self, expect):
        art = "Art", 2, 11, 4, 30, Decimal(2000), 4 / 11, 2.0, 15.0
        law = "Law", 2, 5, 16, 80, Decimal("2000.01"), 3.2, 8.0, 40.0
        first_row_metrics = 1, 1, 1, 10, Decimal(1000), 1.0, 1.0, 10.0
        expected = [
            (selection_id, *metrics)
            for selection_id in (1, 2)
            for metrics in (art, law)
        ]
        expected += [(3, "Art", *first_row_metrics), (3, "Law", *first_row_metrics)]
        expect("shortage_metrics_filtered", self.POSTINGS, expected, **self.TABLES)

    def test_categories_included(self, expect):
        expected = [(1, 2, 2, 2, 2), (2, 0, 0, 2, 2), (3, 0, 0, 2, 2), (4, 0, 0, 0, 0)]
        expect("categories_included", self.POSTINGS, expected, **self.TABLES)

    def test_rankings(self, expect):
        # Demand scores are 87.5 for Art and 62.5 for Law. Art has lower applicant interest. Law has
        # higher pay and accessibility (87.5 vs. 62.5, from median experience of 0 vs. 1 years).
        expected = [
            (1, "opportunity", 1, "Law", 2, 0.4 * 62.5 + 0.3 * 100 + 0.3 * 87.5),
            (1, "opportunity", 2, "Art", 2, 0.4 * 87.5 + 0.3 * 50 + 0.3 * 62.5),
            (1, "shortage", 1, "Art", 2, 92.5),
            (1, "shortage", 2, "Law", 2, 57.5),
            (2, "shortage", 1, "Art", 2, 92.5),
            (3, "shortage", 1, "Art", 1, 75.0),
        ]
        expect("selection_rankings", self.POSTINGS, expected, **self.TABLES)

    def test_top_lists(self, expect):
        top_lists = {
            "top_categories_by_postings": [("Art", 2.0), ("Law", 2.0), ("Art", 1.0)],
            "top_categories_by_vacancies": [("Art", 11.0), ("Law", 5.0), ("Art", 1.0)],
            "salary_by_category": [("Law", 2000.01), ("Art", 2000.0), ("Art", 1000.0)],
            "experience_by_category": [("Law", 0.0), ("Art", 1.0), ("Art", 0.0)],
            "entry_level_categories": [("Art", 1.0), ("Law", 1.0), ("Art", 1.0)],
        }
        expected = [
            (selection_id, report, position, *entries[index])
            for report, entries in top_lists.items()
            for selection_id, position, index in [
                (1, 1, 0),
                (1, 2, 1),
                (2, 1, 0),
                (3, 1, 2),
            ]
        ]
        expect("selection_top_lists", self.POSTINGS, expected, **self.TABLES)


def test_posting_is_excluded_only_if_all_its_rows_fail_default_filters(expect):
    postings = rows(
        "id salary years posted",
        ("at the caps", 30000, 20, DAY),
        ("rich", 30000.01, 0, DAY),
        ("undated veteran", None, 21, None),
        ("fails in turns", 50000, 0, DAY),
        ("fails in turns", 1000, 0, None),
    )
    expect("default_filter_losses", postings, [("Art", 4, 3, 1, 1, 1, 0.75)])


def test_cube_counts_each_posting_once_per_cell(expect):
    postings = rows("id level vacancies", ("a", 1, 1), ("a", 1, 2), ("b", 7, 4))
    by_category = [("Art", 1, 3), ("Law", 1, 3), (None, 1, 4)]
    cells_by_grouping_id = {
        0: [(name, "Head" if name else None, *totals) for name, *totals in by_category],
        1: [(name, None, *totals) for name, *totals in by_category],
        4: [(None, "Head", 1, 3), (None, None, 1, 4)],
        5: [(None, None, 2, 7)],
    }
    expected = [
        (
            grouping_id + employment_type_bit,
            name,
            None,
            level,
            posting_count,
            vacancies,
            None,
        )
        for grouping_id, cells in cells_by_grouping_id.items()
        for name, level, posting_count, vacancies in cells
        for employment_type_bit in (0, 2)
    ]
    links = {"a": [ART, LAW, OTHER_LAW], "b": []}
    expect("market_cube", postings, expected, links, position_level=[(1, "Head")])


def test_overlapping_duplicates_count_as_one_open_posting(expect):
    postings = rows(
        "id posted expires vacancies",
        ("a", DAY, day(1), 1),
        ("a", day(1), day(2), 10),
        ("b", day(4), day(30), None),
        ("backwards", day(3), day(2), 100),
    )
    daily_totals = [(DAY, 1, 1), (day(1), 1, 11), (day(2), 1, 10), (day(4), 1, 0)]
    expect("open_vacancies_by_day", postings, [("Art", *row) for row in daily_totals])


def test_repost_chain_ends_only_when_gap_exceeds_45_days(expect):
    postings = rows(
        "id company title posted applications",
        ("a", 1, "Head Cook", DAY, 1),
        ("b", 1, " HEAD\tcook", day(45), 2),
        ("c", 1, "Head Cook", day(91), 4),
        ("c", 1, "Head Cook", day(92), 8),
        ("d", 2, "Head Cook", day(91), 16),
    )
    expect("repost_chains", postings, [(1, "head cook", DAY, day(45), 2, 3)])


def test_previous_score_is_null_after_missing_month(expect):
    months = [date(2024, month, 1) for month in (1, 2, 4)]
    measures = {"vacancies": 1, "applications": 1, "views": 1, "salary": 100}
    postings = [
        {"id": "a", "posted": month + timedelta(days=9), **measures} for month in months
    ]
    postings.append({"id": "b", "posted": months[0], **measures})
    expected = [
        (months[0], "Art", 1, 75.0, 1, None),
        (months[0], "Sea", 1, 75.0, 1, None),
        (months[1], "Art", 1, 100.0, 1, 75.0),
        (months[2], "Art", 1, 100.0, 1, None),
    ]
    expect("monthly_shortage_trend", postings, expected, {"b": [SEA]})


def test_hard_to_fill_title_requires_five_distinct_postings(expect):
    titles = [
        ("Cook", "abcde", 2, 1),
        ("Aide", "fghij", 4, 2),
        ("Clerk", "kklmn", 9, 0),
    ]
    postings = [
        {
            "id": posting_id,
            "title": title,
            "vacancies": vacancies,
            "applications": applications,
        }
        for title, ids, vacancies, applications in titles
        for posting_id in ids
    ]
    expected = [("Art", 1, "aide", 5, 20, 10, 0.5), ("Art", 2, "cook", 5, 10, 5, 0.5)]
    expect("hard_to_fill_titles", postings, expected)


def test_salary_at_threshold_is_not_an_outlier(expect):
    salaries = [1, 249.99, 250, 1000, 1000, 1000, 4000, 4000.01]
    outliers = [(1, "placeholder"), (249.99, "low"), (4000.01, "high")]
    expect(
        "salary_outliers",
        [{"id": str(salary), "salary": salary} for salary in salaries],
        [
            (str(pay), "Art", Decimal(str(pay)), Decimal(1000), reason)
            for pay, reason in outliers
        ],
    )


def test_equal_salaries_share_a_quartile(expect):
    # The ranks are 1, 2.5, 2.5 and 4, so the second quartile is empty.
    postings = rows(
        "id salary vacancies applications views",
        ("a", 100, 0, 5, None),
        ("b", 200, 1, 1, 3),
        ("b", 200, 3, 1, 4),
        ("c", 300, 2, 6, 8),
    )
    quartiles = [(1, 100, 1, None, None), (3, 200, 1, 0.5, 7.0), (4, 300, 1, 3.0, 8.0)]
    expected = [
        ("Art", n, Decimal(pay), Decimal(pay), *metrics)
        for n, pay, *metrics in quartiles
    ]
    expect("interest_by_salary_quartile", postings, expected)


def test_salary_experience_slope_excludes_out_of_range_rows(expect):
    points = [(0, 1000), (1, 3000), (2, 2000), (21, 9000), (3, 1)]
    postings = [{"id": "a", "years": years, "salary": pay} for years, pay in points]
    postings += [{"id": "flat", "years": years, "salary": 30000} for years in (0, 20)]
    expected = [("Art", 3, 1500.0, 500.0, 0.25), ("Sea", 2, 30000.0, 0.0, None)]
    expect("salary_experience_slopes", postings, expected, {"flat": [SEA]})


def test_vacancy_share_denominator_includes_unranked_employers(expect):
    postings = rows(
        "id company vacancies", ("a", 1, 2), ("b", 2, 2), ("c", 3, 0), ("d", 9, 4)
    )
    expected = [("Art", 1, "Zed", 1, 2, 0.25), ("Art", 2, "acme", 1, 2, 0.25)]
    companies = [(1, "acme"), (2, "Zed"), (3, "Idle")]
    expect("top_employers_by_category", postings, expected, company=companies)


def test_category_overlap_excludes_pairs_with_same_name(expect):
    links = {
        "a": [ART, LAW, OTHER_LAW],
        "b": [LAW],
        "c": [SEA],
        "d": [],
        "gone": [ART, SEA],
    }
    postings = [{"id": posting_id} for posting_id in "aabcd"]
    expect("category_overlap", postings, [("Art", "Law", 1, 2, 1, 0.5, 1.5)], links)


def test_counts_all_integrity_violations(expect):
    postings = rows(
        "id company level salary_minimum salary_maximum",
        ("a", 1, None, Decimal(2), Decimal(1)),
        ("b", 9, 9, Decimal(2), None),
        ("b", 9, None, Decimal(2), Decimal(2)),
    )
    expected = [
        ("repeated_id", 3, 1),
        ("unknown_company", 3, 2),
        ("unknown_employment_type", 3, 0),
        ("unknown_position_level", 3, 1),
        ("posting_without_link", 3, 2),
        ("salary_order", 3, 1),
        ("link_without_posting", 3, 1),
        ("link_without_category", 3, 1),
        ("unused_company", 2, 1),
        ("unused_category", 4, 2),
        ("shared_category_name", 4, 2),
    ]
    links = {"a": [ART, 99], "b": [], "gone": [LAW]}
    expect(
        "warehouse_integrity",
        postings,
        expected,
        links,
        company=[(1, "Acme"), (2, "Idle")],
    )


def test_deduplicates_posting_ids_using_max_values(expect):
    postings = rows(
        "id vacancies applications", ("a", 1, 7), ("a", 3, None), ("b", 10, None)
    )
    expected = [("Art", 1, 1, 4, 3, 7, 7), ("Law", 1, 0, 20, 10, None, None)]
    expect("repeated_posting_impact", postings, expected, {"b": [LAW, OTHER_LAW]})


def test_category_name_conflict_resolves_to_first_seen_name(expect):
    export = rows(
        "id categories",
        (None, cell((1, "Ghost"))),
        ("a", cell((2, "Law"), (1, "art"), (1, " Art "))),
        ("a", cell((1, "Art"), (2, "Law "))),
    )
    expected = [(1, "art", 1, 1, 2, 2, True), (1, "Art", 2, 1, 2, 3, False)]
    expect(
        "category_name_conflicts", [], expected, jobs_raw=rows_of("jobs_raw", export)
    )


def test_pay_index_controls_for_role_mix(expect):
    months = [date(2024, month, 1) for month in range(1, 7)]
    postings = rows(
        "id company title posted salary",
        ("a", 1, "Cook", months[0], 1000),
        ("b", 1, "cook ", months[2], 4000),
        ("c", 2, "Cook", months[0], 9000),
        ("d", 2, "Cook", months[2], 9000),
        # February is linked to the base month only through a later month, March.
        ("e", 1, "Aide", months[1], 500),
        ("f", 1, "Aide", months[2], 2000),
        ("once", 1, "Chief", months[3], 30000),
        ("g", 1, "Clerk", months[4], 1000),
        ("h", 1, "Clerk", months[5], 1100),
    )
    pay_index = [(0, 2, 100.0), (1, 1, 50.0), (2, 3, 200.0), (4, 1, None), (5, 1, None)]
    expected = [("Art", months[month], *metrics) for month, *metrics in pay_index]
    expect("like_for_like_pay_index", postings, expected)


def test_drift_compares_distributions_of_non_null_values(expect):
    postings = rows(
        "id company years", ("a", 1, 1), ("b", 1, 2), ("c", 9, 3), ("d", None, 4)
    )
    export = rows(
        "id company years categories",
        ("x", " Acme", "3", cell((1, "Art"), (2, "New"))),
        ("y", "Beta", "5", None),
        (None, "Ghost", "0", None),
    )
    drift_metrics = [
        ("minimum_years_experience", 4, 2, 0, 0, 1, 0.5),
        ("company_name", 2, 2, 2, 0, 1, 0.5),
        ("category_name", 4, 2, 0, 1, 1, 0.5),
    ]
    null_columns = (
        "number_of_vacancies salary_minimum salary_maximum average_salary total_applications "
        "total_views employment_type_name position_level_name"
    )
    expected = drift_metrics + [
        (name, 0, 0, 4, 2, 0, None) for name in null_columns.split()
    ]
    tables = {"company": [(1, "Acme")], "jobs_raw": rows_of("jobs_raw", export)}
    expect("export_drift", postings, expected, **tables)
