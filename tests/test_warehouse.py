"""End-to-end job and CLI tests on a six-row dirty export, with hand-computed expected results."""

import csv
import logging
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from jobgauge.analysis.selection import Selection, filter_postings
from jobgauge.cli import main
from jobgauge.loading.export_quality import (
    QUARANTINE_TABLE,
    quarantine_lossy_rows,
    raw_column_profile,
)
from jobgauge.named_queries import NAMED_QUERIES
from jobgauge.plans.dashboard import refresh_dashboard
from jobgauge.plans.lifecycle import build_and_merge_warehouse
from jobgauge.plans.market_report import build_market_report
from jobgauge.plans.warehouse import (
    build_warehouse,
    open_warehouse,
    rebuild_warehouse,
    build_warehouse_catalog,
)
from jobgauge.schema import EXPORT_COLUMNS, WAREHOUSE_TABLES
from jobgauge.sources.store import TableStore
from jobgauge.sources.tables import open_tables, read_table, create_working_copy
from tests.comparing import assert_same_rows
from tests.samples import DIRTY_EXPORT, cell, rows_of, table, tuples

ROW_COUNTS = {
    "jobs_raw": 6,
    "job_posting": 5,
    "job_category": 6,
    "category": 3,
    "company": 3,
    "employment_type": 0,
    "position_level": 0,
    "posting_categories": 10,
    "shortage_metrics": 3,
}
# Real exports have mixed-case headers and may include extra columns.
HEADER = ["metadata_jobPostId", *EXPORT_COLUMNS[1:], "status_id"]


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("export") / "jobs.csv"
    with path.open("w", newline="") as file:
        records = [(*row[1:], "0") for row in rows_of("jobs_raw", DIRTY_EXPORT)]
        csv.writer(file).writerows([HEADER, ["a made-up short record"], *records])
    return str(path)


@pytest.fixture(scope="module")
def built(spark, export, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warehouse"))
    return folder, build_warehouse(spark, export, folder)


@pytest.fixture
def folder(built):
    """Yield the shared warehouse path and verify on teardown that its files are unchanged."""
    mtimes = {path: path.stat().st_mtime_ns for path in Path(built[0]).rglob("*")}
    yield built[0]
    assert mtimes == {
        path: path.stat().st_mtime_ns for path in Path(built[0]).rglob("*")
    }


def read_table_rows(spark, folder: str) -> dict[str, list[tuple]]:
    return {name: tuples(read_table(spark, folder, name)) for name in WAREHOUSE_TABLES}


def test_build_reports_columns_and_row_counts(built):
    _, report = built
    assert report.raw_columns == HEADER
    assert report.row_counts == ROW_COUNTS
    assert {name: df.count() for name, df in report.relations.items()} == ROW_COUNTS


def test_tables_follow_the_cleaning_policy(spark, folder):
    tables = read_table_rows(spark, folder)
    assert tables["company"] == [(1, "Aardvark"), (2, "Acme"), (3, "Beta")]
    assert tables["category"] == [(3, "Finance"), (9, "Consulting"), (21, "IT")]
    assert tables["job_category"] == [
        ("J1", 3, 2),
        ("J1", 9, 1),
        ("J1", 21, 1),
        ("J2", 3, 1),
        ("J2", 9, 3),
        ("J4", 21, 1),
    ]
    assert [(row[0], row[2], row[5], row[12]) for row in tables["job_posting"]] == [
        ("J1", 3, 0, date(2024, 3, 5)),
        ("J1", 3, 1, date(2024, 3, 8)),
        ("J2", 2, 5, date(2024, 3, 6)),
        ("J3", None, None, date(2024, 3, 7)),
        ("J4", 2, 25, None),
    ]


def test_views_are_queryable_with_sql(spark, folder):
    open_warehouse(spark, folder)
    assert tuples(spark.sql("SELECT * FROM shortage_metrics")) == [
        ("Consulting", 2, 5, 12, 70, Decimal(4000), 2.4, 6.0, 35.0),
        ("Finance", 2, 5, 12, 70, Decimal(4000), 2.4, 6.0, 35.0),
        ("IT", 2, 6, 6, 65, Decimal(4000), 1.0, 3.0, 32.5),
    ]


def test_catalog_lists_every_column_with_row_count(spark, folder):
    catalog = tuples(build_warehouse_catalog(spark, folder))
    assert {row[0]: row[5] for row in catalog} == ROW_COUNTS
    views = {name for name, kind, *_ in catalog if kind == "view"}
    assert views == {"posting_categories", "shortage_metrics"}
    assert ("position_level", "table", 2, "position_level_name", "string", 0) in catalog
    assert (
        "shortage_metrics",
        "view",
        6,
        "median_average_salary",
        "decimal(12,2)",
        3,
    ) in catalog
    assert len(catalog) == 52 + 1 + len(HEADER)


def test_missing_export_fails_build_before_any_write(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        build_warehouse(
            spark, str(tmp_path / "missing.csv"), str(tmp_path / "warehouse")
        )
    assert not any(tmp_path.iterdir())


def test_wrong_delimiter_fails_build_before_any_write(spark, export, tmp_path):
    with pytest.raises(
        ValueError, match="lacks the columns: metadata_jobpostid, title"
    ):
        build_warehouse(spark, export, str(tmp_path), sep=";")
    assert not any(tmp_path.iterdir())


def test_profile_covers_actual_export_columns(spark, folder):
    raw_df = read_table(spark, folder, "jobs_raw")
    profile = {row[0]: row[1:] for row in raw_column_profile(raw_df).collect()}
    assert profile.keys() == set(HEADER)
    assert profile["postedcompany_name"] == (6, 0, 1, 5, 8, None)
    assert profile["minimumyearsexperience"] == (6, 0, 0, 5, 3, 1)
    assert profile["salary_minimum"] == (6, 6, 0, 0, None, 0)


def test_failed_rebuild_is_atomic_and_retry_replaces_all_tables(
    spark, folder, monkeypatch
):
    working_copy = create_working_copy(spark, folder, *WAREHOUSE_TABLES)
    raw_df = table(
        spark,
        "jobs_raw",
        [{"id": "N1", "company": "New", "categories": cell((3, "Law"))}],
    )
    original_replace = TableStore.replace

    def fail_on_job_category(store, name, df):
        if name == "job_category":
            raise OSError("stopped")
        original_replace(store, name, df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(TableStore, "replace", fail_on_job_category)
        rebuild_warehouse(raw_df, working_copy)
    assert read_table_rows(spark, working_copy) == read_table_rows(spark, folder)

    view_df = rebuild_warehouse(raw_df, working_copy)["posting_categories"]
    assert tuples(view_df, "job_post_id", "company_name", "category_name") == [
        ("N1", "New", "Law")
    ]
    assert tuples(spark.table("company")) == [(1, "New")]


def test_quarantine_stores_full_rows_with_reasons(spark, tmp_path):
    labels = {"employmenttypes": "Full", "level": "Staff"}
    raw_df = table(spark, "jobs_raw", [row | labels for row in DIRTY_EXPORT])
    assert tuples(quarantine_lossy_rows(raw_df, str(tmp_path))) == [
        (2, "J2", "repeated_link"),
        (3, "J3", "blank_company"),
        (3, "J3", "no_categories"),
        (4, None, "missing_id"),
    ]
    quarantine_df = read_table(spark, str(tmp_path), QUARANTINE_TABLE)
    assert tuples(quarantine_df, *raw_df.columns) == tuples(raw_df)[1:4]


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (Selection(), 9),
        (Selection(categories=["IT", "it"]), 3),
        (Selection(salary=(3000, 5000)), 6),
        (Selection(experience=(5, 25)), 3),
        (Selection(dates=(date(2024, 3, 6), None)), 9),
        (Selection(dates=(date(2024, 3, 6), date(2024, 3, 8))), 5),
    ],
)
def test_selections_filter_posting_categories_view(spark, folder, selection, expected):
    view_df = open_warehouse(spark, folder)["posting_categories"]
    assert filter_postings(view_df, selection).count() == expected


def test_market_report(spark, folder):
    report = build_market_report(spark, folder, min_postings=0)
    assert set(report.relations) == set(ROW_COUNTS)
    assert tuples(report.summary) == [(4, 3, 2, date(2024, 3, 5), date(2024, 3, 8))]
    assert_same_rows(
        report.chart_data().where("report LIKE '%scores'").collect(),
        [
            ("opportunity_scores", 1, "IT", 220 / 3),
            ("opportunity_scores", 2, "Consulting", 190 / 3),
            ("opportunity_scores", 3, "Finance", 190 / 3),
            ("shortage_scores", 1, "IT", 90.0),
            ("shortage_scores", 2, "Consulting", 55.0),
            ("shortage_scores", 3, "Finance", 55.0),
        ],
    )


def test_default_dashboard_drops_outliers_and_warns_about_empty_scores(
    spark, folder, caplog
):
    with caplog.at_level(logging.WARNING, "jobgauge"):
        dashboard = refresh_dashboard(spark, folder)
    dates = (date(2024, 3, 5), date(2024, 3, 8))
    assert dashboard.selection == Selection((), (3000, 30000), (0, 20), dates)
    assert tuples(dashboard.default_bounds) == [(3000, 30000, 0, 20, *dates)]
    assert tuples(dashboard.category_names) == [
        (1, "Consulting"),
        (2, "Finance"),
        (3, "IT"),
    ]
    assert tuples(dashboard.summary) == [(2, 3, 2, *dates)]
    assert dashboard.categories_included == {"opportunity": 0, "shortage": 0}
    assert dashboard.reports["shortage_ranking"].rows.isEmpty()
    assert "opportunity score" in caplog.text and "shortage score" in caplog.text


def test_ascending_sort_reorders_top_list_but_selects_bottom_n_of_ranking(
    spark, folder
):
    reports = ("top_categories_by_vacancies", "shortage_ranking")
    sort_orders = dict.fromkeys(reports, ("total_vacancies", True))
    dashboard = refresh_dashboard(spark, folder, Selection(), 2, 3, 0, sort_orders)
    assert [
        tuples(dashboard.tables()[name], "position", "category_name")
        for name in reports
    ] == [
        [(1, "Consulting"), (2, "IT")],
        [(1, "Consulting"), (2, "Finance")],
    ]
    assert dashboard.categories_included == {"opportunity": 0, "shortage": 3}
    with pytest.raises(ValueError, match="can't be sorted by"):
        refresh_dashboard(spark, folder, orders={"shortage_ranking": ("title", True)})


def test_cli_build_produces_identical_tables(spark, export, folder, tmp_path):
    main(["build", export, str(tmp_path)])
    assert read_table_rows(spark, str(tmp_path)) == read_table_rows(spark, folder)


def test_cli_prints_and_writes_results(spark, folder, tmp_path, capsys):
    main(["sql", folder, "SELECT max(company_name) FROM posting_categories"])
    assert "Beta" in capsys.readouterr().out

    options = "--category IT --salary 0 3500 --shortage-min-postings 1 --output"
    main(["dashboard", folder, *options.split(), str(tmp_path)])
    ranking_df = open_tables(spark, str(tmp_path))["shortage_ranking"]
    assert tuples(ranking_df, "category_name", "total_vacancies", "demand_score") == [
        ("IT", 2, 100)
    ]


def test_cli_reports_missing_warehouse(spark, tmp_path):
    with pytest.raises(SystemExit, match="No warehouse at"):
        main(["report", str(tmp_path)])


def test_cli_merges_updates_and_lists_superseded_folders(
    spark, folder, tmp_path, capsys
):
    working_copy = create_working_copy(spark, folder, *WAREHOUSE_TABLES)
    table(spark, "job_updates", [{"id": "J1", "views": "7"}]).write.parquet(
        str(tmp_path / "new")
    )
    main(["merge", str(tmp_path / "new"), working_copy])
    main(
        [
            "query",
            working_copy,
            "top_categories_by_postings",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    result_df = read_table(spark, str(tmp_path / "out"), "top_categories_by_postings")
    assert tuples(result_df) == [(1, "Consulting", 1), (2, "Finance", 1), (3, "IT", 1)]

    main(["superseded", working_copy])
    assert f"{working_copy}/job_posting/" in capsys.readouterr().out


def test_warehouse_built_from_csv_supports_selection_and_streaming_queries(
    spark, export, tmp_path
):
    folder, selections_path, output = (
        str(tmp_path / name) for name in ("built", "saved", "out")
    )
    selections_df = table(
        spark, "filter_selections", [(7, ["IT"], 0, 3500, 0, 9, None, None, 5, 9, 1)]
    )
    selections_df.write.parquet(selections_path)
    main(["build", export, folder])
    main(
        [
            "query",
            folder,
            "selection_rankings",
            "--selections",
            selections_path,
            "--output",
            output,
        ]
    )
    rankings_df = read_table(spark, output, "selection_rankings")
    assert tuples(rankings_df) == [(7, "shortage", 1, "IT", 1, 100)]
    assert NAMED_QUERIES["stream_load_postings"](spark, folder).count() == 5

    dashboards_query = NAMED_QUERIES["selection_dashboards"]
    query_options = {"report": "top_categories_by_vacancies", "direction": "asc"}
    vacancies_df = dashboards_query(spark, folder, selections_df, **query_options)
    assert [row[2:] for row in tuples(vacancies_df)] == [
        ("total_vacancies", "asc", 1, "IT", 2)
    ]
    options = "--report top_categories_by_vacancies --direction asc --output".split()
    main(["query", folder, "selection_dashboards", *options, output])
    assert tuples(read_table(spark, output, "selection_dashboards")) == tuples(
        vacancies_df
    )
    with pytest.raises(ValueError, match="doesn't offer"):
        dashboards_query(
            spark, folder, report="salary_by_category", sort_key="demand_score"
        )


def test_build_and_merge_reports_ranking_changes(spark, export, tmp_path):
    # Before the merge, Consulting and Finance tie on all metrics and outrank IT, which has only J1.
    selections_df = table(
        spark, "filter_selections", [(1, [], 0, 9000, 0, 9, None, None, 1, 9, 1)]
    )
    update = {
        "id": "J2",
        "vacancies": "99",
        "applications": "0",
        "views": "0",
        "salary": "100",
    }
    updates_df = table(
        spark, "job_updates", [{**update, "categories": '{"id":21,"category":"New"}'}]
    )
    changes_df = build_and_merge_warehouse(
        spark, export, updates_df, selections_df, str(tmp_path)
    )
    # IT had the fewest postings but as many vacancies as the others, giving a demand score of 50.
    # It had the fewest applications per vacancy and the most views per posting.
    score_before = 0.6 * 50 + 0.4 * (0.7 * 100 + 0.3 * 100 / 3)
    assert_same_rows(
        changes_df.collect(), [(1, "shortage", 1, "IT", 2, 100.0, 3, score_before)]
    )
    assert {"filter_selections", "job_updates"} <= set(
        open_tables(spark, str(tmp_path))
    )
