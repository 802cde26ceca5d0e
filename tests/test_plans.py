"""Test the physical plan properties that jobs need in order to scale to large tables."""

import json
import re
from datetime import date
from itertools import count

import pytest
from pyspark.sql import DataFrameWriter

from jobgauge.analysis.market import Market
from jobgauge.analysis.reports import top_categories_by_postings
from jobgauge.analysis.selection import Selection
from jobgauge.definitions import load_definition
from jobgauge.loading.merge import merge_updates
from jobgauge.named_queries import NAMED_QUERIES
from jobgauge.operators import joins
from jobgauge.plans.dashboard import refresh_dashboard
from jobgauge.plans.warehouse import open_warehouse, rebuild_warehouse
from jobgauge.schema import WAREHOUSE_TABLES
from jobgauge.sources.months import PARTITION_DATE_COLUMNS
from jobgauge.sources.tables import open_tables, read_table, write_tables
from tests.comparing import assert_matches_sql
from tests.samples import table, tuples


def executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffle_keys(plan: str) -> list[list[str]]:
    """Return the keys of each executed shuffle. An empty key list means a single partition."""
    shuffles = re.findall(r"- Exchange (.*)", plan)
    return [re.findall(r"(\w+)#\d+", shuffle) for shuffle in shuffles]


@pytest.fixture(scope="module")
def session(spark):
    """Yield a session that broadcasts only small lookup tables, as at production scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "TINY_TABLE_BYTES", 5000)
        yield session


@pytest.fixture(scope="module")
def plan_of(session, sample_folder):
    return lambda name: executed_plan(NAMED_QUERIES[name](session, sample_folder))


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written to Parquet during a test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    return plans


def test_selection_uses_predicate_pushdown_and_column_pruning(session, sample_folder):
    selection = Selection(
        ["Law Practice"], (1, 2000), dates=(date(2024, 1, 1), date(2024, 2, 1))
    )
    selected = Market.open(session, sample_folder).select(selection)
    plan = executed_plan(top_categories_by_postings(selected))
    assert "GreaterThanOrEqual(new_posting_date,2024-01-01)" in plan
    assert "LessThanOrEqual(average_salary,2000.00)" in plan
    assert "EqualTo(category_name,Law Practice)" in plan
    assert "title" not in plan and "company" not in plan


def test_shortage_ranking_shuffles_links_once_and_never_shuffles_pairs(plan_of):
    plan = plan_of("shortage_ranking")
    id_shuffles = [keys for keys in shuffle_keys(plan) if "job_post_id" in keys]
    assert id_shuffles == [["job_post_id"]] * 3
    assert plan.count("job_category.parquet") == 1
    assert ["category_id"] not in shuffle_keys(plan)
    assert shuffle_keys(plan).count([]) == 1
    assert not re.search("ObjectHashAggregate|Python|Expand", plan)


@pytest.mark.parametrize(
    "name", ["market_cube", "open_vacancies_by_day", "category_names"]
)
def test_postings_are_aggregated_before_shuffle(plan_of, name):
    stages = re.split(r"- Exchange ", plan_of(name))
    scans = [stage for stage in stages if "job_posting.parquet" in stage]
    assert scans and all(
        "Aggregate" in stage.split("job_posting.parquet")[0] for stage in scans
    )


def test_employer_ranking_avoids_single_partition_shuffle(plan_of):
    assert [] not in shuffle_keys(plan_of("company_shortage_scores"))


def test_top_k_per_category_is_limited_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of("hard_to_fill_titles"))


@pytest.mark.parametrize(
    "name", ["shortage_metrics_filtered", "dataset_summary_filtered"]
)
def test_saved_selections_avoid_cross_and_range_joins(plan_of, written_plans, name):
    plans = "\n".join([plan_of(name), *written_plans])
    assert not re.search("NestedLoop|Cartesian", plans)
    assert not re.search(r"Join .*(_start|_stop|_from|_to)#", plans)


def test_category_parsing_avoids_shuffle_and_skips_udf_for_valid_json(
    session, sample_folder
):
    def is_json(text: str | None) -> bool:
        try:
            json.loads("[]" if text is None else text.strip())
        except ValueError:
            return False
        return True

    categories = NAMED_QUERIES["extract_categories"](session, sample_folder)
    plan = executed_plan(categories)
    assert plan.count("ArrowEvalPython") == 1 and not shuffle_keys(plan)
    nodes = (
        categories._jdf.queryExecution().executedPlan().p(index) for index in count()
    )
    udf_node = next(node for node in nodes if node.nodeName() == "ArrowEvalPython")
    raw = read_table(session, sample_folder, "jobs_raw").where(
        "metadata_jobpostid IS NOT NULL"
    )
    invalid_json = [
        text for (text,) in raw.select("categories").collect() if not is_json(text)
    ]
    assert udf_node.longMetric("pythonNumRowsReceived").value() == len(invalid_json) > 0


def test_date_filter_prunes_partitions_before_and_after_merge(
    session, sample_folder, tmp_path
):
    tables = open_tables(session, sample_folder)
    folder = write_tables(
        session, {n: tables[n] for n in WAREHOUSE_TABLES}, str(tmp_path)
    ).folder
    date_range = date(2024, 1, 20), date(2024, 2, 10)
    pattern = r"PartitionFilters: \[[^\]]*month#\d+ >= 202401\), \(stored_month#\d+ <= 202402\)"
    for run_merge in (False, True):
        if run_merge:
            merge_updates(tables["job_updates"], folder, links=False)
        selected = Market.open(session, folder).select(Selection(dates=date_range))
        assert re.search(pattern, executed_plan(top_categories_by_postings(selected)))
        open_warehouse(session, folder, date_range)
        assert re.search(
            pattern, executed_plan(session.sql("SELECT * FROM posting_categories"))
        )
        unpruned = read_table(session, folder, "job_posting")
        assert (
            selected.postings.columns
            == unpruned.columns
            == tables["job_posting"].columns
        )
        in_range = unpruned.where(unpruned.new_posting_date.between(*date_range))
        assert tuples(selected.postings) == tuples(in_range) != []


def test_saved_selections_prune_unselected_month_partitions(
    session, tmp_path, written_plans
):
    days = [date(2024, month, 5) for month in range(1, 7)]
    tables = {
        "job_posting": [{"id": str(day), "posted": day} for day in days],
        "job_category": [(str(day), 1, 1) for day in days],
        "category": [(1, "Law")],
        "filter_selections": [
            (n, [], 0, 9, 0, 9, days[n], days[3], 5, 0, 0) for n in (1, 2)
        ],
    }
    write_tables(
        session,
        {n: table(session, n, rows) for n, rows in tables.items()},
        str(tmp_path),
    )
    metrics = NAMED_QUERIES["shortage_metrics_filtered"](session, str(tmp_path))
    assert tuples(metrics, "selection_id", "total_job_postings") == [(1, 3), (2, 2)]
    (scan,) = [plan for plan in written_plans if "/job_posting/" in plan]
    assert re.search(r"PartitionFilters: [^\]]* >= 202402[^\]]* <= 202404", scan)


def test_merge_does_not_add_month_partitioning(session, tmp_path, monkeypatch):
    postings = table(
        session, "job_posting", [{"id": n, "posted": date(2024, 3, 5)} for n in "ab"]
    )
    with monkeypatch.context() as patch:
        patch.delitem(PARTITION_DATE_COLUMNS, "job_posting")
        store = write_tables(session, {"job_posting": postings}, str(tmp_path))
    updates = postings.where("job_post_id = 'a'")
    store.replace_keys("job_posting", updates.select("job_post_id"), updates)
    assert not store.is_by_month("job_posting") and tuples(
        store["job_posting"]
    ) == tuples(postings)


def test_postings_with_null_or_outlier_dates_round_trip(session, tmp_path):
    days = [
        None,
        date(223, 1, 1),
        date(1023, 5, 1),
        date(2024, 3, 5),
        date(2203, 1, 1),
        date.max,
    ]
    postings = table(
        session, "job_posting", [{"id": "a", "posted": day} for day in days]
    )
    empty = {name: table(session, name, []) for name in ("job_category", "category")}
    market = Market.of(
        write_tables(session, {"job_posting": postings, **empty}, str(tmp_path))
    )
    assert len(list(tmp_path.glob("job_posting/*/stored_month=*"))) == 4
    assert tuples(market.postings) == tuples(postings)
    for day in days[1:]:
        assert market.select(Selection(dates=(day, day))).postings.count() == 1


def test_type_casting_codegen_stays_below_jit_method_size_limit(spark, sample_folder):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    execution = NAMED_QUERIES["job_postings"](
        session, sample_folder
    )._jdf.queryExecution()
    code = session._jvm.PythonSQLUtils.explainString(execution, "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


class TestWithoutBroadcasts:
    def test_view_uses_salted_joins_and_predicate_pushdown(
        self, spark_at_scale, awkward_folder, tmp_path
    ):
        spark = spark_at_scale
        sc = spark_at_scale.sparkContext
        spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
        rebuild_warehouse(read_table(spark, awkward_folder, "jobs_raw"), str(tmp_path))
        sc.setJobGroup("opening", "Opening the warehouse")
        open_warehouse(spark, str(tmp_path))
        assert not sc.statusTracker().getJobIdsForGroup("opening")
        sc.setLocalProperty("spark.jobGroup.id", None)

        query = "SELECT * FROM posting_categories WHERE new_posting_date = '2024-03-04'"
        plan = executed_plan(spark.sql(query))
        assert "EqualTo(new_posting_date,2024-03-04)" in plan
        assert ["company_id", "_salt"] in shuffle_keys(plan)
        assert ["job_post_id", "_salt"] in shuffle_keys(plan)

    def test_view_over_plain_folder_uses_salted_joins(
        self, spark_at_scale, awkward_folder
    ):
        spark_at_scale.conf.set("spark.sql.maxMetadataStringLength", "5000")
        view = open_warehouse(spark_at_scale, awkward_folder)["posting_categories"]
        assert_matches_sql(view, load_definition("posting_categories"), awkward_folder)
        query = "SELECT * FROM posting_categories WHERE new_posting_date = '2024-03-04'"
        plan = executed_plan(spark_at_scale.sql(query))
        assert "EqualTo(new_posting_date,2024-03-04)" in plan
        assert ["company_id", "_salt"] in shuffle_keys(plan)
        assert ["job_post_id", "_salt"] in shuffle_keys(plan)

    def test_cleaning_losses_does_not_shuffle_wide_rows(
        self, spark_at_scale, awkward_folder, written_plans, monkeypatch
    ):
        monkeypatch.setattr(joins, "ROWS_PER_BROADCAST", 500)
        losses = NAMED_QUERIES["cleaning_losses"](spark_at_scale, awkward_folder)
        assert_matches_sql(losses, load_definition("cleaning_losses"), awkward_folder)
        wide_row_plans = [plan for plan in written_plans if "remarks" in plan]
        assert len(wide_row_plans) > 3 and not any(map(shuffle_keys, wide_row_plans))

    def test_alerts_salt_the_all_categories_topic(
        self, spark_at_scale, awkward_folder, written_plans
    ):
        NAMED_QUERIES["stream_selection_matches"](spark_at_scale, awkward_folder)
        assert ["topic", "_salt"] in shuffle_keys("\n".join(written_plans))

    def test_dashboard_computes_bounds_and_hot_ids_once(
        self, spark_at_scale, awkward_folder, monkeypatch
    ):
        df_class = type(spark_at_scale.range(0))
        calls = []
        sample = df_class.sample
        monkeypatch.setattr(
            df_class, "sample", lambda *a, **k: calls.append(a) or sample(*a, **k)
        )
        dashboard = refresh_dashboard(spark_at_scale, awkward_folder)
        assert [df.columns for df, _ in calls].count(["job_post_id"]) == 1
        assert not dashboard.default_bounds.inputFiles()
