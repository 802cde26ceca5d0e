"""End-to-end jobs that take a session and a table folder, and never modify the source tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobgauge.analysis.market import Market
from jobgauge.analysis.scores import shortage_ranking
from jobgauge.loading.normalize import (
    build_category_tables,
    clean_columns,
    filter_rows_with_id,
)
from jobgauge.plans import publishing, warehouse
from jobgauge.plans.archive import archive_expired
from jobgauge.plans.dashboard import refresh_dashboard
from jobgauge.plans.market_report import build_market_report
from jobgauge.schema import POSTING_ID, TYPED_COLUMNS, WAREHOUSE_TABLES
from jobgauge.sources.csv_export import read_raw_csv
from jobgauge.sources.scratch import create_scratch_folder
from jobgauge.sources.tables import read_table, create_working_copy

# Default cutoff dates for ``archive_expired_postings``, one per half-yearly run.
ARCHIVE_CUTOFFS = (date(2023, 7, 1), date(2024, 1, 1))


def rebuild_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild a copy of the warehouse from the raw table and return its posting-category view."""
    raw_df = read_table(spark, folder, warehouse.RAW_TABLE)
    working_folder = create_working_copy(spark, folder, *WAREHOUSE_TABLES)
    return warehouse.rebuild_warehouse(raw_df, working_folder)["posting_categories"]


def warehouse_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the six warehouse tables and return the copy's catalog of columns and row counts."""
    return warehouse.build_warehouse_catalog(
        spark, create_working_copy(spark, folder, *WAREHOUSE_TABLES)
    )


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tile and chart data for the dashboard with its default filters."""
    return refresh_dashboard(spark, folder).chart_data()


def market_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tile and chart data for the analyst report."""
    return build_market_report(spark, folder).chart_data()


def raw_to_shortage_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top ten shortage signals from the raw table without building a warehouse."""
    raw_df = read_table(spark, folder, warehouse.RAW_TABLE)
    postings = filter_rows_with_id(raw_df).select(
        POSTING_ID, *clean_columns(*TYPED_COLUMNS)
    )
    return shortage_ranking(
        Market.of({"job_posting": postings, **build_category_tables(raw_df)})
    )


def publish_clean_export(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the warehouse as a clean CSV export in a scratch folder and read it back."""
    export_folder = create_scratch_folder(spark)
    publishing.publish_clean_export(spark, folder, export_folder)
    return read_raw_csv(spark, export_folder).drop("source_order")


def archive_expired_postings(
    spark: SparkSession, folder: str, cutoffs: Sequence[date] = ARCHIVE_CUTOFFS
) -> DataFrame:
    """Archive a warehouse copy's expired postings and union both stores' posting-category views."""
    live_folder = create_working_copy(spark, folder, *WAREHOUSE_TABLES)
    archive_folder = create_scratch_folder(spark)
    for cutoff in cutoffs:
        archive_expired(spark, live_folder, archive_folder, cutoff)

    def read_labeled_view(store_name: str, store_folder: str) -> DataFrame:
        df = warehouse.open_warehouse(spark, store_folder)["posting_categories"]
        return df.selectExpr(f"'{store_name}' AS store", "*")

    return read_labeled_view("live", live_folder).union(
        read_labeled_view("archive", archive_folder)
    )
