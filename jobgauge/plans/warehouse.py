"""Build, rebuild, open and describe a warehouse."""

import logging
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from jobgauge.analysis.market import Market, posting_categories
from jobgauge.analysis.scores import shortage_metrics
from jobgauge.analysis.selection import Selection
from jobgauge.loading.normalize import (
    build_lookups,
    build_category_tables,
    validate_export_columns,
    job_postings,
)
from jobgauge.loading.warehouse_quality import table_row_counts
from jobgauge.schema import POSTING_ID, POSTING_JOIN_TABLES, WAREHOUSE_TABLES, Tables
from jobgauge.session import run_concurrently
from jobgauge.sources.csv_export import read_raw_csv
from jobgauge.sources.store import TableStore
from jobgauge.sources.tables import (
    open_store,
    open_tables,
    posting_hot_keys,
    write_tables,
)

log = logging.getLogger(__name__)

RAW_TABLE = "jobs_raw"
VIEWS = ("posting_categories", "shortage_metrics")


@dataclass(frozen=True)
class BuildReport:
    """A built warehouse's tables and views, with raw columns and row counts for load checks."""

    relations: Tables
    raw_columns: list[str]
    row_counts: dict[str, int]


def open_warehouse(
    spark: SparkSession, folder: str, date_range: tuple[date, date] | None = None
) -> dict[str, DataFrame]:
    """Return a warehouse's tables and two views, registering each as a temp view.

    ``date_range`` filters the postings by date and prunes the partitions of other months.
    The views salt the hot keys recorded by the last build or merge, so opening scans no table.
    The two join keys are sampled only if no hot keys were recorded, as in a plain Parquet folder.
    """
    stored_tables = open_tables(spark, folder, *WAREHOUSE_TABLES)
    hot_keys = posting_hot_keys(stored_tables)
    market = (
        Market.of(stored_tables)
        .select(Selection(dates=date_range))
        .with_hot_ids(hot_keys[POSTING_ID])
    )
    tables = dict(stored_tables) | {"job_posting": market.postings}
    views = posting_categories(tables, hot=hot_keys), shortage_metrics(market)
    relations = tables | dict(zip(VIEWS, views))
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
    return relations


def load_raw_table(
    spark: SparkSession, csv_path: str, folder: str, **csv_options
) -> DataFrame:
    """Load a CSV export into the raw table only, so it can be inspected before a build."""
    raw_df = read_raw_csv(spark, csv_path, **csv_options)
    return write_tables(spark, {RAW_TABLE: raw_df}, folder)[RAW_TABLE]


def rebuild_warehouse(raw_df: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Replace the raw table and the six tables derived from it, then open the warehouse.

    The commit is atomic: readers see the old tables until all the new ones are written, even if
    the job fails midway.
    """
    validate_export_columns(raw_df)
    store = TableStore(raw_df.sparkSession, folder)
    store.replace(RAW_TABLE, raw_df)
    stored_raw_df = store[RAW_TABLE]

    def write_postings() -> None:
        lookups = build_lookups(stored_raw_df)
        store.replace_all(
            {"job_posting": job_postings(stored_raw_df, lookups), **lookups}
        )

    def write_categories() -> None:
        store.replace_all(build_category_tables(stored_raw_df))

    run_concurrently(store.spark, write_postings, write_categories)
    store.note_hot_keys("job_posting", POSTING_JOIN_TABLES)
    store.publish()
    return open_warehouse(store.spark, folder)


def build_warehouse(
    spark: SparkSession, csv_path: str, folder: str, **csv_options
) -> BuildReport:
    """Run a full refresh from CSV files, failing before any write if the export is missing.

    ``csv_options`` are passed to ``read_raw_csv``.
    """
    relations = rebuild_warehouse(read_raw_csv(spark, csv_path, **csv_options), folder)
    counts_df = table_row_counts(
        {name: relations[name] for name in (RAW_TABLE, *WAREHOUSE_TABLES)}
    )
    report = BuildReport(
        relations=relations,
        raw_columns=relations[RAW_TABLE].drop("source_order").columns,
        row_counts=dict(counts_df.collect()),
    )
    log.info("Raw columns: %s", ", ".join(report.raw_columns))
    log.info("Row counts: %s", report.row_counts)
    return report


def write_auxiliary_tables(
    spark: SparkSession, folder: str, **tables: DataFrame
) -> None:
    """Write ``filter_selections`` or ``job_updates`` to a warehouse for downstream jobs."""
    store = open_store(spark, folder, *WAREHOUSE_TABLES)
    store.replace_all(tables)
    store.publish()


def build_warehouse_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Open a warehouse and return its column metadata joined to the table row counts."""
    relations = open_warehouse(spark, folder)
    column_metadata = [
        {
            "relation_name": name,
            "kind": "view" if name in VIEWS else "table",
            "ordinal": pa.scalar(ordinal, pa.int32()),
            "column_name": column,
            "data_type": data_type,
        }
        for name, df in relations.items()
        for ordinal, (column, data_type) in enumerate(df.dtypes, start=1)
    ]
    counts_df = table_row_counts(
        {name: df for name, df in relations.items() if name not in VIEWS}
    )
    return spark.createDataFrame(pa.Table.from_pylist(column_metadata)).join(
        counts_df.withColumnRenamed("table_name", "relation_name"), "relation_name"
    )
