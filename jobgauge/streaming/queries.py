"""Run each stream as a backfill: process a table's available files, stop and return the result."""

from pyspark.sql import DataFrame, SparkSession

from jobgauge.sources.scratch import create_scratch_folder
from jobgauge.sources.tables import open_tables, read_table, write_tables
from jobgauge.streaming import alerts, live_ranking, postings, weekly_demand
from jobgauge.streaming.runner import read_parquet_stream


def _read_table_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    tables = open_tables(spark, folder, table)
    if not tables[table].inputFiles():
        # No batch runs without an input file, so write an empty one to get an empty, typed result.
        tables = write_tables(
            spark, {table: tables[table]}, create_scratch_folder(spark)
        )
    # The file source needs a directory or glob, but a table may be one file or several directories.
    return read_parquet_stream(
        spark, f"{tables.folder}/{{{','.join(tables.paths(table))}}}", table
    )


def stream_load_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned export rows, each appended exactly once."""
    output = create_scratch_folder(spark)
    for query in postings.load_postings(
        _read_table_stream(spark, folder, "jobs_raw"), output
    ):
        query.awaitTermination()
    return spark.read.parquet(f"{output}/postings")


def stream_latest_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current state of each updated posting."""
    output = create_scratch_folder(spark)
    postings.upsert_latest_postings(
        _read_table_stream(spark, folder, "job_updates"), output
    ).awaitTermination()
    return postings.LATEST_POSTINGS.read(spark, output)


def stream_application_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Return each updated posting's gain in applications between consecutive observed days."""
    updates = _read_table_stream(spark, folder, "job_updates")
    output = create_scratch_folder(spark)
    postings.track_application_gains(updates, output).awaitTermination()
    return postings.APPLICATION_GAINS.read(spark, output)


def stream_weekly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export's posting, vacancy and application totals by week and category."""
    output = create_scratch_folder(spark)
    weekly_demand.track_weekly_demand(
        _read_table_stream(spark, folder, "jobs_raw"), output
    ).awaitTermination()
    return read_table(spark, output, weekly_demand.WEEKLY_DEMAND)


def stream_shortage_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shortage ranking based on the latest export of each updated posting."""
    updates = _read_table_stream(spark, folder, "job_updates")
    output = create_scratch_folder(spark)
    categories = read_table(spark, folder, "category")
    live_ranking.track_shortage_ranking(updates, categories, output).awaitTermination()
    return read_table(spark, output, live_ranking.LIVE_RANKING)


def stream_selection_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the new postings that trigger an alert for each saved selection."""
    updates = _read_table_stream(spark, folder, "job_updates")
    output = create_scratch_folder(spark)
    tables = open_tables(spark, folder, "job_posting", "category", "filter_selections")
    alerts.alert_selections(
        updates, tables, tables["filter_selections"], output
    ).awaitTermination()
    return alerts.ALERTS.read(spark, output).drop("alerted_at")
