"""Loading job entry points. Each takes a session and a table folder, which it never modifies."""

from pyspark.sql import DataFrame, SparkSession

from jobgauge.analysis.market import Market
from jobgauge.loading import (
    drift,
    export_quality,
    history,
    merge,
    normalize,
    warehouse_quality,
)
from jobgauge.operators.joins import lookup_join
from jobgauge.schema import POSTING_ID, WAREHOUSE_TABLES
from jobgauge.sources.scratch import create_scratch_folder
from jobgauge.sources.tables import open_tables, read_table, create_working_copy


def _read_export(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "jobs_raw")


def _read_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "job_updates")


def company_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export's distinct employer names, with ids assigned in name order."""
    return normalize.build_lookup(_read_export(spark, folder), "company")


def employment_type_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export's distinct employment types, with ids assigned in name order."""
    return normalize.build_lookup(_read_export(spark, folder), "employment_type")


def position_level_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export's distinct position levels, with ids assigned in name order."""
    return normalize.build_lookup(_read_export(spark, folder), "position_level")


def job_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Build the typed posting table from the export."""
    raw = _read_export(spark, folder)
    return normalize.job_postings(raw, normalize.build_lookups(raw))


def extract_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the export's categories into one row per item, with its position."""
    return normalize.extract_categories(_read_export(spark, folder))


def category_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export's distinct category ids, each with the first name seen."""
    return normalize.build_category_lookup(extract_categories(spark, folder))


def job_category_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export's distinct (posting id, category id) links."""
    return normalize.build_job_category_bridge(extract_categories(spark, folder))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that the seven tables and two views would have after loading the export."""
    raw = _read_export(spark, folder)
    return warehouse_quality.table_row_counts(
        {
            "jobs_raw": raw,
            "job_posting": normalize.filter_rows_with_id(raw),
            **{
                lookup: normalize.distinct_labels(raw, [lookup])
                for lookup in normalize.LOOKUPS
            },
            **normalize.build_category_tables(raw),
        }
    )


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each export column: null, blank, distinct and unparseable counts, and max length."""
    return export_quality.raw_column_profile(_read_export(spark, folder))


def cleaning_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Write rows that lose data in cleaning to a scratch quarantine table and return the reasons."""
    return export_quality.quarantine_lossy_rows(
        _read_export(spark, folder), create_scratch_folder(spark)
    )


def category_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find category ids that have more than one name in the export."""
    return export_quality.category_name_conflicts(extract_categories(spark, folder))


def export_drift(
    spark: SparkSession, folder: str, export: DataFrame | None = None
) -> DataFrame:
    """Compute measure and label drift between ``export`` (default: the folder's) and stored data."""
    export = _read_export(spark, folder) if export is None else export
    return drift.export_drift(export, open_tables(spark, folder, *WAREHOUSE_TABLES))


def warehouse_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Count the warehouse's key and referential integrity violations."""
    return warehouse_quality.warehouse_integrity(
        open_tables(spark, folder, *WAREHOUSE_TABLES)
    )


def repeated_posting_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much duplicate posting ids inflate each category's totals."""
    return warehouse_quality.repeated_posting_impact(Market.open(spark, folder))


def upsert_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the updates into a copy of the warehouse and return its posting table."""
    working_copy = create_working_copy(spark, folder, *merge.POSTING_TABLES)
    return merge.merge_updates(_read_updates(spark, folder), working_copy, links=False)[
        "job_posting"
    ]


def upsert_category_links(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the updates into a copy of the warehouse and return its links with category names."""
    working_copy = create_working_copy(spark, folder, *merge.LINK_TABLES)
    merged = merge.merge_updates(
        _read_updates(spark, folder), working_copy, postings=False
    )
    links = lookup_join(
        merged["job_category"], merged["category"], "category_id", "left"
    )
    return links.select(POSTING_ID, "category_id", "category_order", "category_name")


def posting_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each updated posting's pay, vacancy and expiry history, with validity periods."""
    return history.posting_history(_read_updates(spark, folder))
