"""End-to-end warehouse pipeline in one folder: build, save user selections and merge updates."""

from pyspark.sql import DataFrame, SparkSession

from jobgauge.analysis.filters import SELECTION_ID
from jobgauge.analysis.market import Market
from jobgauge.analysis.saved_selections import selection_rankings
from jobgauge.loading.merge import merge_updates
from jobgauge.plans.warehouse import write_auxiliary_tables, rebuild_warehouse
from jobgauge.schema import CATEGORY_NAME
from jobgauge.sources.csv_export import read_raw_csv
from jobgauge.sources.tables import open_tables


def build_and_merge_warehouse(
    spark: SparkSession,
    csv_path: str,
    updates: DataFrame,
    selections: DataFrame,
    folder: str,
) -> DataFrame:
    """Build from CSV, save the selections and updates, merge, and return the ranking changes.

    The result is the post-merge ``selection_rankings``, with each category's position and score in
    the full pre-merge ranking. The job is idempotent: every run rebuilds from the export, so a
    rerun produces the same tables, even after an interruption.
    """
    rebuild_warehouse(read_raw_csv(spark, csv_path), folder)
    write_auxiliary_tables(
        spark, folder, filter_selections=selections, job_updates=updates
    )
    tables = open_tables(spark, folder)
    before = selection_rankings(
        Market.of(tables), tables["filter_selections"], whole=True
    )

    merged_tables = merge_updates(tables["job_updates"], folder)
    after = selection_rankings(
        Market.of(merged_tables), merged_tables["filter_selections"]
    )
    join_keys = [SELECTION_ID, "score_name", CATEGORY_NAME]
    previous = before.selectExpr(
        *join_keys, "position AS previous_position", "score AS previous_score"
    )
    ranking_changes = after.join(previous, join_keys, "left")
    return ranking_changes.select(*after.columns, "previous_position", "previous_score")
