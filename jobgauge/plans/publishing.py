"""Exporting a warehouse as CSV files, from which others can build their own."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, sort_array, struct, to_json

from jobgauge.operators.joins import left_join_each, lookup_join
from jobgauge.schema import (
    EXPORT_COLUMNS,
    EXPORT_ID,
    LABEL_SOURCES,
    LOOKUPS,
    POSTING_ID,
    TYPED_FIELDS,
    WAREHOUSE_TABLES,
    Tables,
)
from jobgauge.sources.csv_export import publish_csv
from jobgauge.sources.scratch import materialize, short_lived_scratch
from jobgauge.sources.tables import open_tables


def _category_json_by_posting(tables: Tables) -> DataFrame:
    """Aggregate each linked posting id's known categories into a JSON array, in stored order."""
    item = struct(
        col("category_id").alias("id"), col("category_name").alias("category")
    )
    items = sort_array(collect_list(struct("category_order", item.alias("item"))))[
        "item"
    ]
    links = lookup_join(tables["job_category"], tables["category"], "category_id")
    return links.groupBy(POSTING_ID).agg(to_json(items).alias("categories"))


def export_records(tables: Tables) -> DataFrame:
    """Denormalize each stored posting row into the export's string columns, in canonical format.

    Ids and titles are unchanged, and unknown labels are null. Duplicate rows are preserved.
    """
    tables_by_key = {f"{lookup}_id": tables[lookup] for lookup in LOOKUPS}
    tables_by_key = {
        POSTING_ID: materialize(_category_json_by_posting(tables)),
        **tables_by_key,
    }
    exprs = {
        EXPORT_ID: POSTING_ID,
        "title": "title",
        "categories": "coalesce(categories, '[]')",
        **{source: f"{lookup}_name" for lookup, source in LABEL_SOURCES.items()},
        **{field.source: f"string({field.name})" for field in TYPED_FIELDS},
    }
    return left_join_each(tables["job_posting"], tables_by_key).selectExpr(
        *(
            f"{exprs[column]} AS {column}"
            for column in EXPORT_COLUMNS
            if column in exprs
        )
    )


def publish_clean_export(spark: SparkSession, folder: str, export_folder: str) -> str:
    """Publish a warehouse's ``export_records`` to ``export_folder`` and return the output path.

    Fails before writing anything if the warehouse is missing. The warehouse is not modified.
    """
    tables = open_tables(spark, folder, *WAREHOUSE_TABLES)
    with short_lived_scratch(spark):
        return publish_csv(export_records(tables), export_folder)
