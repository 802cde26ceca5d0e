"""Data quality reports for raw exports, including the data that cleaning will drop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    isnull,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from jobgauge.functions.casts import SAFE_CASTS
from jobgauge.functions.category_cells import with_category_items
from jobgauge.functions.text import is_blank
from jobgauge.operators.joins import chunked_broadcast_join, lookup_join
from jobgauge.schema import EXPORT_ID, LABEL_SOURCES, POSTING_ID, TYPED_FIELDS
from jobgauge.sources.scratch import materialize, short_lived_scratch
from jobgauge.sources.tables import write_tables

QUARANTINE_TABLE = "quarantine"


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Profile each string column: null, blank and distinct counts, max length and cast failures.

    Values are grouped first, so each distinct string is measured and cast only once.
    """
    names = [name for name, data_type in raw.dtypes if data_type == "string"]
    types = {field.source: field.data_type for field in TYPED_FIELDS}
    type_by_position = {
        i: types[name.lower()] for i, name in enumerate(names) if name.lower() in types
    }
    value_counts = (
        raw.select(
            posexplode(array(*(f"`{name}`" for name in names))).alias("place", "cell")
        )
        .groupBy("place", "cell")
        .agg(count("*").alias("cells"))
    )
    cell, position = col("cell"), col("place")
    cast_failed = lit(False)
    for data_type, cast in SAFE_CASTS.items():
        positions = [i for i in type_by_position if type_by_position[i] == data_type]
        cast_failed |= position.isin(positions) & cast(cell).isNull()

    conditions = {
        "total_cells": lit(True),
        "null_cells": cell.isNull(),
        "blank_cells": is_blank(cell),
        "unreadable_cells": ~is_blank(cell) & cast_failed,
    }
    profile = value_counts.groupBy("place").agg(
        *(
            F.sum(when(cond, col("cells"))).alias(name)
            for name, cond in conditions.items()
        ),
        count(cell).alias("distinct_values"),
        F.max(length(cell)).alias("max_length"),
    )
    columns = raw.sparkSession.tvf.posexplode(lit(names)).toDF("place", "column_name")
    return (
        columns.join(profile, "place", "left")
        .fillna(0, [*conditions, "distinct_values"])
        .select(
            "column_name",
            "total_cells",
            "null_cells",
            "blank_cells",
            "distinct_values",
            "max_length",
            when(position.isin(list(type_by_position)), col("unreadable_cells")).alias(
                "unreadable_cells"
            ),
        )
    )


def _find_loss_reasons(raw: DataFrame) -> DataFrame:
    """Return the ``source_order`` and ``reasons`` of rows that lose data during cleaning."""
    # Evaluate row-level checks during the scan so that only ids and flags are passed downstream.
    blank_checks = {
        f"blank_{lookup}": isnull(source) | is_blank(source)
        for lookup, source in LABEL_SOURCES.items()
    }
    flagged = materialize(
        with_category_items(raw)
        .withColumns({"category_ids": col("items.id"), **blank_checks})
        .select("source_order", EXPORT_ID, "category_ids", *blank_checks)
    )
    # A row has a duplicate link exactly when its items outnumber the links first seen in that row.
    first_seen_counts = (
        flagged.select(
            "source_order", EXPORT_ID, explode("category_ids").alias("category_id")
        )
        .groupBy(EXPORT_ID, "category_id")
        .agg(F.min("source_order").alias("source_order"))
        .groupBy("source_order")
        .count()
    )
    loss_checks = {
        **{name: col(name) for name in blank_checks},
        "no_categories": expr("size(category_ids) = 0"),
        "repeated_link": expr("size(category_ids) > coalesce(count, 0)"),
    }
    reasons = when(isnull(EXPORT_ID), lit(["missing_id"])).otherwise(
        array_compact(
            array(*(when(cond, reason) for reason, cond in loss_checks.items()))
        )
    )
    return (
        flagged.join(first_seen_counts, "source_order", "left")
        .select("source_order", reasons.alias("reasons"))
        .where("size(reasons) > 0")
    )


def find_lossy_rows(raw: DataFrame) -> DataFrame:
    """Return the full export rows that lose data during cleaning, with an array of ``reasons``.

    Only ids and flags are shuffled. The full rows are selected with a broadcast join.
    """
    return chunked_broadcast_join(raw, _find_loss_reasons(raw), "source_order")


def quarantine_lossy_rows(raw: DataFrame, output_dir: str) -> DataFrame:
    """Write ``find_lossy_rows`` output to the quarantine table and return each row's reasons."""
    with short_lived_scratch(raw.sparkSession):
        store = write_tables(
            raw.sparkSession, {QUARANTINE_TABLE: find_lossy_rows(raw)}, output_dir
        )
    return store[QUARANTINE_TABLE].selectExpr(
        "source_order", f"{EXPORT_ID} AS {POSTING_ID}", "explode(reasons) AS reason"
    )


def category_name_conflicts(items: DataFrame) -> DataFrame:
    """List all names of category ids with conflicting names, flagging the one the lookup keeps."""
    name_stats = materialize(
        items.groupBy("category_id", "category_name", POSTING_ID)
        .agg(
            count("*").alias("items"),
            F.min(struct("source_order", "category_order")).alias("earliest"),
            F.max("source_order").alias("latest"),
        )
        .groupBy("category_id", "category_name")
        .agg(
            F.sum("items").alias("item_count"),
            count("*").alias("total_job_postings"),
            F.min("earliest.source_order").alias("first_source_order"),
            F.max("latest").alias("last_source_order"),
            F.min("earliest").alias("earliest"),
        )
    )
    conflicts = (
        name_stats.groupBy("category_id")
        .agg(count("*").alias("names"), F.min("earliest").alias("kept"))
        .where("names > 1")
    )
    return (
        lookup_join(name_stats, conflicts, "category_id")
        .withColumn("is_kept", col("earliest") == col("kept"))
        .drop("earliest", "names", "kept")
    )
