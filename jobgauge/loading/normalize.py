"""Normalize an all-string export into posting, lookup, category and bridge tables.

Cleaning is deliberately conservative. A row is dropped only if it has no posting id.
Duplicate ids, placeholder salaries and outliers are kept, and unparseable values become null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct

from jobgauge.functions.casts import SAFE_CASTS
from jobgauge.functions.category_cells import with_category_items
from jobgauge.functions.text import clean_label, is_blank, strip_white_space
from jobgauge.operators.joins import left_join_each, lookup_join
from jobgauge.operators.numbering import with_dense_ids
from jobgauge.schema import (
    EXPORT_ID,
    LABEL_IDS,
    LABEL_NAMES,
    LABEL_SOURCES,
    LOOKUPS,
    POSTING_ID,
    TYPED_COLUMNS,
    TYPED_FIELDS,
    Tables,
)
from jobgauge.sources.scratch import materialize

_COLUMN_PARSERS = {
    **{
        f"{lookup}_name": (source, clean_label)
        for lookup, source in LABEL_SOURCES.items()
    },
    **{
        field.name: (field.source, SAFE_CASTS[field.data_type])
        for field in TYPED_FIELDS
    },
}


def validate_export_columns(raw: DataFrame) -> None:
    """Raise ``ValueError`` if a required column is missing. The check is case-insensitive."""
    required = [
        EXPORT_ID,
        "title",
        "categories",
        *get_source_columns(*_COLUMN_PARSERS),
        "source_order",
    ]
    present = {column.lower() for column in raw.columns}
    if missing := [column for column in required if column not in present]:
        raise ValueError(f"The export lacks the columns: {', '.join(missing)}")


def filter_rows_with_id(raw: DataFrame) -> DataFrame:
    """Drop rows with a null posting id and rename the id column. Ids are not trimmed."""
    return raw.where(f"{EXPORT_ID} IS NOT NULL").withColumnRenamed(
        EXPORT_ID, POSTING_ID
    )


def get_source_columns(*names: str) -> list[str]:
    """Return the export's source column for each given typed or label column."""
    return [_COLUMN_PARSERS[name][0] for name in names]


def clean_columns(*names: str) -> list[Column]:
    """Return expressions that parse the given typed or label columns from the export."""
    parsers = {name: _COLUMN_PARSERS[name] for name in names}
    return [parse(col(source)).alias(name) for name, (source, parse) in parsers.items()]


def distinct_labels(raw: DataFrame, lookups: Sequence[str] = LOOKUPS) -> DataFrame:
    """Return distinct (``lookup``, ``label``) pairs in one scan, including rows without an id."""
    stack_args = ", ".join(f"'{lookup}', {LABEL_SOURCES[lookup]}" for lookup in lookups)
    return (
        raw.selectExpr(f"stack({len(lookups)}, {stack_args}) AS (lookup, cell)")
        .where(~is_blank("cell"))
        .select("lookup", clean_label("cell").alias("label"))
        .distinct()
    )


def assign_label_ids(labels: DataFrame) -> DataFrame:
    """Add a 1-based sequential ``id`` per ``lookup``, in code-point order of ``label``."""
    return with_dense_ids(labels, "label", "id", within=["lookup"])


def as_lookup(labels_with_ids: DataFrame, lookup: str) -> DataFrame:
    """Select one lookup from the ``assign_label_ids`` output, using that table's column names."""
    return labels_with_ids.where(col("lookup") == lookup).selectExpr(
        f"id AS {lookup}_id", f"label AS {lookup}_name"
    )


def build_lookup(raw: DataFrame, lookup: str) -> DataFrame:
    """Build the ``company``, ``employment_type`` or ``position_level`` table from an export."""
    return as_lookup(assign_label_ids(distinct_labels(raw, [lookup])), lookup)


def build_lookups(raw: DataFrame) -> dict[str, DataFrame]:
    """Build all three label lookup tables, assigning their ids together."""
    labels_with_ids = materialize(
        assign_label_ids(distinct_labels(raw)), partition_by="lookup"
    )
    return {lookup: as_lookup(labels_with_ids, lookup) for lookup in LOOKUPS}


def job_postings(raw: DataFrame, lookups: Tables) -> DataFrame:
    """Build the typed posting table: one row per export row with an id, labels as lookup ids."""
    postings = filter_rows_with_id(raw).select(
        POSTING_ID, "title", *clean_columns(*LABEL_NAMES, *TYPED_COLUMNS)
    )
    # Join the company lookup last: it is the only one that may be too large to broadcast, and by
    # then the other two labels have been replaced with compact ids.
    lookups_by_join_key = {
        f"{lookup}_name": lookups[lookup] for lookup in reversed(LOOKUPS)
    }
    return left_join_each(postings, lookups_by_join_key).select(
        POSTING_ID, "title", *LABEL_IDS, *TYPED_COLUMNS
    )


def extract_categories(raw: DataFrame, *typed_columns: str) -> DataFrame:
    """Explode the categories into one row per valid item, with a 1-based ``category_order``.

    Any ``typed_columns`` are copied from the source row to each of its items.
    """
    row_keys = [POSTING_ID, "source_order"]
    return (
        with_category_items(filter_rows_with_id(raw))
        .select(*row_keys, *clean_columns(*typed_columns), "items")
        # A non-outer explode would make Spark add a "not empty" filter that reparses every value.
        .selectExpr(
            *row_keys, *typed_columns, "posexplode_outer(items) AS (place, item)"
        )
        .where("place IS NOT NULL")
        .select(
            *row_keys,
            expr("place + 1 AS category_order"),
            expr("bigint(item.id) AS category_id"),
            strip_white_space("item.category").alias("category_name"),
            *typed_columns,
        )
    )


def with_stored_names(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Replace each item's name with the one stored for its id in ``categories``, if any."""
    stored_names = categories.selectExpr("category_id", "category_name AS stored_name")
    return (
        lookup_join(items, stored_names, "category_id", "left")
        .withColumn("category_name", coalesce("stored_name", "category_name"))
        .drop("stored_name")
    )


def get_first_occurrences(
    items: DataFrame, keys: Sequence[str], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the first item per key, with its position in the export and any ``extra_columns``."""
    earliest = F.min(struct("source_order", "category_order", *extra_columns))
    return (
        items.groupBy(*keys).agg(earliest.alias("earliest")).select(*keys, "earliest.*")
    )


def build_category_lookup(items: DataFrame) -> DataFrame:
    """Deduplicate items by category id, keeping the first name seen."""
    return get_first_occurrences(items, ["category_id"], ["category_name"]).select(
        "category_id", "category_name"
    )


def build_job_category_bridge(items: DataFrame) -> DataFrame:
    """Deduplicate items by posting id and category id, keeping the first position seen."""
    return get_first_occurrences(items, [POSTING_ID, "category_id"]).drop(
        "source_order"
    )


def build_category_tables(raw: DataFrame) -> dict[str, DataFrame]:
    """Build the ``category`` and ``job_category`` tables, parsing the categories only once."""
    items = materialize(extract_categories(raw))
    return {
        "category": build_category_lookup(items),
        "job_category": build_job_category_bridge(items),
    }
