"""Helpers for building small test datasets. Unspecified columns default to null."""

import json
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobgauge.analysis.market import Market
from jobgauge.schema import TABLE_SCHEMAS

_SHORT_NAMES = {
    "id": ("job_post_id", "metadata_jobpostid"),
    "company": ("company_id", "postedcompany_name"),
    "level": ("position_level_id", "positionlevels"),
    "years": ("minimum_years_experience", "minimumyearsexperience"),
    "vacancies": ("number_of_vacancies", "numberofvacancies"),
    "salary": ("average_salary",),
    "applications": ("total_applications", "metadata_totalnumberjobapplication"),
    "views": ("total_views", "metadata_totalnumberofview"),
    "posted": ("new_posting_date", "metadata_newpostingdate"),
    "expires": ("expiry_date", "metadata_expirydate"),
}


def rows_of(table_name: str, rows: list[dict]) -> list[tuple]:
    """Expand partial rows to tuples in schema order. ``source_order`` defaults to the 1-based row number."""
    columns = StructType.fromDDL(TABLE_SCHEMAS[table_name]).names
    full_rows = []
    for row_number, row in enumerate(rows, start=1):
        values = {"source_order": row_number}
        for key, value in row.items():
            (column,) = set(_SHORT_NAMES.get(key, (key,))) & set(columns)
            is_decimal = (
                table_name == "job_posting" and key == "salary" and value is not None
            )
            values[column] = Decimal(str(value)) if is_decimal else value
        full_rows.append(tuple(values.get(column) for column in columns))
    return full_rows


def arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from full rows using the named table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark: SparkSession, table_name: str, rows: list) -> DataFrame:
    """Create a DataFrame from dictionaries or full tuples using the named table's schema."""
    if rows and isinstance(rows[0], dict):
        rows = rows_of(table_name, rows)
    return spark.createDataFrame(
        arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def market(
    spark: SparkSession,
    postings: list[dict],
    categories_by_posting: dict[str, list[str]],
) -> Market:
    """Build a ``Market`` from posting rows and a mapping of posting ID to category names."""
    category_ids = {
        name: n
        for n, name in enumerate(sorted(set().union(*categories_by_posting.values())))
    }
    bridge_rows = [
        (posting_id, category_ids[name], 1)
        for posting_id, names in categories_by_posting.items()
        for name in names
    ]
    return Market.of(
        {
            "job_posting": table(spark, "job_posting", postings),
            "job_category": table(spark, "job_category", bridge_rows),
            "category": table(
                spark, "category", [(n, name) for name, n in category_ids.items()]
            ),
        }
    )


def cell(*categories: tuple[int, str]) -> str:
    """Serialize (id, name) pairs as a valid JSON value for the ``categories`` column."""
    return json.dumps(
        [{"id": category_id, "category": name} for category_id, name in categories]
    )


def tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


# Synthetic export with a duplicate ID, a null ID, conflicting category names and malformed values.
_DIRTY_COLUMNS = {
    "id": ["J1", "J2", "J3", None, "J1", "J4"],
    "company": [" Beta ", "Acme", "   ", "Aardvark", "Beta", "Acme"],
    "categories": [
        cell((21, "IT"), (3, "Finance")),
        cell((3, "Banking"), (3, "Banking"), (9, "Consulting")),
        "[]",
        cell((99, "Ghost")),
        '{"id": 9, "category": "Consulting"}',
        "[{'id': 21, 'category': 'IT'}]",
    ],
    "years": ["0", "5", "abc", "1", "1", "25"],
    "vacancies": ["2", "0", "1", "1", "3", "1"],
    "salary": ["3000", "5000.01", None, "1000", "4000", "90000"],
    "applications": ["4", "6", None, "1", "2", "0"],
    "views": ["40", "10", None, "1", "20", "5"],
    "posted": [
        "2024-03-05",
        "06/03/2024",
        "2024-03-07",
        "2024-03-01",
        "2024-03-08",
        "31/02/2024",
    ],
}
DIRTY_EXPORT = [
    dict(zip(_DIRTY_COLUMNS, values)) for values in zip(*_DIRTY_COLUMNS.values())
]
