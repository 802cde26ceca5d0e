"""Column names and schemas for the source exports and the warehouse tables."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]

MONEY_TYPE = "decimal(12,2)"

POSTING_ID = "job_post_id"
EXPORT_ID = "metadata_jobpostid"
CATEGORY_NAME = "category_name"

# The string columns of an export, in file order.
EXPORT_COLUMNS = (
    "metadata_jobpostid",
    "title",
    "postedcompany_name",
    "employmenttypes",
    "positionlevels",
    "categories",
    "minimumyearsexperience",
    "numberofvacancies",
    "salary_minimum",
    "salary_maximum",
    "average_salary",
    "metadata_totalnumberjobapplication",
    "metadata_totalnumberofview",
    "metadata_newpostingdate",
    "metadata_originalpostingdate",
    "metadata_expirydate",
    "remarks",
)

# Maps each lookup table to the export column that supplies its labels.
LABEL_SOURCES = {
    "company": "postedcompany_name",
    "employment_type": "employmenttypes",
    "position_level": "positionlevels",
}
LOOKUPS = tuple(LABEL_SOURCES)
LABEL_NAMES = tuple(f"{lookup}_name" for lookup in LOOKUPS)
LABEL_IDS = tuple(f"{lookup}_id" for lookup in LOOKUPS)


class TypedField(NamedTuple):
    """A typed posting column and its source column in the export."""

    name: str
    source: str
    data_type: str


TYPED_FIELDS = (
    TypedField("minimum_years_experience", "minimumyearsexperience", "int"),
    TypedField("number_of_vacancies", "numberofvacancies", "int"),
    TypedField("salary_minimum", "salary_minimum", MONEY_TYPE),
    TypedField("salary_maximum", "salary_maximum", MONEY_TYPE),
    TypedField("average_salary", "average_salary", MONEY_TYPE),
    TypedField("total_applications", "metadata_totalnumberjobapplication", "int"),
    TypedField("total_views", "metadata_totalnumberofview", "int"),
    TypedField("new_posting_date", "metadata_newpostingdate", "date"),
    TypedField("original_posting_date", "metadata_originalpostingdate", "date"),
    TypedField("expiry_date", "metadata_expirydate", "date"),
)
TYPED_COLUMNS = tuple(field.name for field in TYPED_FIELDS)

WAREHOUSE_TABLES = ("job_posting", "job_category", "category", *LOOKUPS)
# Maps ``job_posting`` join keys to the joined tables that may be too large to broadcast.
POSTING_JOIN_TABLES = {"company_id": "company", POSTING_ID: "job_category"}

_EXPORT_DDL = ", ".join(f"{column} string" for column in EXPORT_COLUMNS)
_TYPED_DDL = ", ".join(f"{field.name} {field.data_type}" for field in TYPED_FIELDS)

TABLE_SCHEMAS = {
    "jobs_raw": f"source_order bigint, {_EXPORT_DDL}",
    "job_updates": f"source_order bigint, exported_at timestamp_ntz, {_EXPORT_DDL}",
    "job_posting": (
        "job_post_id string, title string, company_id bigint, employment_type_id bigint, "
        f"position_level_id bigint, {_TYPED_DDL}"
    ),
    "job_category": "job_post_id string, category_id bigint, category_order int",
    "category": "category_id bigint, category_name string",
    **{lookup: f"{lookup}_id bigint, {lookup}_name string" for lookup in LOOKUPS},
    "filter_selections": (
        "selection_id bigint, category_names array<string>, salary_from int, salary_to int, "
        "experience_from int, experience_to int, date_from date, date_to date, top_n int, "
        "opportunity_min_postings int, shortage_min_postings int"
    ),
}
