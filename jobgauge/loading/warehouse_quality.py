"""Data quality checks for the warehouse, where primary and foreign keys are not enforced."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from jobgauge.analysis.market import Market
from jobgauge.operators.unions import union_all
from jobgauge.schema import CATEGORY_NAME, POSTING_ID, Tables


def _key_counts(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Count each table's rows per ``key`` value, including null, as ``lefts`` and ``rights``."""
    tagged_keys = left.selectExpr(f"{key} AS key", "true AS is_left").union(
        right.selectExpr(f"{key} AS key", "false AS is_left")
    )
    return tagged_keys.groupBy("key").agg(
        expr("count_if(is_left) AS lefts"), expr("count_if(NOT is_left) AS rights")
    )


def _summarize_checks(
    df: DataFrame, checks: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return one row per check, summing its ``rows_checked`` and ``violations`` SQL expressions."""
    check_structs = ", ".join(
        f"named_struct('check_name', '{name}', 'rows_checked', coalesce(sum({checked_expr}), 0),"
        f" 'violations', coalesce(sum({violations_expr}), 0))"
        for name, (checked_expr, violations_expr) in checks.items()
    )
    return df.selectExpr(f"array({check_structs}) AS findings").selectExpr(
        "inline(findings)"
    )


def warehouse_integrity(tables: Tables) -> DataFrame:
    """Count the violations of each star schema constraint, without repairing them.

    Tables are compared by row counts per key, so even a skewed key reduces to a single row.
    """
    postings = tables["job_posting"]
    links = tables["job_category"]
    categories = tables["category"]
    unmatched = ("lefts", "IF(rights = 0 AND key IS NOT NULL, lefts, 0)")
    unreferenced = ("rights", "IF(lefts = 0, rights, 0)")

    def count_lookup_keys(lookup: str) -> DataFrame:
        return _key_counts(postings, tables[lookup], f"{lookup}_id")

    return union_all(
        [
            _summarize_checks(
                _key_counts(postings, links, POSTING_ID),
                {
                    "repeated_id": ("lefts", "greatest(lefts - 1, 0)"),
                    "posting_without_link": unmatched,
                    "link_without_posting": unreferenced,
                },
            ),
            _summarize_checks(
                postings,
                {"salary_order": ("1", "int(salary_minimum > salary_maximum)")},
            ),
            _summarize_checks(
                count_lookup_keys("company"),
                {"unknown_company": unmatched, "unused_company": unreferenced},
            ),
            _summarize_checks(
                count_lookup_keys("employment_type"),
                {"unknown_employment_type": unmatched},
            ),
            _summarize_checks(
                count_lookup_keys("position_level"),
                {"unknown_position_level": unmatched},
            ),
            _summarize_checks(
                _key_counts(links, categories, "category_id"),
                {"link_without_category": unmatched, "unused_category": unreferenced},
            ),
            _summarize_checks(
                categories.groupBy(CATEGORY_NAME).count(),
                {"shared_category_name": ("count", "IF(count > 1, count, 0)")},
            ),
        ]
    )


def repeated_posting_impact(market: Market) -> DataFrame:
    """Compare each category's reported totals with its totals deduplicated by posting id."""
    measures = {
        "vacancies": "number_of_vacancies",
        "applications": "total_applications",
    }
    posting_aggs = []
    pair_aggs = []
    category_aggs = []
    for name, column in measures.items():
        total_col = f"total_{name}"
        deduped_col = f"single_{name}"
        posting_aggs += [
            F.sum(column).alias(total_col),
            F.max(column).alias(deduped_col),
        ]
        pair_aggs += [
            F.sum(total_col).alias(total_col),
            F.max(deduped_col).alias(deduped_col),
        ]
        category_aggs += [
            F.sum(total_col).alias(total_col),
            F.sum(deduped_col).alias(deduped_col),
        ]
    posting_totals = market.postings.groupBy(POSTING_ID).agg(
        expr("count(*) > 1 AS is_repeated"), *posting_aggs
    )
    return (
        market.links.attach_to_ids(posting_totals)
        .groupBy(CATEGORY_NAME, POSTING_ID, "is_repeated")
        .agg(*pair_aggs)
        .groupBy(CATEGORY_NAME)
        .agg(
            count("*").alias("total_job_postings"),
            count_if("is_repeated").alias("repeated_postings"),
            *category_aggs,
        )
    )


def table_row_counts(tables: Tables) -> DataFrame:
    """Return the row count of each of ``tables`` and of the two views built on them.

    View counts are derived from counts per id and per category, without evaluating the views.
    """
    view_counts = (
        tables["job_posting"]
        .groupBy(POSTING_ID)
        .agg(count("*").alias("copies"))
        .join(tables["job_category"], POSTING_ID, "left")
        .groupBy("category_id")
        .agg(F.sum("copies").alias("pairs"))
        .join(tables["category"], "category_id", "left")
        .selectExpr(
            "coalesce(sum(pairs), 0) AS posting_categories",
            f"count(DISTINCT {CATEGORY_NAME}) AS shortage_metrics",
        )
        .unpivot([], None, "table_name", "row_count")
    )
    table_counts = (
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )
    return union_all([*table_counts, view_counts])
