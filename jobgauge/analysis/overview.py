"""Summary statistics, category filter options and counts of postings excluded by filters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from jobgauge.analysis.market import Market
from jobgauge.analysis.measures import POSTINGS, PostingCount
from jobgauge.analysis.selection import Selection
from jobgauge.operators.top_k import with_position
from jobgauge.schema import CATEGORY_NAME, POSTING_ID

HEADLINE_COUNTS = ("total_unique_job_postings", "total_categories", "total_companies")


def category_names(market: Market) -> DataFrame:
    """Return the names of categories that have postings, numbered in code-point order."""
    posting_ids_df = market.postings.select(POSTING_ID).distinct()
    names_df = (
        market.links.attach_to_ids(posting_ids_df).select(CATEGORY_NAME).distinct()
    )
    return with_position(names_df, [CATEGORY_NAME])


def dataset_summary(
    market: Market, companies_df: DataFrame, selection: Selection | None = None
) -> DataFrame:
    """Return one row with distinct posting, category and known employer counts and the date range.

    Uncategorised postings are included only if there is no selection. The three distinct counts
    share one pass. Employer names are joined afterwards, when only one row per employer remains.
    """
    pairs_df = (
        market.select(selection).pairs()
        if selection
        else market.pairs(keep_uncategorised=True)
    )
    grouping_columns = [POSTING_ID, CATEGORY_NAME, "company_id"]
    date_range_aggs = [
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
    ]
    return (
        pairs_df.selectExpr(
            "*", "new_posting_date AS earliest", "new_posting_date AS latest"
        )
        .groupingSets([[column] for column in grouping_columns], *grouping_columns)
        .agg(*date_range_aggs)
        .groupBy(CATEGORY_NAME, "company_id")
        .agg(count(POSTING_ID).alias("postings"), *date_range_aggs)
        .join(companies_df, "company_id", "left")
        .agg(
            coalesce(F.sum("postings"), lit(0)).alias("total_unique_job_postings"),
            count(CATEGORY_NAME).alias("total_categories"),
            count_distinct("company_name").alias("total_companies"),
            F.min("earliest").alias("earliest_posting_date"),
            F.max("latest").alias("latest_posting_date"),
        )
    )


def count_excluded_postings(market: Market, selection: Selection) -> DataFrame:
    """Count the postings per category that the range filters exclude, combined and individually.

    A posting is excluded if none of its rows pass the filter. A category that loses a larger
    share of its postings than others is at a disadvantage in the rankings.
    """
    range_selections = {
        "hidden_postings": selection,
        "hidden_by_salary": Selection(salary=selection.salary),
        "hidden_by_experience": Selection(experience=selection.experience),
        "hidden_by_date": Selection(dates=selection.dates),
    }
    for name, range_selection in range_selections.items():
        market = market.with_column(f"not_{name}", range_selection.posting_filter())
    included_counts = {
        f"not_{name}": PostingCount(f"not_{name}") for name in range_selections
    }
    return market.by_category(
        {"total_job_postings": POSTINGS, **included_counts}
    ).selectExpr(
        CATEGORY_NAME,
        "total_job_postings",
        *(f"total_job_postings - not_{name} AS {name}" for name in range_selections),
        "(total_job_postings - not_hidden_postings) / total_job_postings AS hidden_share",
    )
