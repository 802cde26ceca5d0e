"""Employer analytics: shortage scores, top employers, reposts and company name matching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    lag,
    struct,
    when,
)

from jobgauge.analysis.market import Market
from jobgauge.analysis.measures import standard_measures, summarize
from jobgauge.analysis.scores import SHORTAGE
from jobgauge.functions.arithmetic import safe_ratio
from jobgauge.functions.text import has_title, spelling_key, title_key
from jobgauge.operators.joins import lookup_join
from jobgauge.operators.near_spellings import with_spelling_group
from jobgauge.operators.top_k import top_k
from jobgauge.schema import CATEGORY_NAME, POSTING_ID
from jobgauge.sources.scratch import materialize, materialized


def company_shortage_scores(
    postings: DataFrame, companies: DataFrame, min_postings: int = 5
) -> DataFrame:
    """Compute the talent shortage signal per known employer instead of per category."""
    inputs = summarize(
        postings.where("company_id IS NOT NULL"), ["company_id"], SHORTAGE.inputs
    )
    scored = SHORTAGE.apply_distributed(
        inputs.join(companies, "company_id"), min_postings
    )
    output_cols = [column for column in SHORTAGE.shown if column in scored.columns]
    return scored.select("company_id", "company_name", *output_cols)


def top_employers_by_category(
    market: Market, companies: DataFrame, n: int = 5
) -> DataFrame:
    """Return each category's top ``n`` employers by vacancies, with their share of its total."""
    enriched = lookup_join(market.postings, companies, "company_id", "left")
    pairs = market.links.attach(enriched, hot=market.links.hot_ids(market.postings))
    measures = standard_measures("total_job_postings", "total_vacancies")
    employers = materialize(summarize(pairs, [CATEGORY_NAME, "company_name"], measures))

    totals = employers.groupBy(CATEGORY_NAME).agg(
        F.sum("total_vacancies").alias("all_vacancies")
    )
    hiring = employers.where("company_name IS NOT NULL AND total_vacancies > 0")
    top_employers = top_k(
        hiring, [desc("total_vacancies"), "company_name"], n, [CATEGORY_NAME]
    )
    return top_employers.join(totals, CATEGORY_NAME).select(
        *top_employers.columns,
        safe_ratio("total_vacancies", "all_vacancies").alias("vacancy_share")
    )


def repost_chains(postings: DataFrame, max_gap_days: int = 45) -> DataFrame:
    """Sessionize postings by employer and title, and return the chains with multiple ids.

    A gap longer than ``max_gap_days`` starts a new chain. An id is new to a chain unless it has been
    seen since the chain began. Rows can therefore be pre-aggregated by day and last-seen day before
    a role's history is sorted, which bounds window partition sizes by the date range, regardless
    of how often a role or id is repeated.
    """
    role_keys = ["company_id", "title_key"]
    applications = F.sum("total_applications").alias("total_applications")
    id_window = Window.partitionBy(*role_keys, POSTING_ID).orderBy("day")
    daily_counts = (
        postings.where(has_title("title"))
        .where("company_id IS NOT NULL AND new_posting_date IS NOT NULL")
        .withColumns({"title_key": title_key("title"), "day": col("new_posting_date")})
        .groupBy(*role_keys, POSTING_ID, "day")
        .agg(applications)
        .withColumn("last_seen", lag("day").over(id_window))
        .groupBy(*role_keys, "day", "last_seen")
        .agg(count("*").alias("ids"), applications)
    )
    role_window = Window.partitionBy(*role_keys).orderBy("day")
    continues_chain = datediff("day", lag("day").over(role_window)) <= max_gap_days
    return (
        daily_counts.withColumn(
            "start", when(continues_chain, None).otherwise(col("day"))
        )
        .withColumn("first_date", F.max("start").over(role_window))
        .groupBy(*role_keys, "first_date")
        .agg(
            F.max("day").alias("last_date"),
            expr("sum(IF(last_seen >= first_date, 0, ids)) AS total_job_postings"),
            applications,
        )
        .where("total_job_postings >= 2")
    )


@materialized
def company_name_groups(
    companies: DataFrame, postings: DataFrame, min_length: int = 8
) -> DataFrame:
    """Map each company to the most used spelling of its name, with the size of its name group.

    Names are grouped if their alphanumeric characters match, ignoring case, or if a chain of
    single typos connects them. Short names must match exactly, because distinct short names often
    differ by only one letter.
    """
    counts = postings.groupBy("company_id").agg(
        count_distinct(POSTING_ID).alias("postings")
    )
    normalized = companies.withColumn("spelling", spelling_key("company_name"))
    members = materialize(
        with_spelling_group(normalized, "spelling", "family", min_length)
        .join(counts, "company_id", "left")
        .selectExpr(
            "company_id",
            "company_name",
            # A name with no alphanumeric characters gets its own group.
            "IF(spelling = '', '#' || company_id, string(family)) AS family",
            "coalesce(postings, 0) AS postings",
        )
    )
    name_groups = members.groupBy("family").agg(
        F.min(struct(-col("postings"), "company_name", "company_id")).alias("leader"),
        count("*").alias("group_size"),
    )
    return lookup_join(members, name_groups, "family").selectExpr(
        "company_id",
        "company_name",
        "leader.company_id AS lead_company_id",
        "leader.company_name AS lead_company_name",
        "group_size",
    )
