"""Entry points that run each analysis with its defaults, given a session and a warehouse folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobgauge.analysis import (
    breakdowns,
    competition,
    confidence,
    cube,
    employers,
    interpretation,
    market,
    neighbours,
    overview,
    pay,
    reports,
    saved_selections,
    scores,
    selection,
    sketches,
    stock,
)
from jobgauge.analysis.market import Market
from jobgauge.analysis.profile import CategoryProfile
from jobgauge.analysis.scores import MIN_POSTINGS, OPPORTUNITY, SCORES, SHORTAGE, Score
from jobgauge.analysis.selection import Selection
from jobgauge.analysis.selection_dashboards import selection_dashboards as dashboards_of
from jobgauge.analysis.series import series_in_every_order
from jobgauge.operators import ranks
from jobgauge.operators.unions import union_all
from jobgauge.schema import CATEGORY_NAME, POSTING_ID, WAREHOUSE_TABLES
from jobgauge.sources.tables import open_tables, read_table

# Used by ``filter_postings`` when no selection is passed.
EXAMPLE_SELECTION = Selection(
    categories=("Plant and Machines", "Software and Cloud", "Children's Day Care"),
    salary=(3000, 10000),
    experience=(0, 5),
    dates=(date(2023, 2, 24), date(2024, 5, 29)),
)


def _postings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "job_posting")


def _load_market_with_tables(spark: SparkSession, folder: str, *names: str) -> tuple:
    """Return a tuple of the folder's market followed by the named additional tables."""
    tables = open_tables(spark, folder, *market.MARKET_TABLES, *names)
    return Market.of(tables), *(tables[name] for name in names)


def _compute_scores(source: Market) -> list[tuple[Score, DataFrame]]:
    profile = CategoryProfile(source, *(score.measures for score in SCORES))
    return [
        (score, score.apply(profile.select(score.measures), MIN_POSTINGS))
        for score in SCORES
    ]


def posting_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the postings with their label names, one row per posting row and category."""
    return market.posting_categories(open_tables(spark, folder, *WAREHOUSE_TABLES))


def filter_postings(
    spark: SparkSession, folder: str, filter_selection: Selection = EXAMPLE_SELECTION
) -> DataFrame:
    """The rows of ``posting_categories`` that pass a selection."""
    return market.posting_categories(
        open_tables(spark, folder, *WAREHOUSE_TABLES), filter_selection
    )


def category_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted names available in the category filter."""
    return overview.category_names(Market.open(spark, folder))


def value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum and maximum salary, experience and posting date."""
    return selection.value_ranges(_postings(spark, folder))


def default_filter_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bounds of the dashboard's default range filters."""
    return selection.default_filter_bounds(_postings(spark, folder))


def default_filter_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count the postings that the default filters exclude, by category and filter."""
    full_market = Market.open(spark, folder)
    return overview.count_excluded_postings(
        full_market, selection.default_selection(full_market.postings)
    )


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the posting, category and employer counts and date range of the whole warehouse."""
    return overview.dataset_summary(*_load_market_with_tables(spark, folder, "company"))


def top_categories_by_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten categories with the most postings."""
    return reports.top_categories_by_postings(Market.open(spark, folder))


def top_categories_by_vacancies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten categories with the most vacancies."""
    return reports.top_categories_by_vacancies(Market.open(spark, folder))


def salary_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten categories with the highest median salary."""
    return reports.salary_by_category(Market.open(spark, folder))


def experience_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten categories with the lowest median required experience."""
    return reports.experience_by_category(Market.open(spark, folder))


def entry_level_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten categories with the most entry-level postings."""
    return reports.entry_level_categories(Market.open(spark, folder))


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The inputs of the opportunity score for each category that is large enough."""
    return scores.category_summary(Market.open(spark, folder))


def shortage_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute demand, applicant interest and median salary per category."""
    return scores.shortage_metrics(Market.open(spark, folder))


def shortage_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the categories eligible for shortage analysis, ordered by vacancies descending."""
    return scores.shortage_candidates(shortage_metrics(spark, folder))


def percentile_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each posting's market-wide salary percentile rank, ascending and descending."""
    salaries_df = _postings(spark, folder).select(POSTING_ID, "average_salary")
    return ranks.percentile_score(salaries_df, "average_salary")


def opportunity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every component of the opportunity score, without filters."""
    scored_df = scores.category_scores(Market.open(spark, folder), OPPORTUNITY)
    return scored_df.select(CATEGORY_NAME, *OPPORTUNITY.components)


def shortage_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all talent shortage score components on the unfiltered market."""
    scored_df = scores.category_scores(Market.open(spark, folder), SHORTAGE)
    return scored_df.select(CATEGORY_NAME, *SHORTAGE.components)


def opportunity_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten categories by opportunity score under the default selection."""
    return scores.opportunity_ranking(Market.open(spark, folder).select_default())


def shortage_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten categories by shortage score under the default selection."""
    return scores.shortage_ranking(Market.open(spark, folder).select_default())


def resort_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Build chart series for the five top-N lists in every supported sort order."""
    top_lists = reports.TOP_LISTS
    profile = CategoryProfile(
        Market.open(spark, folder), *(spec.measures for spec in top_lists)
    )
    return series_in_every_order(
        {
            spec.name: (spec.cut(profile.select(spec.measures)), spec.sort_keys)
            for spec in top_lists
        }
    )


def rank_by(spark: SparkSession, folder: str) -> DataFrame:
    """Build chart series for both rankings in every sort order, under the default selection."""
    score_results = _compute_scores(Market.open(spark, folder).select_default())
    series_df = series_in_every_order(
        {score.ranking_name: (df, score.sort_keys) for score, df in score_results}
    )
    return series_df.where(f"position <= {reports.TOP_N}")


def shortage_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each scored category as short of skilled workers, unattractive, or neither."""
    return interpretation.shortage_diagnosis(shortage_scores(spark, folder))


def score_weight_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how sensitive each category's rank is to the weights of both scores."""
    score_results = _compute_scores(Market.open(spark, folder))
    return union_all(
        interpretation.weight_sensitivity(df, score) for score, df in score_results
    )


def ranking_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """90% intervals for each category's shortage score and rank."""
    return confidence.ranking_confidence(Market.open(spark, folder))


def dataset_summary_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the summary statistics for each saved selection."""
    inputs = _load_market_with_tables(spark, folder, "company", "filter_selections")
    return saved_selections.selection_summaries(*inputs)


def shortage_metrics_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the shortage metrics for each saved selection."""
    inputs = _load_market_with_tables(spark, folder, "filter_selections")
    return saved_selections.selection_shortage_metrics(*inputs)


def categories_included(spark: SparkSession, folder: str) -> DataFrame:
    """Count the included and scored categories per score and saved selection."""
    return saved_selections.categories_included(
        *_load_market_with_tables(spark, folder, "filter_selections")
    )


def selection_top_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the five top-N lists for each saved selection."""
    return saved_selections.selection_top_lists(
        *_load_market_with_tables(spark, folder, "filter_selections")
    )


def selection_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the opportunity and shortage rankings for each saved selection."""
    return saved_selections.selection_rankings(
        *_load_market_with_tables(spark, folder, "filter_selections")
    )


def selection_dashboards(
    spark: SparkSession,
    folder: str,
    selections: DataFrame | None = None,
    **choices: str,
) -> DataFrame:
    """Build all dashboard tables in every sort order. ``selections`` defaults to the saved ones."""
    if selections is None:
        selections = read_table(spark, folder, "filter_selections")
    return dashboards_of(Market.open(spark, folder), selections, **choices)


def monthly_shortage_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the shortage score per category and month."""
    return breakdowns.monthly_shortage_trend(Market.open(spark, folder))


def opportunity_by_employment_type(spark: SparkSession, folder: str) -> DataFrame:
    """The opportunity scores within each employment type."""
    inputs = _load_market_with_tables(spark, folder, "employment_type")
    return breakdowns.opportunity_by_employment_type(*inputs)


def hard_to_fill_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five titles in each category with the fewest applications per vacancy."""
    return breakdowns.hard_to_fill_titles(Market.open(spark, folder))


def market_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate demand and interest by category, employment type and level, with subtotals."""
    return cube.market_cube(
        *_load_market_with_tables(spark, folder, "employment_type", "position_level")
    )


def open_vacancies_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count the open postings and vacancies per category and day."""
    return stock.open_vacancies_by_day(Market.open(spark, folder))


def salary_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact salary percentiles per category and position level."""
    return pay.salary_bands(*_load_market_with_tables(spark, folder, "position_level"))


def salary_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the placeholder and extreme salaries that remain after cleaning."""
    return pay.salary_outliers(Market.open(spark, folder))


def interest_by_salary_quartile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute application and view rates by salary quartile within each category."""
    return pay.interest_by_salary_quartile(Market.open(spark, folder))


def salary_experience_slopes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each category's starting salary and increase per year of experience."""
    return pay.salary_experience_slopes(Market.open(spark, folder))


def company_shortage_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute shortage scores, ranked across all employers with at least five postings."""
    companies_df = read_table(spark, folder, "company")
    return employers.company_shortage_scores(_postings(spark, folder), companies_df)


def top_employers_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five largest employers in each category."""
    return employers.top_employers_by_category(
        *_load_market_with_tables(spark, folder, "company")
    )


def repost_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Find the roles that an employer repeatedly reposts under new ids."""
    return employers.repost_chains(_postings(spark, folder))


def company_name_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each company to the canonical spelling of its name."""
    companies_df = read_table(spark, folder, "company")
    return employers.company_name_groups(companies_df, _postings(spark, folder))


def category_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute overlap metrics for each pair of categories that share postings."""
    return neighbours.category_overlap(Market.open(spark, folder))


def category_switch_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Find the shortest paths between categories in the overlap graph."""
    return neighbours.category_switch_paths(Market.open(spark, folder))


def approx_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct posting and employer counts by category and month, with totals."""
    return sketches.approx_category_counts(Market.open(spark, folder))


def approx_salary_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate salary quartiles per employer."""
    return sketches.approx_salary_quantiles(_postings(spark, folder))


def approx_rolling_employers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct employer counts per category over a trailing 30-day window."""
    return sketches.approx_rolling_employers(Market.open(spark, folder))


def approx_frequent_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the titles that appear in at least 0.2% of postings, with estimated counts."""
    return sketches.approx_frequent_titles(_postings(spark, folder))


def competing_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Count other employers' offers open when each offer was posted, and those that paid more."""
    return competition.competing_offers(Market.open(spark, folder))
