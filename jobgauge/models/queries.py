"""Model entry points with default settings. Each takes a session and a warehouse folder."""

from pyspark.sql import DataFrame, SparkSession

from jobgauge.analysis.market import Market
from jobgauge.models import (
    categories,
    forecast,
    interest,
    occupations,
    pay_index,
    pay_premiums,
    salaries,
    segments,
    waiting_times,
)
from jobgauge.sources.tables import open_tables, read_table


def predict_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a category for each held-out or uncategorized posting, and log the hit rate."""
    return categories.predict_categories(Market.open(spark, folder)).predictions


def estimate_salaries(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate pay for each posting that is held out or has no usable salary, and log the error."""
    return salaries.estimate_salaries(Market.open(spark, folder)).predictions


def low_interest_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each held-out posting's risk of too few applications, and log the ROC AUC."""
    return interest.low_interest_risk(Market.open(spark, folder)).predictions


def employer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group employers into five segments."""
    return segments.employer_segments(read_table(spark, folder, "job_posting"))


def employer_pay_premiums(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each employer's pay relative to others hiring for the same roles."""
    tables = open_tables(spark, folder, "job_posting", "job_category")
    return pay_premiums.employer_pay_premiums(
        tables["job_posting"], tables["job_category"]
    )


def like_for_like_pay_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each category's monthly pay index from roles advertised in multiple months."""
    return pay_index.like_for_like_pay_index(Market.open(spark, folder))


def forecast_category_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast weekly postings per category for the next four weeks, and backtest the last four."""
    return forecast.forecast_category_demand(Market.open(spark, folder))


def title_role_families(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize demand, pay and shortage per occupation extracted from the titles."""
    return occupations.title_role_families(Market.open(spark, folder))


def time_to_enough_applicants(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the share of postings with as many applications as vacancies, by category and age."""
    return waiting_times.time_to_enough_applicants(
        read_table(spark, folder, "job_updates")
    )
