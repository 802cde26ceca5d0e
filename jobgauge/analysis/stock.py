"""Daily counts of open postings and vacancies per category.

Postings are never exploded into one row per day. Each emits a positive delta when it opens and a
negative one when it closes, and the counts are running totals of the net deltas per category and
day. Dates are represented as epoch days, and periods are half-open intervals ``[opens, closes)``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    explode,
    expr,
    greatest,
    lead,
    least,
    sequence,
    unix_date,
)

from jobgauge.analysis.market import Market
from jobgauge.schema import CATEGORY_NAME, POSTING_ID


def _open_periods(postings: DataFrame) -> DataFrame:
    """Return the distinct open periods for each posting ID.

    ``uncovered`` is the first day that doesn't overlap an earlier period of the same ID, or
    ``closes`` if the whole period overlaps.
    """
    preceding_window = (
        Window.partitionBy(POSTING_ID)
        .orderBy("opens", "closes")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_previous_close = F.max("closes").over(preceding_window)
    return (
        postings.where("new_posting_date <= expiry_date")
        .groupBy(
            POSTING_ID,
            expr("unix_date(new_posting_date) AS opens"),
            expr("unix_date(expiry_date) + 1 AS closes"),
        )
        .agg(expr("coalesce(sum(number_of_vacancies), 0) AS vacancies"))
        .withColumn("uncovered", least("closes", greatest("opens", max_previous_close)))
    )


def _daily_changes(market: Market) -> DataFrame:
    """Return the net change in open ``postings`` and ``vacancies`` per category and day."""
    deltas_expr = """stack(3,
        opens, 0, vacancies,
        uncovered, 1, 0L,
        closes, -1, -vacancies
    ) AS (day, postings, vacancies)"""
    return (
        market.links.attach_to_ids(_open_periods(market.postings))
        # Two links to the same category name count twice for vacancies, but once for postings.
        .groupBy(POSTING_ID, CATEGORY_NAME, "opens", "uncovered", "closes")
        .agg(F.sum("vacancies").alias("vacancies"))
        .selectExpr(CATEGORY_NAME, deltas_expr)
        .groupBy(CATEGORY_NAME, "day")
        .agg(F.sum("postings").alias("postings"), F.sum("vacancies").alias("vacancies"))
    )


def open_vacancies_by_day(market: Market) -> DataFrame:
    """Count open postings and vacancies per category and day, up to the latest posting date.

    A posting is open from its posting date through its expiry date, inclusive. Days on which a
    category has no open postings are omitted.
    """
    last_day = market.postings.select(unix_date(F.max("new_posting_date"))).scalar()
    category_window = Window.partitionBy(CATEGORY_NAME).orderBy("day")
    running_totals = _daily_changes(market).select(
        CATEGORY_NAME,
        "day",
        least(lead("day").over(category_window) - 1, last_day).alias("through"),
        F.sum("postings").over(category_window).alias("open_postings"),
        F.sum("vacancies").over(category_window).alias("open_vacancies"),
    )
    return (
        running_totals.where("open_postings > 0 AND day <= through")
        .withColumn("day", explode(sequence("day", "through")))
        .withColumn("open_day", date_from_unix_date("day"))
        .select(CATEGORY_NAME, "open_day", "open_postings", "open_vacancies")
    )
