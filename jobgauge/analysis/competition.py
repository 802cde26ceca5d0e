"""Compare each offer with the competing offers open to its applicants on its posting date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobgauge.analysis.market import Market
from jobgauge.analysis.selection import USABLE_SALARY
from jobgauge.operators.dominance import dominance_sums
from jobgauge.operators.joins import left_join_each, lookup_join
from jobgauge.schema import CATEGORY_NAME, POSTING_ID
from jobgauge.sources.scratch import materialize, materialized

# Number of posting days per period. An offer is replicated to every period in which it is open.
PERIOD_DAYS = 128
# Sentinel day for an offer posted in an earlier period.
_EARLIER = -1

_YEARS = "minimum_years_experience"
_SALARY = "average_salary"
_OUTPUT_COLUMNS = ("company_id", "new_posting_date", _YEARS, _SALARY)
_IS_OFFER = (
    f"company_id IS NOT NULL AND {_YEARS} IS NOT NULL AND expiry_date >= new_posting_date"
    f" AND {USABLE_SALARY}"
)
_COUNTS = {
    "open_offers": "all_offers",
    "better_paid_offers": "greater_offers",
    "better_paid_vacancies": "greater_vacancies",
}
# Competing offers are the market total minus the employer's own offers.
_SCOPES = {"own": ["company_id"], "market": []}


def _get_offers(market: Market) -> DataFrame:
    """Return one row per offer and category, with its ``first`` and ``last`` day index.

    Only days with a new posting advance the index, so a mistyped year can't inflate the duration.
    """
    postings = market.postings.where(_IS_OFFER)
    days = postings.selectExpr(
        "stack(2, new_posting_date, 1, expiry_date, 0) AS (day, opens)"
    )
    day_index = F.sum(F.max("opens")).over(Window.orderBy("day"))
    calendar = materialize(days.groupBy("day").agg(day_index.alias("number")))
    bounds = {"new_posting_date": "first", "expiry_date": "last"}
    dated = left_join_each(
        postings, {key: calendar.toDF(key, col) for key, col in bounds.items()}
    )
    return lookup_join(dated, market.links.name_sets(), POSTING_ID).selectExpr(
        POSTING_ID,
        f"explode(names) AS {CATEGORY_NAME}",
        *_OUTPUT_COLUMNS,
        *bounds.values(),
        "bigint(coalesce(number_of_vacancies, 0)) AS vacancies",
    )


def _explode_periods(offers: DataFrame) -> DataFrame:
    """Explode each offer into one row per ``period`` in which it is open.

    ``day`` and ``until`` are its start and end offsets. ``until`` is null if it ends in a later period.
    """
    periods_sql = f"sequence(first DIV {PERIOD_DAYS}, last DIV {PERIOD_DAYS})"
    return offers.selectExpr("*", f"explode({periods_sql}) AS period").selectExpr(
        "* EXCEPT (first, last)",
        f"IF(first DIV {PERIOD_DAYS} = period, first % {PERIOD_DAYS}, {_EARLIER}) AS day",
        f"IF(last DIV {PERIOD_DAYS} = period, last % {PERIOD_DAYS}, NULL) AS until",
        "1 AS offers",
    )


@materialized
def competing_offers(market: Market) -> DataFrame:
    """For each offer and category, count other employers' offers open on its posting date.

    An offer is a posting row with an employer, years of experience, a usable salary and an
    inclusive date range. ``open_offers`` counts competitors that require at most its experience.
    Those that pay strictly more are ``better_paid_offers``, with ``better_paid_vacancies`` openings.
    Duplicate rows are preserved and counted separately. All three counts are exact.
    """
    result = offers = _explode_periods(materialize(_get_offers(market)))
    axes = ["day", _YEARS]
    value_cols = ["offers", "vacancies"]
    for scope, scope_cols in _SCOPES.items():
        keys = ["period", CATEGORY_NAME, *scope_cols]
        sums = dominance_sums(
            result, axes, _SALARY, value_cols, keys, "until", outline=offers
        )
        renames = {total: f"{scope}_{total}" for total in _COUNTS.values()}
        result = sums.withColumnsRenamed(renames).drop("all_vacancies")
    count_exprs = (
        f"market_{total} - own_{total} AS {name}" for name, total in _COUNTS.items()
    )
    first_period_offers = result.where(F.col("day") != _EARLIER)
    return first_period_offers.selectExpr(
        POSTING_ID, CATEGORY_NAME, *_OUTPUT_COLUMNS, *count_exprs
    )
