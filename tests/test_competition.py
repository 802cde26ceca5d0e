"""Tests for the shuffle cost of counting competing offers."""

from jobgauge.analysis.competition import competing_offers
from jobgauge.analysis.market import Market
from tests.samples import table


def test_shuffles_one_row_per_offer_instead_of_per_change_event(spark, shuffled_by):
    postings = spark.range(60_000).selectExpr(
        "string(id) AS job_post_id",
        "id % 997 AS company_id",
        "int(id % 7) AS minimum_years_experience",
        "1 AS number_of_vacancies",
        "CAST(1000 + pmod(hash(id), 900000) / 100 AS decimal(12, 2)) AS average_salary",
        "DATE '2023-01-01' + int(id % 400) AS new_posting_date",
        "DATE '2023-01-31' + int(id % 400) AS expiry_date",
    )
    tables = {
        "job_posting": postings,
        "job_category": postings.selectExpr("job_post_id", "1L AS category_id"),
        "category": table(spark, "category", [(1, "Law")]),
    }
    offers, shuffle_bytes = shuffled_by(lambda: competing_offers(Market.of(tables)))
    assert offers.count() == 60_000
    assert 0 < shuffle_bytes < 250 * 60_000
