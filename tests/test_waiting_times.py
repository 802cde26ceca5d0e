"""Test waiting-time curves against a worked example and the likelihood of a dense EM fit."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from jobgauge.models.waiting_times import time_to_enough_applicants
from tests.samples import cell, table, tuples


def posting_snapshot(
    posting_id: str, age: int, applications: int | None, *category_ids: int, **overrides
) -> dict:
    return {
        "id": posting_id,
        "exported_at": datetime(2024, 7, 1, 23) + timedelta(age),
        "metadata_originalpostingdate": "2024-07-01",
        "vacancies": "2",
        "applications": None if applications is None else str(applications),
        "categories": cell(*((category_id, "Any") for category_id in category_ids)),
        **overrides,
    }


def test_curves_match_worked_example(spark):
    rows = [
        # The application count decreases, and the category appears only in a later snapshot.
        *(posting_snapshot("a", age, count) for age, count in [(2, 1), (5, 2), (7, 0)]),
        posting_snapshot("a", 9, 3, 1, 1),
        *[posting_snapshot("b", 5, 2, 1, 2), posting_snapshot("b", 5, 0, 1)] * 2,
        posting_snapshot("c", 8, 1, 1),
        posting_snapshot("d", 8, 0, 1),
        posting_snapshot("d", 20, 9, 1),
        posting_snapshot("unusable", -1, 5, 3),
        posting_snapshot("unusable", 1, None, 3),
        posting_snapshot("unusable", 1, 5, 3, vacancies="0"),
        posting_snapshot("unusable", 1, 5, 3, exported_at=None),
        posting_snapshot(None, 1, 5, 3),
    ]
    actual = tuples(time_to_enough_applicants(table(spark, "job_updates", rows)))
    expected_counts = [
        (1, 2, 4, 0),
        (1, 5, 4, 2),
        (1, 8, 4, 0),
        (1, 20, 4, 1),
        (2, 5, 1, 1),
    ]
    assert [row[:4] for row in actual] == expected_counts
    assert [row[4] for row in actual] == pytest.approx([0, 0.5, 0.5, 1, 1], abs=1e-3)


def test_fitted_curves_maximize_likelihood_within_tolerance(spark):
    rng = random.Random(0)
    rows = []
    intervals_by_category = defaultdict(list)
    for posting_id in range(900):
        category, wait = posting_id % 2, rng.expovariate(
            1 / (8 + 20 * (posting_id % 2))
        )
        ages = rng.sample(range(40), rng.randrange(1, 4))
        rows += [
            posting_snapshot(str(posting_id), age, 2 * (age >= wait), category)
            for age in ages
        ]
        low = max((age for age in ages if age < wait), default=-1)
        intervals_by_category[category].append(
            (low, min((age for age in ages if age >= wait), default=40))
        )
    actual = tuples(time_to_enough_applicants(table(spark, "job_updates", rows)))

    for category, intervals in intervals_by_category.items():
        cdf = (
            {-1: 0} | {row[1]: row[4] for row in actual if row[0] == category} | {40: 1}
        )
        assert list(cdf.values()) == sorted(cdf.values())
        in_interval = np.array(
            [[low < age <= high for age in range(41)] for low, high in intervals], float
        )
        pmf = np.full(41, 1 / 41)
        for _ in range(20_000):
            pmf *= (1 / (in_interval @ pmf)) @ in_interval / len(intervals)
        mean_log_likelihood = np.mean(
            [np.log(cdf[high] - cdf[low]) for low, high in intervals]
        )
        assert mean_log_likelihood >= np.log(in_interval @ pmf).mean() - 2e-4
        assert cdf[14] == pytest.approx(1 - np.exp(-14 / (8 + 20 * category)), abs=0.1)
