"""Compare each query with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from jobgauge.definitions import load_definition, has_definition
from jobgauge.named_queries import NAMED_QUERIES
from tests.comparing import assert_matches_sql

DEFINED_QUERIES = [name for name in NAMED_QUERIES if has_definition(name)]


def check(spark, folder: str, name: str) -> None:
    result = NAMED_QUERIES[name](spark, folder)
    if has_definition(name):
        assert_matches_sql(result, load_definition(name), folder)
    else:
        result.collect()


class ConcurrentChecks:
    """Run a class's selected checks concurrently, since no single check saturates the machine."""

    @pytest.fixture(scope="class")
    @staticmethod
    def outcomes(request):
        spark, folder = map(request.getfixturevalue, request.cls.setting)
        names = [
            i.callspec.params["name"]
            for i in request.session.items
            if i.cls is request.cls
        ]
        pool = ThreadPoolExecutor(max_workers=4)
        yield {name: pool.submit(check, spark, folder, name) for name in names}
        pool.shutdown(cancel_futures=True)


class TestSampleTables(ConcurrentChecks):
    setting = ("spark", "sample_folder")

    @pytest.mark.parametrize("name", DEFINED_QUERIES)
    def test_matches_definition(self, outcomes, name):
        outcomes[name].result()


class TestAwkwardTablesWithShuffledAndSaltedJoins(ConcurrentChecks):
    setting = ("spark_at_scale", "awkward_folder")

    @pytest.mark.parametrize("name", NAMED_QUERIES)
    def test_runs_and_matches_definition(self, outcomes, name):
        outcomes[name].result()


class TestEmptyTables(ConcurrentChecks):
    setting = ("spark", "empty_folder")

    @pytest.mark.parametrize("name", NAMED_QUERIES)
    def test_runs_and_matches_definition(self, outcomes, name):
        outcomes[name].result()
