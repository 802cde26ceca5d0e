"""Shared fixtures for Spark sessions and test data."""

import os
import uuid
from pathlib import Path

import pytest

from jobgauge.operators import joins
from jobgauge.session import get_session
from tests.awkward_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Small memory pages and fast JIT compilation suit many short queries on small inputs.
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path to the sample tables: 14,000 stored postings and corresponding exports."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory) -> str:
    return write_tables(generate_edge_case_tables(), tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory) -> str:
    return write_tables({}, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shuffled_by(spark):
    """Provide a function that runs a job and returns its result and shuffle bytes written."""
    context = spark.sparkContext._jsc.sc()

    def get_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    def run(job) -> tuple:
        bytes_before = get_shuffle_bytes()
        return job(), get_shuffle_bytes() - bytes_before

    return run


@pytest.fixture
def rows_read_by(spark):
    """Provide a function that runs a job and returns its result and file input row count."""
    context = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def run(job) -> tuple:
        group_id = uuid.uuid4().hex
        context.setLocalProperty("spark.jobGroup.id", group_id)
        try:
            result = job()
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        context._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
        stages = {stage for info in jobs for stage in info.stageIds}
        store = context._jsc.sc().statusStore()
        return result, sum(
            store.lastStageAttempt(stage).inputRecords() for stage in stages
        )

    return run


@pytest.fixture(scope="class")
def spark_at_scale(spark):
    """Provide a session that plans for large tables: broadcasts disabled and hot keys salted."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.crossJoin.enabled", "false")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "TINY_TABLE_BYTES", -1)
        patch.setattr(joins, "HOT_ROWS", 50)
        patch.setattr(joins, "SAMPLE_FRACTION", 0.5)
        yield session
