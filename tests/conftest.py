"""Shared pytest fixtures."""

import os
import uuid
from pathlib import Path

import pytest

from lessontrail.session import build_session
from lessontrail.sources.store import FolderStore
from tests.awkward import write_edge_case_snapshot
from tests.support import get_physical_plan, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone far from the site's to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample snapshots."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_edge_case_snapshot(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path):
    return FolderStore(spark, str(tmp_path / "store"))


@pytest.fixture
def database(spark, tmp_path):
    """Return the JDBC URL of a per-test in-memory Derby database, which opens no port."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written during the test."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def capture_plan(df):
        plans.append(get_physical_plan(df.select("*")))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan))
    return plans


@pytest.fixture
def rows_read(spark):
    """Return a function that runs a job and counts the rows its tasks read from storage."""
    sc = spark.sparkContext
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()

    def count_rows_read(job, *args):
        tag = uuid.uuid4().hex
        sc.addJobTag(tag)
        try:
            job(*args)
        finally:
            sc.removeJobTag(tag)
        jvm_sc.listenerBus().waitUntilEmpty()
        job_infos = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
        stages = filter(
            tracker.getStageInfo,
            {stage for info in job_infos for stage in info.stageIds},
        )
        return sum(
            jvm_sc.statusStore().lastStageAttempt(stage).inputRecords()
            for stage in stages
        )

    return count_rows_read
