import os
from pathlib import Path

import pytest

from blockwatt.session import session_settings, start_session
from tests.awkward import write_with_edge_case_rows

# The tests run thousands of tiny tasks, which don't benefit from large buffers or higher JIT tiers.
SMALL_TASK_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.broadcast.blockSize": "256k",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a non-UTC session, so every test checks that results are time zone independent."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": False,
        **SMALL_TASK_SETTINGS,
    }
    session = start_session("blockwatt tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Simulate large-table plans by disabling automatic broadcast joins and partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def sample_data() -> str:
    """Return the path to the medium sample dataset, the smallest with enough rows for training."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(sample_data, tmp_path_factory) -> str:
    """Return the path to a shuffled copy of the sample tables with synthetic edge-case rows added."""
    return write_with_edge_case_rows(
        Path(sample_data), tmp_path_factory.mktemp("awkward")
    )
