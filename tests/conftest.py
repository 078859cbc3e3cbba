import os
from pathlib import Path

import pytest

from ledgerlake.operators.ordered import HOT_ROWS_SETTING
from ledgerlake.session import build_session, settings
from ledgerlake.sources.pieces import PIECE_BYTES_SETTING
from ledgerlake.warehouse.store import Warehouse
from tests.awkward import write_edge_case_snapshot
from tests.support import write_snapshot

# The test data is too small to benefit from the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session in a time zone with DST, which must not affect any result. Failed tasks are retried once."""
    work_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Stockholm",
            "spark.sql.warehouse.dir": str(work_dir / "catalog"),
            "spark.checkpoint.dir": str(work_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """A snapshot of realistic data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the snapshot sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """A small snapshot of edge cases: mostly ties, nulls, boundary values and unusual strings."""
    return write_edge_case_snapshot(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def snapshot(request, spark):
    """Each of the two snapshots. The edge-case one uses low thresholds so even small groups and files are split."""
    low_split_thresholds = {HOT_ROWS_SETTING: "5", PIECE_BYTES_SETTING: "256"}
    with settings(spark, low_split_thresholds if request.param == "awkward" else {}):
        yield request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def landing(tmp_path) -> Path:
    folder = tmp_path / "landing zone"
    folder.mkdir()
    return folder
