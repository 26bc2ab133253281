import os
from pathlib import Path

import pytest

from backboard.session import build_session
from tests.awkward import write_edge_case_tables, write_empty_tables
from tests.helpers import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "backboard-tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the realistic sample, edge-case and empty datasets."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-input code paths and use a session time zone with a fractional-hour UTC offset."""
    monkeypatch.setattr("backboard.operators.ordering.MIN_SLICE_ROWS", 4)
    monkeypatch.setattr("backboard.operators.ordering.SAMPLES_PER_SLICE", 2)
    monkeypatch.setattr("backboard.sources.layout.MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr("backboard.sources.bronze.FOLDERS_PER_SCAN", 4)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    ):
        yield
