from __future__ import annotations

import os
import re

import pytest

from eventpulse.operators.skew import HOT_KEY_ROWS_CONF
from eventpulse.session import LOCAL_DISK_CONF, build_session
from eventpulse.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_data
from tests.support import DataFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            **LOCAL_DISK_CONF,
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Low enough for the skewed keys in small tables to be treated as hot keys.
            HOT_KEY_ROWS_CONF: "100",
            # This zone has a half-hour offset and a DST transition within the sample week, so
            # any result that depends on the session time zone fails here.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to sample tables small enough for fast tests."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Return the path to sample tables large enough to evaluate estimates and models."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return the path to small tables with ties, boundary values, nulls and a hot key."""
    return write_edge_case_data(DataFolder(tmp_path_factory.mktemp("awkward")), seed=7)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return the path to a data folder in which every table is empty."""
    return DataFolder(tmp_path_factory.mktemp("empty")).path


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(tmp_path) -> DataFolder:
    """Return a data folder for the test to populate."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan as text."""

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def shuffled_rows(plan_of):
    """Return a function that executes a DataFrame and reports the row count of each shuffle."""

    def count_shuffled_rows(df):
        df.collect()
        row_counts = re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan_of(df))
        assert row_counts
        return [float(count) for count in row_counts]

    return count_shuffled_rows


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)
