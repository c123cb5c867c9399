"""Shared fixtures: a Spark session and three campaign datasets to run jobs on."""

import os
from pathlib import Path

import pytest

from tests.campaigns import write_campaign, write_edge_case_campaign
from vouchercast.operators import skew
from vouchercast.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_campaign() -> str:
    """Six months of logs with realistic distributions, large enough to train a model on."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_campaign(tmp_path_factory) -> str:
    """Small logs in which nearly every row is an edge case."""
    return write_edge_case_campaign(tmp_path_factory.mktemp("odd_campaign"))


@pytest.fixture(scope="session")
def empty_campaign(tmp_path_factory) -> str:
    """A campaign in which every input table is empty."""
    return write_campaign(tmp_path_factory.mktemp("empty_campaign"))


@pytest.fixture
def eager_salting(monkeypatch):
    """Lower the salting threshold so that hot keys are salted even in small test tables."""
    monkeypatch.setattr(skew, "MIN_SHARD_ROWS", 5)
