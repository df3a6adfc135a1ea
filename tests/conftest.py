"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

from functools import partial

import pytest

from kerbside.session import build_session
from kerbside.warehouse.setup import init_warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # A zone with daylight saving exposes timestamps converted through the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry a failed task once to mimic task retries on a cluster.
    return build_session("local[*,2]", settings)


@pytest.fixture
def warehouse(spark, tmp_path):
    return init_warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes input tables from lists of rows and returns their directory."""
    return partial(write_tables, tmp_path / "tables")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
