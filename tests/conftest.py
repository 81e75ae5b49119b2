"""Shared fixtures for the Spark session and input data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import settings

from matchmart.session import build_session
from matchmart.sources.scratch import release_scratch
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables

settings.register_profile(
    "spark", deadline=None, max_examples=8, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    release_scratch()


def sample_dir(scale_factor: str) -> str:
    """Return the directory of the sample tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Directory of the smallest set of sample tables."""
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Directory of sample tables large enough to measure model accuracy."""
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of edge-case tables with frequent nulls, duplicates, ties and collisions."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory in which every raw table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))
