"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallystar.questionnaire import REQUIRED_HEADERS
from tallystar.runtime import build_session
from tallystar.sources.warehouse import Warehouse
from tests.awkward import (
    HEADER,
    LINE,
    make_edge_case_tables,
    make_export_lines,
    write_landing_file,
    make_response,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def landing(tmp_path) -> Path:
    folder = tmp_path / "landing é+1"
    reordered_export = make_export_lines(
        [make_response(2, language_worked="Rust;Go")],
        [*reversed(REQUIRED_HEADERS), "Unused"],
    )
    # The malformed lines are synthetic test data.
    write_landing_file(
        folder,
        "raw-data/a b+c%.csv",
        ["\ufeff" + HEADER, LINE, LINE[:-9], "", HEADER],
        ending="\r\n",
    )
    write_landing_file(folder, "raw-data/deep/shuffled.csv", reordered_export)
    write_landing_file(
        folder, "raw-data/lacking.csv", [HEADER.replace("Age", "age"), LINE]
    )
    write_landing_file(folder, "raw-data/a.csv.tmp", [HEADER, LINE])
    write_landing_file(folder, "drafts/a.csv", [HEADER, LINE])
    return folder
