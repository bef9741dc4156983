"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from skyledger import Warehouse, build_session
from tests.odd_tables import generate_edge_case_rows, write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a SparkSession in a time zone with daylight saving time, to catch time-zone-dependent results."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Zurich",
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dirs(
    spark: SparkSession, sample_data: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Return the directories of two complete datasets: sample data ('sample') and generated edge cases ('odd')."""
    edge_case_dir = write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_rows(seed=1)
    )
    return {"sample": str(sample_data / "sf0.01"), "odd": edge_case_dir}


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
