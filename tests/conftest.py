"""Shared fixtures: a local SparkSession, test data directories and an empty lake."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shoplake import Lake, build_session
from tests.support.builders import create_lake
from tests.support.odd_export import build_edge_case_tables, write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local SparkSession that retries failed tasks once, to mimic a cluster."""
    work_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-Xms2g -XX:ReservedCodeCacheSize=512m",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.sql.ui.explainMode": "simple",
            "spark.checkpoint.dir": str(work_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return export directories keyed by scale factor, plus `odd` (edge cases) and `empty`."""
    data_root = Path(os.environ["TEST_DATA_DIR"])
    return {
        **{scale: str(data_root / scale) for scale in ("sf0.001", "sf0.01", "sf0.1")},
        "odd": write_export(tmp_path_factory.mktemp("odd"), build_edge_case_tables()),
        "empty": write_export(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def lake(tmp_path: Path) -> Lake:
    return create_lake(tmp_path)
