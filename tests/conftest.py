from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cobuy.session import build_session
from tests.support import LARGE_DATA_SETTINGS, settings

JVM_OPTIONS = "-Xms2g -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "cobuy-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=["small_data_plans", "large_data_plans"])
def either_plan(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with the default thresholds, then with low ones that force large-data plans."""
    with settings(
        spark, LARGE_DATA_SETTINGS if request.param == "large_data_plans" else {}
    ):
        yield
