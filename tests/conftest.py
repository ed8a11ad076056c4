"""Shared fixtures: the Spark session and the dataset directories used by query tests."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_farm import write_farm
from tidelake.session import build_session

pytest.register_assert_rewrite("tests.support")

_JAVA_OPTIONS = [
    # The optimizing JIT compiler costs more time than it saves on thousands of tiny queries.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=1g",
    "-XX:+UseParallelGC",
    # Without its native library, Hadoop starts a process for every file that it creates.
    *["-Djdk.lang.Process.launchMechanism=vfork"] * (sys.platform == "linux"),
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tidelake-tests",
        local_cores=4,
        settings={
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[4,2]",
            "spark.checkpoint.dir": str(spark_dir / "shared"),
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(_JAVA_OPTIONS),
            # Results must not depend on the session time zone, so test with one that observes DST.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample farm at scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample tables", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def farms(sample_data, tmp_path_factory) -> list[str]:
    """Return the paths of the smallest sample, an edge-case dataset and an empty dataset."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_farm(edge_case_dir, size=300)
    write_farm(empty_dir, size=0)
    return [str(path) for path in (sample_data / "sf0.001", edge_case_dir, empty_dir)]
