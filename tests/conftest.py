from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import awkward
from tests.support.rows import write_dataset
from tillbook.sources.tables import Store


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        # AQE would otherwise coalesce tiny inputs into one partition and hide partition-boundary bugs.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Use a zone with DST transitions at midnight to verify that results are time zone independent.
        "spark.sql.session.timeZone": "America/Santiago",
        # Hundreds of tiny queries spend most of their time on code generation and plan descriptions.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.ui.retainedExecutions": "10",
        # Without Hadoop's native library, writing each checksum or marker file spawns a subprocess.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    """Dataset directory, parametrized over generated, hand-written edge-case and empty data."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session", params=["medium_dir", "awkward_dir", "empty_dir"])
def archive_dir(request) -> str:
    """Like `data_dir`, but with enough generated files to cover every workbook and CSV format."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")
