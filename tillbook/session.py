"""Spark session creation, configuration and concurrency helpers. Every job also accepts an existing session."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    # Joins skewed by a hot customer or product key rely on AQE to split the skewed partition.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_SMALL_TASK_BYTES = 16 * 2**20
_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and cluster size come from `spark-submit`."""
    return (
        SparkSession.builder.appName("tillbook")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_size_setting_bytes(spark: SparkSession, name: str) -> int:
    """Return a size setting, such as `10MB`, in bytes."""
    number, unit = re.match(
        r"(-?\d+)([kmgtp]?)", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily use smaller partitions, for rows that are much larger in memory than on disk.

    By default, Spark's input partitions grow up to 128 MB. This caps file splits and the target size of coalesced
    shuffle partitions at 16 MB, keeping any lower session setting. Tasks read whole row groups, so the same cap
    applies to the row groups of Parquet files written in this context.
    """
    overrides = {
        name: str(_SMALL_TASK_BYTES)
        for name in _TASK_SIZE_SETTINGS
        if get_size_setting_bytes(spark, name) > _SMALL_TASK_BYTES
    }
    row_group_size = spark.conf.get("parquet.block.size", None)
    if row_group_size is None or int(row_group_size) > _SMALL_TASK_BYTES:
        overrides["parquet.block.size"] = str(_SMALL_TASK_BYTES)
    with configured(spark, overrides):
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently. Wait for all to finish, then return their results or raise."""
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, with_session(action)) for action in actions
        ]
    return [future.result() for future in futures]
