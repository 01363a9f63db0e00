"""Scratch storage in the cluster's shared folder, where results survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillbook.files import ManagedFolder, literal, qualify_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs all its tasks in the driver JVM."""
    return spark.conf.get("spark.master").partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in `spark.checkpoint.dir`. Only a local session may omit it."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
        folder = sc.getCheckpointDir()
    return qualify_path(spark, folder)


def create_run_folder(spark: SparkSession, label: str) -> str:
    """Create an empty output folder for one run and return its URI."""
    return ManagedFolder(get_shared_folder(spark), f"tillbook-{label}").uri


@cache
def _intermediate_folder(parent: str) -> str:
    folder = ManagedFolder(parent, "tillbook-intermediate")
    atexit.register(folder.discard)
    return folder.uri


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized within the context on exit, so long-running jobs do not accumulate files."""
    folder = ManagedFolder(get_shared_folder(spark), "tillbook-step")
    token = _step_folder.set(folder.uri)
    try:
        yield
    finally:
        _step_folder.reset(token)
        folder.discard()


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics. The
    table is deleted when the process or the enclosing `short_lived` block exits. The `partition_by` column
    becomes the last column, and filters on it benefit from partition pruning.
    """
    spark = df.sparkSession
    path = f"{_step_folder.get() or _intermediate_folder(get_shared_folder(spark))}/{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(literal(path))
