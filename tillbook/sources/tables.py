"""Parquet tables with safe, idempotent overwrite, append and partition overwrite."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Collection
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, lit, pmod
from pyspark.sql.types import StructField, StructType

from tillbook import files
from tillbook.frames import create_empty_df, create_small_df, union_all
from tillbook.functions.conversion import coerce
from tillbook.operators.ordering import row_salt
from tillbook.operators.star import Star
from tillbook.schema import TABLES, TEXT, TableSpec
from tillbook.scratch import create_run_folder
from tillbook.sources.published import PublishedFolder

NULL_PARTITION = "none"
_DEFAULT_PARTITION = "all"

TARGET_FILE_BYTES = 128 * 2**20
RANGE_BITS = 22


class LoadId(NamedTuple):
    """Idempotency key for a write. Numbers must be strictly increasing within a source."""

    source: str
    number: int = 0


def partition_by_id_range(key: str, bits: int = RANGE_BITS) -> str:
    """Return a partition expression for ranges of 2**bits consecutive ids, by default about one file each.

    A merge then rewrites only the ranges containing its ids, regardless of table size. This suits
    sequential ids; sparse ids need more bits.
    """
    return f"shiftright({key}, {bits})"


def choose_range_bits(row_count: int) -> int:
    """Choose the id range width in bits. Small tables get narrower ranges so they still write in parallel."""
    return min(max((row_count // 64).bit_length(), 16), RANGE_BITS)


def _partition_value(partition_by: str | None) -> Column:
    if partition_by is None:
        return lit(_DEFAULT_PARTITION)
    return coalesce(expr(partition_by).cast("string"), lit(NULL_PARTITION))


def _file_schema(schema: StructType) -> StructType:
    """Return the physical schema, prefixing names with their position if any are empty or ambiguous to Spark."""
    if len({name.lower() for name in schema.names if name}) == len(schema):
        return schema
    return StructType(
        [
            StructField(f"{i}_{field.name}", field.dataType)
            for i, field in enumerate(schema)
        ]
    )


def _write_files(
    df: DataFrame, uri: str, partition_by: str | None, rebalance: bool
) -> tuple[int, dict[str, str]]:
    """Write `df` to an empty folder and return the row count and each partition's relative path."""
    df = df.toDF(*_file_schema(df.schema).names)
    if partition_by:
        df = df.withColumn("partition", _partition_value(partition_by))
        # Rebalancing coalesces a small partition into one file and splits a skewed one across tasks.
        df = df.hint("rebalance", "partition") if rebalance else df
    observation = Observation()
    writer = df.observe(observation, count("*").alias("rows")).write
    writer.parquet(
        uri, mode="append", partitionBy="partition" if partition_by else None
    )
    row_count = observation.get["rows"]
    if partition_by:
        return row_count, {
            unquote(name.partition("=")[2]): f"/{name}"
            for name in files.list_folder(uri)
        }
    return row_count, {_DEFAULT_PARTITION: ""} if row_count else {}


class Table(PublishedFolder):
    """A Parquet table in a published folder.

    `schema` lets the table be read before its first write. `partition_by` is a SQL expression giving
    each row's partition value; it takes effect when the table is first written or overwritten, and
    persists until an overwrite changes the schema. Every write returns the number of rows written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
    ):
        super().__init__(spark, path)
        self._schema = schema
        self._partition_by = partition_by

    @property
    def partition_by(self) -> str | None:
        manifest = self.record()
        return manifest["partition_by"] if manifest else self._partition_by

    @property
    def partition_of_row(self) -> Column:
        return _partition_value(self.partition_by)

    def is_ranged_by(self, key: str) -> bool:
        """Return whether the table uses `partition_by_id_range` on `key`, so each id maps to one partition."""
        return bool(re.fullmatch(rf"shiftright\({key}, \d+\)", self.partition_by or ""))

    def partitions(self) -> dict[str, list[str]]:
        """Return the current data folders of each partition."""
        stored = (self.record() or {}).get("partitions", {})
        return {
            value: [f"{self.uri}/{name}" for name in names]
            for value, names in stored.items()
        }

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that `df` would be written to."""
        if self.partition_by is None:
            return {_DEFAULT_PARTITION}
        return {
            value for (value,) in df.select(self.partition_of_row).distinct().collect()
        }

    @property
    def last_load(self) -> LoadId | None:
        """The load id of the latest write, if it had one."""
        load_id = (self.record() or {}).get("load")
        return load_id and LoadId(*load_id)

    def has(self, load_id: LoadId) -> bool:
        """Return whether this load, or a later one from the same source, has been published."""
        return (self.record() or {}).get("loads", {}).get(
            load_id.source, -1
        ) >= load_id.number

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of all or selected partitions. Later writes do not affect the returned DataFrame."""
        manifest = self.record()
        if manifest is None:
            if self._schema is None:
                raise FileNotFoundError(f"no table has been published in {self.uri}")
            return create_empty_df(self.spark, self._schema)
        selected = (
            names
            for key, names in manifest["partitions"].items()
            if partitions is None or key in partitions
        )
        return self._read_folders(
            manifest, [name for names in selected for name in names]
        )

    def _read_folders(self, manifest: dict, folder_names: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        if not folder_names:
            return create_empty_df(self.spark, schema)
        paths = [files.literal(f"{self.uri}/{name}") for name in folder_names]
        return (
            self.spark.read.schema(_file_schema(schema))
            .parquet(*paths)
            .toDF(*schema.names)
        )

    def _file_sizes(self, folder_name: str) -> list[int]:
        return [
            entry.size
            for entry in files.list_folder(f"{self.uri}/{folder_name}").values()
        ]

    def file_sizes(self) -> dict[str, list[int]]:
        """Return the size in bytes of each current data file, by partition."""
        stored = (self.record() or {}).get("partitions", {})
        return {
            value: [size for name in names for size in self._file_sizes(name)]
            for value, names in stored.items()
        }

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that `df` would be written to."""
        return self.read(self.partitions_of(df) if self.partitions() else ())

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists:
            with self.draft() as draft:
                schema = self._schema.jsonValue()
                draft.record = {
                    "schema": schema,
                    "partition_by": self._partition_by,
                    "partitions": {},
                    "loads": {},
                }

    def replace(
        self,
        df: DataFrame,
        load_id: LoadId | None = None,
        keep_if_empty: bool = False,
        rebalance: bool = True,
    ) -> int:
        """Overwrite the table's data and schema. Without `rebalance`, rows are not shuffled before writing."""
        partition_by = self._partition_by or self.partition_by
        if (
            partition_by != self._partition_by
            and self.read(partitions=()).dtypes != df.dtypes
        ):
            partition_by = None
        return self._write(
            df,
            partition_by,
            lambda partition, folder: False,
            load_id,
            keep_if_empty,
            rebalance,
        )

    def append(self, df: DataFrame, load_id: LoadId | None = None) -> int:
        """Append `df` without rewriting existing files."""
        return self._write(
            self._conformed(df),
            self.partition_by,
            lambda partition, folder: True,
            load_id,
        )

    def replace_partitions(
        self, partitions: Collection[str], df: DataFrame, load_id: LoadId | None = None
    ) -> int:
        """Drop the given partitions and append `df` without rewriting the files of other partitions."""
        return self._write(
            self._conformed(df),
            self.partition_by,
            lambda partition, folder: partition not in partitions,
            load_id,
        )

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> int:
        """Compact small files left by appends into files of about `file_bytes`. Return the rewritten row count.

        A folder's files are small if they average under half that size. A partition's small files are merged
        if there are more than their total size requires. Other files are untouched, and replaced ones become
        `superseded`. Merged files may still be small, so compaction repeats until nothing is left to merge.
        """
        return (
            sum(iter(partial(self._merge_small_files, file_bytes), 0))
            if self.exists
            else 0
        )

    def _merge_small_files(self, file_bytes: int) -> int:
        manifest = self.record()
        to_compact = set()
        plan = []
        num_tasks = 0
        for value, names in manifest["partitions"].items():
            by_folder = {name: self._file_sizes(name) for name in names}
            by_folder = {
                name: sizes
                for name, sizes in by_folder.items()
                if 2 * sum(sizes) < file_bytes * len(sizes)
            }
            total_bytes = sum(map(sum, by_folder.values()))
            file_count = sum(map(len, by_folder.values()))
            if file_count > math.ceil(2 * total_bytes / file_bytes):
                to_compact.update(by_folder)
                plan.append((value, num_tasks, math.ceil(total_bytes / file_bytes)))
                num_tasks += plan[-1][-1]
        if not plan:
            return 0
        df = self._dealt(
            self._read_folders(manifest, sorted(to_compact)), plan, num_tasks
        )
        return self._write(
            df,
            self.partition_by,
            lambda _, folder: folder not in to_compact,
            None,
            rebalance=False,
        )

    def _dealt(
        self, df: DataFrame, plan: list[tuple[str, int, int]], num_tasks: int
    ) -> DataFrame:
        """Repartition `df`, salting rows across the (partition, first task, task count) ranges in `plan`."""
        original_names = df.columns
        physical_df = df.toDF(*_file_schema(df.schema).names)
        columns = [f"`{name.replace('`', '``')}`" for name in physical_df.columns]
        plan_df = create_small_df(
            self.spark, plan, "partition string, first_task int, task_count int"
        )
        task_id = col("first_task") + pmod(row_salt(*columns), col("task_count"))
        return (
            physical_df.withColumn("partition", self.partition_of_row)
            .join(plan_df, "partition")
            .select(*columns, task_id.cast("int").alias("partition"))
            .repartitionById(num_tasks, "partition")
            .drop("partition")
            .toDF(*original_names)
        )

    def superseded(self) -> list[str]:
        """Return the subfolders with no current data. They are safe to delete while no job uses the table."""
        current = {
            path[len(self.uri) + 1 :].split("/")[0]
            for paths in self.partitions().values()
            for path in paths
        }
        return [
            f"{self.uri}/{name}"
            for name in sorted(files.list_folder(self.uri).keys() - current)
        ]

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Align `df` to the stored column order. It may add columns or omit some (filled with null), but not both."""
        manifest = self.record()
        if manifest is None:
            return df
        stored_schema = StructType.fromJson(manifest["schema"])
        existing, incoming = (
            [field.simpleString() for field in schema]
            for schema in (stored_schema, df.schema)
        )
        if not (set(existing) <= set(incoming) or set(incoming) <= set(existing)):
            raise ValueError(f"{self.uri} holds {existing}, not {incoming}")
        return (
            df
            if existing == incoming
            else union_all([create_empty_df(self.spark, stored_schema), df])
        )

    def _write(
        self,
        df: DataFrame,
        partition_by: str | None,
        should_retain: Callable[[str, str], bool],
        load_id: LoadId | None,
        keep_if_empty: bool = False,
        rebalance: bool = True,
    ) -> int:
        if load_id and self.has(load_id):
            return 0
        with self.draft() as draft:
            row_count, written_paths = _write_files(
                df, draft.uri, partition_by, rebalance
            )
            if row_count or not keep_if_empty:
                previous = draft.previous or {"partitions": {}, "loads": {}}
                partitions = {
                    value: retained
                    for value, names in previous["partitions"].items()
                    if (
                        retained := [
                            name for name in names if should_retain(value, name)
                        ]
                    )
                }
                for value, path in written_paths.items():
                    partitions.setdefault(value, []).append(draft.name + path)
                draft.record = {
                    "schema": df.schema.jsonValue(),
                    "partition_by": partition_by,
                    "partitions": partitions,
                    "load": load_id,
                    "loads": previous["loads"]
                    | ({load_id.source: load_id.number} if load_id else {}),
                }
        return row_count


def conform_to_schema(
    df: DataFrame, spec: TableSpec, keep_extra: bool = False
) -> DataFrame:
    """Select and cast a table's declared columns, followed by any undeclared columns if `keep_extra` is set."""
    # Inferred names may differ only in case, so reference columns by position.
    by_name = {
        field.name: (col(str(index)), field.dataType)
        for index, field in enumerate(df.schema)
    }
    default = lit(None).cast(TEXT), TEXT
    columns = [
        coerce(*by_name.get(field.name, default), field.dataType).alias(field.name)
        for field in spec.schema
    ]
    columns += [
        column.alias(name)
        for name, (column, _) in by_name.items()
        if keep_extra and name not in spec.columns
    ]
    return df.toDF(*map(str, range(len(by_name)))).select(columns)


class Store:
    """A folder holding the three base tables and their audit, quarantine and summary tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.uri = files.qualify_path(spark, path)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Store:
        """Create an empty store in the cluster's shared folder."""
        return cls(spark, create_run_folder(spark, label))

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
    ) -> Table:
        """Return the named table. The three base tables default to their declared schemas."""
        declared_schemas = {spec.name: spec.schema for spec in TABLES}
        return Table(
            self.spark,
            f"{self.uri}/{name}",
            schema or declared_schemas.get(name),
            partition_by,
        )

    def quarantine(self, name: str, job: str) -> Table:
        """Return the named quarantine table for rows rejected by the given job type."""
        return self.table(f"quarantine/{job}/{name}")

    def create_tables(self) -> None:
        """Create the customer, product and sales tables if they do not exist."""
        for spec in TABLES:
            self.table(spec.name).create()

    def star(self, keep_extra: bool = False) -> Star:
        """Return the three base tables conformed to their declared schemas, even if loaded with inferred types."""
        return Star(
            *(
                conform_to_schema(self.table(spec.name).read(), spec, keep_extra)
                for spec in TABLES
            )
        )
