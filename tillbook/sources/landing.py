"""Landing folders for incoming workbooks and CSV files from the branches.

Every file gets an id and a received timestamp. A filename of the form `<id>@<yyyy-MM-ddTHH-mm-ss>.<extension>`
encodes both, which preserves them for files restored from an archive table. Other files use a hash of
their relative path and their modification time. Subfolders are scanned recursively. Names that
begin with `.` or `_` are ignored, so an upload should use such a name until it is complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, partial

import pyarrow as pa
from pyarrow.fs import FileInfo
from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    regexp_extract,
    replace,
    substring_index,
    translate,
    url_decode,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from tillbook import files
from tillbook.files import list_folder, write_bytes
from tillbook.frames import create_small_df
from tillbook.scratch import materialize

_ID_COLUMNS = {"xlsx": "libro_id", "csv": "archivo_id"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_TIMESTAMPED_NAME_PATTERN = r"(?:^|/)(-?\d+)@([\d-]+)T([\d.-]+)\.\w+$"

# Estimated cost of opening a file, as the number of bytes that could be processed in the same time.
_OPEN_COST_BYTES = 16 * 2**10

# Once the driver has found this many entries, the executors list the remaining subfolders.
_ENTRIES_LISTED_HERE = 5_000
_LISTING_SCHEMA = "archivo string, modificationTime timestamp, length bigint"


def file_id() -> Column:
    """Extract the file id from the path in `archivo`, falling back to a hash of the path."""
    return coalesce(
        regexp_extract("archivo", _TIMESTAMPED_NAME_PATTERN, 1).try_cast("bigint"),
        xxhash64("archivo"),
    )


def _write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(*batch.columns, strict=True):
            write_bytes(f"{folder}/{path.as_py()}", content.as_py())
        yield batch.select(["path"])


def _to_listing_row(name: str, found: FileInfo) -> tuple:
    return name, found.mtime, found.size


def _list_subfolders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    row_type = pa.struct(
        {
            "archivo": pa.string(),
            "modificationTime": pa.timestamp("us", "UTC"),
            "length": pa.int64(),
        }
    )
    for prefix in (
        prefix for batch in batches for prefix in batch["prefix"].to_pylist()
    ):
        listing = list_folder(f"{root}/{prefix}".rstrip("/"), recursive=True)
        entries = [
            _to_listing_row(prefix + name, file_info)
            for name, file_info in listing.items()
            if file_info.is_file
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(entries, row_type))


class LandingFolder:
    """The files with a given extension (case-insensitive) under an existing folder. Also accepts a single file."""

    def __init__(self, spark: SparkSession, path: str, extension: str):
        self.spark = spark
        self.uri = files.qualify_path(spark, path)
        self.extension = extension
        if not files.exists(self.uri):
            raise FileNotFoundError(f"the input folder does not exist: {self.uri}")

    @property
    def scan_options(self) -> dict[str, str]:
        """Spark reader options for recursively discovering the files."""
        extension_glob = "".join(
            f"[{letter}{letter.upper()}]" for letter in self.extension
        )
        return {"recursiveFileLookup": "true", "pathGlobFilter": f"*.{extension_glob}"}

    def relative_path(self) -> Column:
        """Build the `archivo` column for a file scan: each row's source path relative to this folder."""
        path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
        return substring_index(path, f"{files.get_uri_path(self.uri)}/", -1).alias(
            "archivo"
        )

    @cached_property
    def _listing(self) -> DataFrame:
        """Every file's relative path, modification time and length. Spark's own listing omits zero-byte files."""
        root_info = files.info(self.uri)
        entries, pending_prefixes = (
            ([_to_listing_row(self.uri, root_info)], [])
            if root_info.is_file
            else ([], [""])
        )
        while (
            pending_prefixes
            and len(entries) + len(pending_prefixes) < _ENTRIES_LISTED_HERE
        ):
            prefix = pending_prefixes.pop(0)
            for name, file_info in list_folder(
                f"{self.uri}/{prefix}".rstrip("/")
            ).items():
                if file_info.is_file:
                    entries.append(_to_listing_row(prefix + name, file_info))
                else:
                    pending_prefixes.append(f"{prefix}{name}/")
        listing_df = create_small_df(self.spark, entries, _LISTING_SCHEMA).coalesce(1)
        if pending_prefixes:
            subfolders_df = create_small_df(
                self.spark, zip(pending_prefixes), "prefix string"
            )
            listing_df = listing_df.union(
                materialize(
                    subfolders_df.mapInArrow(
                        partial(_list_subfolders, self.uri), _LISTING_SCHEMA
                    )
                )
            )
        return listing_df.filter(col("archivo").rlike(rf"(?i)\.{self.extension}\z"))

    @cached_property
    def _totals(self) -> Row:
        return self._listing.agg(
            zeroifnull(F.sum(col("length") + _OPEN_COST_BYTES)).alias("work"),
            zeroifnull(F.max("length")).alias("largest"),
            zeroifnull(bit_xor(xxhash64("*"))).alias("digest"),
        ).first()

    @property
    def largest_file(self) -> int:
        """The size of the largest file, in bytes."""
        return self._totals.largest

    def task_count(self, bytes_per_task: int) -> int:
        """Estimate the number of tasks needed to process the files, with at least one per core."""
        return max(
            self.spark.sparkContext.defaultParallelism,
            self._totals.work // bytes_per_task,
        )

    def path(self, name: str) -> str:
        """Return the path of a file or subfolder, escaped for a Spark reader."""
        return files.literal(f"{self.uri}/{name}")

    def _scan(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        files_df = reader.schema(_BINARY_FILE_SCHEMA).load(
            files.literal(self.uri), "binaryFile", **self.scan_options
        )
        return files_df.select("*", self.relative_path())

    def _describe(self, found: DataFrame) -> DataFrame:
        date_part, time_part = (
            regexp_extract("archivo", _TIMESTAMPED_NAME_PATTERN, group)
            for group in (2, 3)
        )
        filename_ts = concat_ws(
            " ", date_part, translate(time_part, "-", ":")
        ).try_cast("timestamp_ntz")
        return found.select(
            file_id().alias(_ID_COLUMNS[self.extension]),
            "archivo",
            coalesce(filename_ts, col("modificationTime").cast("timestamp_ntz")).alias(
                "recibido"
            ),
            col("content").alias("contenido"),
        )

    def empty_files(self) -> DataFrame:
        """Return the zero-byte files, which Spark's file sources skip, with the same schema as `read`."""
        return self._describe(
            self._listing.filter(col("length") == 0).withColumn("content", lit(b""))
        )

    def read(self) -> DataFrame:
        """Return one row per file: its id, `archivo`, `recibido` and `contenido`, which is read only if used."""
        return self._describe(self._scan(self.spark.read)).unionByName(
            self.empty_files()
        )

    def watch(self, files_per_batch: int) -> DataFrame:
        """Stream the same rows as `read`, excluding `empty_files`."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        # By default, a stream skips files modified more than a week before the newest file.
        return self._describe(self._scan(reader.option("maxFileAge", "36500d")))

    def fingerprint(self) -> str:
        """Return a short hash that changes whenever a file is added, removed or modified."""
        return f"{self._totals.digest % 2**64:016x}"

    def restore(self, archive_df: DataFrame, subfolder: str | None = None) -> None:
        """Write the `contenido` of each archived row to a file, in one folder per month received.

        `subfolder` names a column whose value is prepended as a parent folder. Task retries are idempotent:
        they write the same bytes to the same paths.
        """
        timestamp = translate(col("recibido").cast("string"), " :", "T-")
        month = substring_index(timestamp, "-", 2)
        name = format_string(
            f"%s/%d@%s.{self.extension}", month, _ID_COLUMNS[self.extension], timestamp
        )
        path = concat_ws("/", subfolder, name) if subfolder else name
        files_df = archive_df.select(
            path.alias("path"), col("contenido").cast("binary")
        )
        files_df.mapInArrow(partial(_write_files, self.uri), "path string").write.save(
            format="noop", mode="append"
        )
