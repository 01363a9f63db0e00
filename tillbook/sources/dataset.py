"""Read the shop's tables from a data folder, where each is a Parquet file or folder named `<table>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillbook import files, schema
from tillbook.operators.star import Star
from tillbook.schema import TableSpec
from tillbook.scratch import create_run_folder
from tillbook.sources.landing import LandingFolder


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in a data folder with their declared schemas to avoid schema inference."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, table_schema: StructType) -> DataFrame:
        return self.spark.read.schema(table_schema).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stored(self, spec: TableSpec) -> DataFrame:
        return self._read(spec.name, spec.schema)

    @property
    def customers(self) -> DataFrame:
        return self.stored(schema.CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self.stored(schema.PRODUCTS)

    @property
    def sales(self) -> DataFrame:
        return self.stored(schema.SALES)

    @property
    def star(self) -> Star:
        return Star(self.customers, self.products, self.sales)

    @property
    def workbooks(self) -> DataFrame:
        """Archived workbooks, one per row."""
        return self._read("libros", schema.WORKBOOK_ARCHIVE_SCHEMA)

    @property
    def csv_files(self) -> DataFrame:
        """Archived CSV files, one per row."""
        return self._read("archivos_csv", schema.CSV_ARCHIVE_SCHEMA)

    @property
    def staged_text(self) -> DataFrame:
        """Staged sheet rows with unparsed string values."""
        return self._read("filas_texto", schema.STAGED_TEXT_SCHEMA)

    @property
    def requests(self) -> DataFrame:
        """Requested report periods."""
        return self._read("solicitudes", schema.REQUEST_SCHEMA)

    def restore_workbooks(self) -> str:
        """Write the archived workbooks to a new landing folder and return its path."""
        folder = create_run_folder(self.spark, "workbooks")
        LandingFolder(self.spark, folder, "xlsx").restore(self.workbooks)
        return folder

    def restore_csv_files(self) -> str:
        """Write the archived CSV files of the three tables to a new landing folder and return its path."""
        folder = create_run_folder(self.spark, "csv")
        table_files_df = self.csv_files.filter(
            col("hoja").isin([spec.name for spec in schema.TABLES])
        )
        LandingFolder(self.spark, folder, "csv").restore(
            table_files_df, subfolder="hoja"
        )
        return folder

    def arriving(self, spec: TableSpec) -> DataFrame:
        """Read a table's incoming batches of new and changed rows from the branches."""
        return self._read(f"{spec.name}_entrantes", spec.arriving_schema)

    def feed(self, spec: TableSpec, bytes_per_batch: int = 64 * 2**30) -> DataFrame:
        """Stream a table's incoming batches, reading about `bytes_per_batch` of files per micro-batch."""
        name = f"{spec.name}_entrantes.parquet"
        folder = files.qualify_path(self.spark, self.folder)
        # The streaming file source needs a folder or a glob, so match a single file with a glob.
        path = (
            f"{folder}/{{{name}}}"
            if files.info(f"{folder}/{name}").is_file
            else f"{folder}/{name}"
        )
        reader = self.spark.readStream.schema(spec.arriving_schema)
        return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(path)
