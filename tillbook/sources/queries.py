"""Built-in queries over the raw files archived in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.frames import union_all
from tillbook.schema import COLUMN_TYPES, SALES, TABLES, TableSpec
from tillbook.sources import csv_files, workbooks
from tillbook.sources.dataset import Dataset
from tillbook.sources.landing import LandingFolder


def _read_archived_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived workbooks, repartitioning if there are too few input files to use every core."""
    archive_df = Dataset(spark, data_dir).workbooks.select("libro_id", "contenido")
    has_enough_files = (
        len(archive_df.inputFiles()) >= spark.sparkContext.defaultParallelism
    )
    return (
        archive_df if has_enough_files else workbooks.repartition_workbooks(archive_df)
    )


def workbook_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each workbook is readable and has the three required sheets."""
    dataset = Dataset(spark, data_dir)
    workbooks_df = workbooks.read_workbooks(spark, dataset.restore_workbooks())
    validation_df = workbooks.validate_workbooks(
        workbooks.decode(workbooks_df, data_of=())
    ).drop("archivo", "error")
    return dataset.workbooks.select("libro_id", "archivo").join(
        validation_df, "libro_id"
    )


def workbook_scan(
    spark: SparkSession, data_dir: str, table: TableSpec = SALES
) -> DataFrame:
    """Read a table's sheet from every readable workbook that has it, as typed rows with source columns."""
    workbooks_df = workbooks.read_workbooks(
        spark, Dataset(spark, data_dir).restore_workbooks()
    )
    decoded_df = workbooks.decode(
        workbooks_df.select("libro_id", "contenido"), data_of=[table.name]
    )
    return workbooks.typed_rows(
        decoded_df, table.name, table.schema, keep=["libro_id", "row_no"]
    )


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty cells from all sheets of every readable workbook."""
    return workbooks.typed_cells(
        workbooks.decode(_read_archived_workbooks(spark, data_dir))
    )


def schema_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each sheet column from all of its cells."""
    return workbooks.infer_column_types(
        workbooks.decode(_read_archived_workbooks(spark, data_dir))
    ).drop("bigints")


def workbook_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sheets with missing, renamed, added or reordered columns."""
    return workbooks.detect_header_drift(
        workbooks.decode(_read_archived_workbooks(spark, data_dir), data_of=())
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the well-formed records of all CSV files as typed rows, with invalid values set to null."""
    landing = LandingFolder(spark, Dataset(spark, data_dir).restore_csv_files(), "csv")
    records_df = union_all(csv_files.read_records(landing, spec) for spec in TABLES)
    return records_df.filter(col("outcome") != "malformed").select(
        "archivo_id", "hoja", *COLUMN_TYPES
    )
