"""Loading folders of CSV files into the customer, product and sales tables."""

from __future__ import annotations

from pyspark.sql.functions import coalesce, col, count_if, substring_index, when

from tillbook.frames import union_all
from tillbook.functions import money
from tillbook.plans.loading import LoadResult, load_in_order, record_audit, store_rows
from tillbook.schema import TABLES, TableSpec
from tillbook.scratch import materialize
from tillbook.sources import csv_files
from tillbook.sources.landing import LandingFolder
from tillbook.sources.tables import Store


def load_csv(store: Store, folder: str, mode: str = "replace") -> LoadResult:
    """Load `<folder>/clientes`, `/productos` and `/ventas`, and report on every file, including empty ones.

    Files are parsed once. Malformed records and records with invalid values are quarantined with their
    source file, rejection reason and raw text.
    """
    landing = LandingFolder(store.spark, folder, "csv")
    # Without coalescing, Spark starts a task and writes a file for every few dozen small input files.
    num_tasks = landing.task_count(csv_files.LARGE_FILE_BYTES)
    parsed_df = union_all(
        csv_files.read_records(landing, spec).coalesce(num_tasks) for spec in TABLES
    )
    records_df = materialize(parsed_df, partition_by="hoja")
    is_loaded = col("outcome") == "loaded"
    rejected_df = records_df.filter(~is_loaded).withColumnRenamed("outcome", "reason")
    store.quarantine("records", "csv").append(
        rejected_df.select(
            "archivo_id", "archivo", "hoja", "reason", "unfit_columns", "record"
        )
    )

    def load_table(spec: TableSpec) -> int:
        valid_df = records_df.filter(is_loaded & (col("hoja") == spec.name)).select(
            spec.columns
        )
        return store_rows(store.table(spec.name), valid_df, mode)

    store.create_tables()
    outcomes = load_in_order(load_table)
    record_audit(store, folder, outcomes)

    files_df = (
        landing.read()
        .select(
            "archivo_id", "archivo", substring_index("archivo", "/", 1).alias("hoja")
        )
        .filter(col("hoja").isin([spec.name for spec in TABLES]))
        .coalesce(num_tasks)
    )
    specs_with_amount = [spec for spec in TABLES if spec.amount]
    amount = money.total(
        when(is_loaded, coalesce(*[spec.amount for spec in specs_with_amount]))
    )
    report_df = (
        union_all([records_df, files_df])
        .groupBy("archivo_id", "archivo", "hoja")
        .agg(
            *[
                count_if(col("outcome") == status).alias(status)
                for status in ("loaded", "malformed", "unfit")
            ],
            when(
                col("hoja").isin([spec.name for spec in specs_with_amount]), amount
            ).alias("amount"),
        )
    )
    return LoadResult(outcomes, report_df)
