"""Exactly-once streaming ingestion of workbooks from a landing folder into the three tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from tillbook.functions import money
from tillbook.plans.workbook_load import PART, accepted_rows, typed_records
from tillbook.quality.audits import ROW_COUNTS
from tillbook.schema import ID, SALES, TABLES, TEXT, TOTAL, struct
from tillbook.scratch import materialize
from tillbook.session import configured, run_concurrently
from tillbook.sources import workbooks
from tillbook.sources.landing import LandingFolder
from tillbook.sources.tables import LoadId, Store, Table
from tillbook.streaming.runner import start

_LEDGER_SCHEMA = struct(
    libro_id=ID,
    archivo=TEXT,
    status=TEXT,
    **dict.fromkeys(ROW_COUNTS.values(), LongType()),
    total=TOTAL,
)


def get_ledger_table(store: Store) -> Table:
    """Return the ingestion ledger: one row per file with its status, loaded row counts and sales total.

    The status is 'loaded', 'missing_sheet' or 'unreadable'.
    """
    return store.table("workbook_ledger", _LEDGER_SCHEMA)


def _build_ledger_rows(records_df: DataFrame) -> DataFrame:
    loaded_row_filters = {
        name: workbooks.is_valid() & (col("sheet") == name) & (col("row_no") > 1)
        for name in ROW_COUNTS
    }
    status = when(workbooks.is_valid(), "loaded").otherwise(workbooks.status())
    return records_df.groupBy("libro_id", "archivo", status.alias("status")).agg(
        *[
            count_if(loaded_row_filters[name]).alias(column)
            for name, column in ROW_COUNTS.items()
        ],
        money.total(when(loaded_row_filters[SALES.name], col("monto_total"))).alias(
            "total"
        ),
    )


def _record_empty_files(store: Store, folder: str) -> None:
    """Record zero-byte files in the ledger as unreadable, since they never appear in a micro-batch."""
    ledger_table = get_ledger_table(store)
    new_files_df = (
        LandingFolder(store.spark, folder, "xlsx")
        .empty_files()
        .join(ledger_table.read(), "libro_id", "left_anti")
    )
    if not new_files_df.isEmpty():
        ledger_table.append(_build_ledger_rows(typed_records(new_files_df)))


def ingest_workbooks(
    store: Store, folder: str, files_per_batch: int = 100_000, every: str | None = None
) -> StreamingQuery:
    """Append the rows of each valid new workbook, including `libro_id` and `row_no`, and update the ledger.

    Zero-byte files add no rows and are recorded in the ledger at job startup.
    """

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        records_df = materialize(
            typed_records(workbooks.repartition_workbooks(batch_df)), PART
        )
        accepted_dfs = {
            spec.name: accepted_rows(records_df, spec, "libro_id", "row_no")
            for spec in TABLES
        }
        run_concurrently(
            store.spark,
            *[
                partial(store.table(name).append, accepted_dfs[name], load_id)
                for name in accepted_dfs
            ],
        )
        get_ledger_table(store).append(_build_ledger_rows(records_df), load_id)

    _record_empty_files(store, folder)
    stream_df = LandingFolder(store.spark, folder, "xlsx").watch(files_per_batch)
    tables_to_compact = [
        get_ledger_table(store),
        *(store.table(spec.name) for spec in TABLES),
    ]
    return start(stream_df, store, "workbooks", process_batch, every, tables_to_compact)


def ingest_available_workbooks(store: Store, folder: str) -> None:
    """Ingest the workbooks that have arrived since the last call, blocking until they are written."""
    # Cap file listing parallelism, or Spark starts one task per file in a micro-batch just to look up its size.
    parallelism = str(store.spark.sparkContext.defaultParallelism)
    with configured(
        store.spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
    ):
        ingest_workbooks(store, folder).awaitTermination()
