"""Helpers for running streaming queries that write micro-batches to a store's tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.schema import ARRIVAL_KEY
from tillbook.scratch import short_lived
from tillbook.sources.tables import LoadId, Store, Table

# Partition by week of receipt. A retry keeps the original timestamp, so duplicates land in the same partition.
RECEIPT_WEEK_PARTITION = "trunc(cast(recibido as date), 'week')"

_BATCHES_PER_COMPACTION = 50


def start(
    stream_df: DataFrame,
    store: Store,
    job_name: str,
    process_batch: Callable[[DataFrame, LoadId], None],
    trigger_interval: str | None,
    growing: Sequence[Table] = (),
) -> StreamingQuery:
    """Start or resume a streaming job, checkpointing in the store alongside its tables.

    `trigger_interval` is a duration such as '5 minutes'. If None, the job processes all available data and
    stops. `growing` lists the tables that each micro-batch appends to; they are compacted periodically.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived(store.spark):
            process_batch(batch_df, LoadId(job_name, batch_id))
        if (batch_id + 1) % _BATCHES_PER_COMPACTION == 0:
            for table in growing:
                table.compact()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", f"{store.uri}/progress/{job_name}")
        .trigger(**trigger)
        .start()
    )


def deduplicate_batch(batch_df: DataFrame, *tables: Table) -> DataFrame:
    """Return the distinct rows of a micro-batch whose `ARRIVAL_KEY` is not already in any of `tables`.

    The tables must be partitioned by `RECEIPT_WEEK_PARTITION`.
    """
    deduplicated_df = batch_df.distinct()
    for table in tables:
        deduplicated_df = deduplicated_df.join(
            table.read_near(batch_df), ARRIVAL_KEY, "left_anti"
        )
    return deduplicated_df.select(batch_df.columns)
