"""Streaming jobs for the feed of new and corrected sales. Each job requires its own store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, datediff, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from tillbook.functions import money
from tillbook.functions.dates import hour_start
from tillbook.plans.incremental import LiveSales, apply_delta
from tillbook.quality.constraints import with_failed_columns
from tillbook.schema import ARRIVAL_SCHEMA, SALES, TEXT, TOTAL, struct
from tillbook.scratch import materialize
from tillbook.session import run_concurrently
from tillbook.sources.tables import LoadId, Store, Table
from tillbook.streaming.runner import RECEIPT_WEEK_PARTITION, start, deduplicate_batch

_HOURLY_ARRIVALS_SCHEMA = struct(
    window_start=TimestampNTZType(),
    sale_rows=LongType(),
    total=TOTAL,
    late_rows=LongType(),
    future_rows=LongType(),
)
_QUARANTINE_SCHEMA = StructType(
    SALES.arriving_schema.fields + struct(failed_columns=TEXT).fields
)


def get_quarantine_table(store: Store) -> Table:
    """Return the table of rejected rows and their `failed_columns`."""
    return store.table(
        "quarantine/feed/ventas", _QUARANTINE_SCHEMA, RECEIPT_WEEK_PARTITION
    )


def get_accepted_table(store: Store) -> Table:
    return store.table("accepted_sales", SALES.arriving_schema, RECEIPT_WEEK_PARTITION)


def get_hourly_arrivals_table(store: Store) -> Table:
    return store.table("arrival_hours", _HOURLY_ARRIVALS_SCHEMA)


def upsert_sales_feed(
    feed_df: DataFrame, live_sales: LiveSales, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the feed into the live sales and their summaries. Deduplicate and quarantine rows with a null key."""
    store = live_sales.store
    quarantine_table = get_quarantine_table(store)
    live_sales.start()

    def quarantine_null_keys(batch_df: DataFrame, load_id: LoadId) -> None:
        rejected_df = deduplicate_batch(
            batch_df.filter(col(SALES.key).isNull()), quarantine_table
        )
        quarantine_table.append(
            rejected_df.withColumn("failed_columns", lit(SALES.key)), load_id
        )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        run_concurrently(
            store.spark,
            lambda: quarantine_null_keys(batch_df, load_id),
            lambda: live_sales.apply(batch_df, load_id),
        )

    return start(
        feed_df,
        store,
        "sales",
        process_batch,
        trigger_interval,
        growing=[quarantine_table],
    )


def monitor_arrivals(
    feed_df: DataFrame,
    store: Store,
    late_after_days: int = 7,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Aggregate row counts, amounts, and late and future-dated sales by hour of receipt, excluding retries."""
    seen_table = store.table("seen_rows", ARRIVAL_SCHEMA, RECEIPT_WEEK_PARTITION)
    hourly_table = get_hourly_arrivals_table(store)
    lag_days = datediff(col("recibido").cast("date"), "fecha")

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        new_rows_df = materialize(deduplicate_batch(batch_df, seen_table))
        delta_df = new_rows_df.groupBy(
            hour_start(col("recibido")).alias("window_start")
        ).agg(
            count("*").alias("sale_rows"),
            money.total("monto_total").alias("total"),
            count_if(lag_days > late_after_days).alias("late_rows"),
            count_if(lag_days < 0).alias("future_rows"),
        )
        # Mark rows as seen last so that a replayed batch does not drop them as duplicates.
        hourly_table.replace(
            apply_delta(hourly_table, delta_df, ["window_start"], "sale_rows"), load_id
        )
        seen_table.append(new_rows_df.select(ARRIVAL_SCHEMA.names), load_id)

    return start(
        feed_df.select(*ARRIVAL_SCHEMA.names, "fecha", "monto_total"),
        store,
        "arrivals",
        process_batch,
        trigger_interval,
        growing=[seen_table],
    )


def validate_sales_feed(
    feed_df: DataFrame,
    store: Store,
    customers_df: DataFrame,
    products_df: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate the feed, then append valid rows to the accepted table and quarantine the rest."""
    accepted_table = get_accepted_table(store)
    quarantine_table = get_quarantine_table(store)
    is_valid = col("failed_columns") == ""

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        checked_df = materialize(
            with_failed_columns(
                deduplicate_batch(batch_df, accepted_table, quarantine_table),
                customers_df,
                products_df,
            )
        )
        run_concurrently(
            store.spark,
            lambda: accepted_table.append(
                checked_df.filter(is_valid).drop("failed_columns"), load_id
            ),
            lambda: quarantine_table.append(checked_df.filter(~is_valid), load_id),
        )

    return start(
        feed_df,
        store,
        "screening",
        process_batch,
        trigger_interval,
        growing=[accepted_table, quarantine_table],
    )
