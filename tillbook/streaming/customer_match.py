"""Match sales that reference unknown customers against the feed of new customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_add, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, TimestampNTZType

from tillbook.frames import union_all
from tillbook.operators.joins import join_aggregate
from tillbook.schema import ID, TEXT, struct
from tillbook.scratch import materialize
from tillbook.sources.tables import LoadId, Store, Table, partition_by_id_range
from tillbook.streaming.runner import RECEIPT_WEEK_PARTITION, start, deduplicate_batch

_SALE_COLUMN_TYPES = {
    "lote_id": ID,
    "fila": IntegerType(),
    "venta_id": ID,
    "cliente_id": ID,
    "recibido": TimestampNTZType(),
}
_OUTCOME_SCHEMA = struct(
    **_SALE_COLUMN_TYPES, customer_recibido=TimestampNTZType(), status=TEXT
)
_FIRST_SEEN_SCHEMA = struct(cliente_id=ID, first_seen=TimestampNTZType())


def get_outcomes_table(store: Store) -> Table:
    return store.table("customer_matches", _OUTCOME_SCHEMA, RECEIPT_WEEK_PARTITION)


def _classify_matches(
    sales_df: DataFrame, first_seen_df: DataFrame, wait_hours: int
) -> DataFrame:
    deadline = timestamp_add("HOUR", lit(wait_hours), "recibido")
    match_ts = when(col("first_seen") <= deadline, col("first_seen"))
    status = (
        when(match_ts.isNull(), "unmatched")
        .when(match_ts > col("recibido"), "waited")
        .otherwise("known")
    )
    return join_aggregate(sales_df, first_seen_df, "cliente_id", "left").select(
        *_SALE_COLUMN_TYPES, match_ts.alias("customer_recibido"), status.alias("status")
    )


def match_customers(
    sales_feed: DataFrame,
    customer_feed: DataFrame,
    store: Store,
    customers_df: DataFrame,
    wait_hours: int = 72,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains a match status for each sale whose customer is not in `customers_df`.

    The status is 'known' if the customer was received no later than the sale, 'waited' if within `wait_hours`
    after it, and 'unmatched' otherwise. The wait is measured in receipt time, not processing time: a sale
    is written immediately and reclassified when a customer record that could meet its deadline arrives.
    """
    outcomes = get_outcomes_table(store)
    first_seen = store.table(
        "customer_arrivals", _FIRST_SEEN_SCHEMA, partition_by_id_range("cliente_id")
    )
    existing_ids_df = customers_df.select("cliente_id").distinct()

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        unknown_df = materialize(
            join_aggregate(batch_df, existing_ids_df, "cliente_id", "left_anti")
        )
        arrivals_df = unknown_df.dropna(subset="first_seen").select(
            _FIRST_SEEN_SCHEMA.names
        )
        id_ranges = first_seen.partitions_of(arrivals_df)
        by_customer = union_all([first_seen.read(id_ranges), arrivals_df]).groupBy(
            "cliente_id"
        )
        first_seen.replace_partitions(
            id_ranges, by_customer.agg(F.min("first_seen").alias("first_seen")), load_id
        )

        # Reclassify only the weekly partitions that contain a sale for a newly arrived customer.
        cutoff = arrivals_df.agg(
            timestamp_add("HOUR", lit(-wait_hours), F.min("first_seen"))
        ).scalar()
        recent_df = outcomes.read().filter(col("recibido") >= cutoff)
        new_ids_df = arrivals_df.select("cliente_id").distinct()
        weeks = outcomes.partitions_of(
            join_aggregate(recent_df, new_ids_df, "cliente_id", "left_semi")
        )
        new_sales_df = deduplicate_batch(
            unknown_df.dropna(subset="recibido").select(*_SALE_COLUMN_TYPES), outcomes
        )
        sales_df = materialize(
            outcomes.read(weeks).select(*_SALE_COLUMN_TYPES).unionByName(new_sales_df)
        )
        outcomes.replace_partitions(
            weeks,
            _classify_matches(sales_df, first_seen.read_near(sales_df), wait_hours),
            load_id,
        )

    arrivals_feed = customer_feed.select(
        "cliente_id", col("recibido").alias("first_seen")
    )
    combined_feed = union_all(
        [sales_feed.select(*_SALE_COLUMN_TYPES), arrivals_feed]
    ).dropna(subset="cliente_id")
    return start(
        combined_feed,
        store,
        "customer_match",
        process_batch,
        trigger_interval,
        growing=[outcomes],
    )
