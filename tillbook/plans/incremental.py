"""Incremental updates of sales and their summaries, using only each load's changes.

A load is converted into *changes*: new row versions with `sign` 1, and the versions they supersede with
`sign` -1. Summaries add the signed sums of the changes, so a correction retracts its previous version's
contribution and unchanged sales are never re-aggregated. The customer and product dimensions that a
summary joins to must therefore stay unchanged for its lifetime.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, zeroifnull

from tillbook.analytics.sales import aggregate_by_category, with_mean_sale
from tillbook.frames import union_all
from tillbook.functions import money
from tillbook.operators.headline import headline, name_totals, with_period
from tillbook.operators.merge import latest, rows_of_ids, upsert
from tillbook.operators.star import Star, with_categories
from tillbook.schema import ARRIVAL_ORDER, SALES
from tillbook.scratch import materialize
from tillbook.session import run_concurrently
from tillbook.sources.tables import LoadId, Store, Table, partition_by_id_range

# Aggregates stored as one delta per load are compacted after this many loads.
_DELTAS_PER_FOLD = 32


def _sum_by_keys(rows: DataFrame, keys: list[str], count: str) -> DataFrame:
    sums = [
        F.sum(column).alias(column) for column in rows.columns if column not in keys
    ]
    return rows.groupBy(keys).agg(*sums).filter(col(count) != 0)


def apply_delta(
    table: Table, delta: DataFrame, keys: list[str], count: str
) -> DataFrame:
    """Return a summary table's sums with a load's delta added, dropping groups whose `count` falls to 0."""
    return _sum_by_keys(
        union_all([table.read(), delta] if table.exists else [delta]).select(
            delta.columns
        ),
        keys,
        count,
    )


def add_delta(
    table: Table, delta: DataFrame, keys: list[str], count: str, load: LoadId
) -> DataFrame:
    """Add a load's delta to a table with too many groups to rewrite on every load, and return the merged sums."""
    if sum(map(len, table.partitions().values())) < _DELTAS_PER_FOLD:
        table.append(delta, load)
    else:
        table.replace(apply_delta(table, delta, keys, count), load)
    return _sum_by_keys(table.read(), keys, count)


@dataclass(frozen=True)
class IncrementalSummary(ABC):
    """Base class for summary tables that are updated incrementally from changes."""

    table_name: ClassVar[str]
    store: Store

    @property
    def table(self) -> Table:
        return self.store.table(self.table_name)

    def read(self) -> DataFrame:
        return self.table.read()

    def add(self, changes: DataFrame, load: LoadId) -> None:
        """Apply a load's changes and publish the summary, unless the load was already applied."""
        if not self.table.has(load):
            self.table.replace(self._after(changes, load), load)

    @abstractmethod
    def _after(self, changes: DataFrame, load: LoadId) -> DataFrame:
        """Return the table's rows with the changes applied."""


@dataclass(frozen=True)
class CategorySummary(IncrementalSummary):
    """Total, number of sales and mean sale per category."""

    table_name = "category_summary"
    products: DataFrame

    def read(self) -> DataFrame:
        return self.table.read().drop("amounts")

    def _after(self, changes: DataFrame, load: LoadId) -> DataFrame:
        delta = aggregate_by_category(changes, self.products, weight="sign")
        return with_mean_sale(
            apply_delta(self.table, delta, ["categoria"], "total_transacciones")
        )


@dataclass(frozen=True)
class DailyRevenue(IncrementalSummary):
    """Sales, revenue and units per day and category."""

    table_name = "daily_revenue"
    products: DataFrame

    def _after(self, changes: DataFrame, load: LoadId) -> DataFrame:
        multiplier = col("sign") * col("product_rows")
        delta = (
            with_categories(changes.dropna(subset="fecha"), self.products)
            .groupBy("fecha", "categoria")
            .agg(
                F.sum(multiplier).alias("sale_count"),
                money.total("monto_total", multiplier).alias("total"),
                zeroifnull(F.sum(col("cantidad") * multiplier)).alias("units"),
            )
        )
        return apply_delta(self.table, delta, ["fecha", "categoria"], "sale_count")


@dataclass(frozen=True)
class KpiSummary(IncrementalSummary):
    """The headline KPIs. Stores totals per name and counts per day so corrections can change top names or date bounds."""

    table_name = "sales_kpis"
    customers: DataFrame
    products: DataFrame

    def _after(self, changes: DataFrame, load: LoadId) -> DataFrame:
        names_table = self.store.table("name_totals")
        days_table = self.store.table("sales_per_day")
        name_delta_df = name_totals(
            Star(self.customers, self.products, changes), weight="sign"
        )
        day_delta_df = changes.groupBy("fecha").agg(F.sum("sign").alias("sales"))
        totals_df, _ = run_concurrently(
            self.store.spark,
            partial(
                add_delta,
                names_table,
                name_delta_df,
                ["side", "name"],
                "total_registros",
                load,
            ),
            partial(
                days_table.replace,
                apply_delta(days_table, day_delta_df, ["fecha"], "sales"),
                load,
            ),
        )
        return with_period(headline(totals_df), days_table.read())


def _with_sign(rows: DataFrame, sign: int) -> DataFrame:
    return rows.withColumn("sign", lit(sign))


@dataclass(frozen=True)
class LiveSales:
    """Sales that may arrive out of order or more than once, upserted over an optional, immutable history.

    The `current_sales` table holds the latest version of each id, with its arrival columns. The history
    is read-only and is used to find the rows superseded by an id's first arrival. Choose a `layout`
    whose id ranges are about as wide as a load, so that each load rewrites only a few partitions.
    """

    store: Store
    history: DataFrame | None = None
    summaries: Sequence[IncrementalSummary] = ()
    layout: str = partition_by_id_range(SALES.key)

    @property
    def versions(self) -> Table:
        return self.store.table("current_sales", SALES.arriving_schema, self.layout)

    @property
    def _last_changes(self) -> Table:
        return self.store.table("last_changes")

    def read(self) -> DataFrame:
        """Return the current snapshot of all sales."""
        current_df = self.versions.read().select(SALES.columns)
        return (
            current_df
            if self.history is None
            else upsert(self.history, current_df, SALES.key)
        )

    def start(self) -> None:
        """Complete any interrupted load and initialise new summaries from the current sales."""
        self._publish_last_changes()
        for summary in self.summaries:
            if not summary.table.exists:
                summary.add(
                    _with_sign(self.read(), 1),
                    self._last_changes.last_load or LoadId("start"),
                )

    def apply(self, updates: DataFrame, load: LoadId) -> None:
        """Idempotently merge a load into the sales and their summaries. Rows with a null id are ignored.

        The changes are persisted before being applied to any table, so all tables receive the same
        changes regardless of where the job is interrupted.
        """
        self.start()
        if not self._last_changes.has(load):
            self._last_changes.replace(self._changes(updates), load)
            self._publish_last_changes()

    def _changes(self, updates: DataFrame) -> DataFrame:
        key, existing = SALES.key, col("held")
        existing_df = self.versions.read_near(updates).select(
            key, struct("*").alias("held")
        )
        is_newer = struct(*ARRIVAL_ORDER) > struct(
            *[existing[name].alias(name) for name in ARRIVAL_ORDER]
        )
        # A single join finds both the rows to upsert and the versions they supersede.
        upserts_df = materialize(
            latest(updates, key)
            .join(existing_df, key, "left")
            .filter(existing.isNull() | is_newer)
        )
        superseded_dfs = [upserts_df.filter(existing.isNotNull()).select("held.*")]
        if self.history is not None:
            superseded_dfs.append(
                rows_of_ids(self.history, upserts_df.filter(existing.isNull()), key)
            )
        return union_all(
            [
                _with_sign(upserts_df.drop("held"), 1),
                _with_sign(union_all(superseded_dfs), -1),
            ]
        )

    def _publish_last_changes(self) -> None:
        if load := self._last_changes.last_load:
            steps = [
                self._merge_versions,
                *(summary.add for summary in self.summaries if summary.table.exists),
            ]
            run_concurrently(
                self.store.spark,
                *[partial(step, self._last_changes.read(), load) for step in steps],
            )

    def _merge_versions(self, changes: DataFrame, load: LoadId) -> None:
        if not self.versions.has(load):
            upserts_df = changes.filter(col("sign") == 1)
            affected_partitions = self.versions.partitions_of(upserts_df)
            self.versions.replace_partitions(
                affected_partitions,
                upsert(self.versions.read(affected_partitions), upserts_df, SALES.key),
                load,
            )
