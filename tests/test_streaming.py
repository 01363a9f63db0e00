"""Test that streaming results do not depend on batch boundaries, arrival order or restarts after failure."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import awkward, by_hand
from tests.support.rows import SCHEMAS, make_arrow_table, as_multiset
from tests.support.sql import assert_matches_sql
from tillbook import files
from tillbook.plans.incremental import DailyRevenue, KpiSummary, LiveSales
from tillbook.schema import CUSTOMERS, SALES
from tillbook.sources.dataset import Dataset
from tillbook.streaming import customer_match, queries, sales, workbooks

NUM_BATCHES = 3


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.fixture
def catch_up(monkeypatch):
    """Return a runner that processes all available input, optionally failing once before each table's commit."""
    original_write = files.write_bytes

    def run(start_stream, inject_failures=False):
        failed_tables = set()

        def fail_once_per_table(uri, content):
            table_uri = uri.partition("/_published")[0]
            if inject_failures and table_uri not in failed_tables:
                failed_tables.add(table_uri)
                raise OSError("made-up failure")
            original_write(uri, content)

        monkeypatch.setattr(files, "write_bytes", fail_once_per_table)
        while True:
            try:
                return start_stream().awaitTermination()
            except (StreamingQueryException, OSError) as error:
                assert "made-up failure" in str(error)

    return run


@pytest.fixture(params=[1, 2])
def replay(request, spark, tmp_path, catch_up):
    """Return a runner that replays the feeds in out-of-order batches with duplicates, restarting after each batch."""

    def run(start_stream):
        rng = random.Random(request.param)
        feeds = {
            name: awkward.TABLES[name]
            for name in ("ventas_entrantes", "clientes_entrantes")
        }
        feeds = {name: rng.sample(rows, len(rows)) for name, rows in feeds.items()}
        for batch_index in range(NUM_BATCHES):
            for name, rows in feeds.items():
                feed_dir = tmp_path / f"{name}.parquet"
                feed_dir.mkdir(exist_ok=True)
                batch_rows = rows[batch_index::NUM_BATCHES] + rng.sample(rows, 2)
                pq.write_table(
                    make_arrow_table(SCHEMAS[name], batch_rows),
                    feed_dir / f"{batch_index}.parquet",
                )
            catch_up(
                lambda: start_stream(Dataset(spark, str(tmp_path))),
                inject_failures=batch_index == request.param,
            )

    return run


def test_sales_upsert_and_daily_revenue_match_sql(store, data, replay):
    revenue = DailyRevenue(store, data.products)
    live_sales = LiveSales(store, summaries=[revenue])
    replay(lambda feeds: sales.upsert_sales_feed(feeds.feed(SALES), live_sales))
    stored = live_sales.versions.read().select(
        *SALES.columns, "lote_id", "fila", "recibido"
    )
    assert_matches_sql(stored, queries.stream_sales_upsert, data.folder)
    assert_matches_sql(revenue.read(), queries.stream_daily_revenue, data.folder)
    assert as_multiset(
        sales.get_quarantine_table(store).read().select("lote_id", "fila")
    ) == as_multiset([(1, 2), (2, 2)])


def test_hourly_arrivals_match_sql(store, data, replay):
    replay(lambda feeds: sales.monitor_arrivals(feeds.feed(SALES), store))
    assert_matches_sql(
        sales.get_hourly_arrivals_table(store).read(),
        queries.stream_arrival_windows,
        data.folder,
    )


def test_every_row_is_accepted_or_quarantined_exactly_once(store, data, replay):
    replay(
        lambda feeds: sales.validate_sales_feed(
            feeds.feed(SALES), store, data.customers, data.products
        )
    )
    quarantined = sales.get_quarantine_table(store).read()
    assert_matches_sql(
        quarantined.drop("recibido"), queries.stream_quarantine, data.folder
    )
    routed = as_multiset(sales.get_accepted_table(store).read()) + as_multiset(
        quarantined.drop("failed_columns")
    )
    assert routed == as_multiset(data.arriving(SALES).distinct())


def test_sales_are_matched_to_late_arriving_customers(store, data, replay):
    def start_stream(feeds):
        return customer_match.match_customers(
            feeds.feed(SALES), feeds.feed(CUSTOMERS), store, data.customers
        )

    replay(start_stream)
    outcomes = customer_match.get_outcomes_table(store).read()
    assert_matches_sql(outcomes, queries.stream_sale_customer_match, data.folder)
    assert {row.status for row in outcomes.collect()} == {
        "known",
        "waited",
        "unmatched",
    }


def test_workbook_ledger_records_status_row_counts_and_amount(spark, archive_dir):
    expected = []
    for workbook_id, workbook in by_hand.books(archive_dir).items():
        is_valid = workbook_id in by_hand.read_valid_workbooks(archive_dir)
        sheet_rows = [
            by_hand.parse_sheet_rows(workbook if is_valid else {}, table).values()
            for table in by_hand.COLUMNS
        ]
        status = (
            "loaded"
            if is_valid
            else "unreadable" if workbook is None else "missing_sheet"
        )
        expected.append(
            (
                workbook_id,
                status,
                *map(len, sheet_rows),
                by_hand.amount(sheet_rows[2], "ventas"),
            )
        )
    assert as_multiset(
        queries.stream_workbook_ingest(spark, archive_dir)
    ) == as_multiset(expected)


def test_workbooks_are_ingested_exactly_once_even_with_old_mtime(
    store, tmp_path, catch_up
):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    batches = [
        {"a": awkward.SIMPLE_WORKBOOK, "b": b"no workbook"},
        {"c": awkward.SIMPLE_WORKBOOK},
        {"d": b""},
        {},
    ]
    for batch_index, batch in enumerate(batches):
        for name, content in batch.items():
            (input_dir / f"{name}.xlsx").write_bytes(content)
            if batch_index:
                os.utime(input_dir / f"{name}.xlsx", (1e9, 1e9))
        catch_up(
            lambda: workbooks.ingest_workbooks(store, input_dir, files_per_batch=1),
            inject_failures=batch_index == 1,
        )
    ledger = workbooks.get_ledger_table(store).read()
    assert as_multiset(ledger.select("archivo", "status", "sale_rows")) == as_multiset(
        [
            ("a.xlsx", "loaded", 2),
            ("b.xlsx", "unreadable", 0),
            ("c.xlsx", "loaded", 2),
            ("d.xlsx", "unreadable", 0),
        ]
    )
    stored_counts = store.table("ventas").read().groupBy("libro_id").count()
    assert as_multiset(stored_counts) == as_multiset(
        ledger.filter("sale_rows > 0").select("libro_id", "sale_rows")
    )
