"""Load sales workbooks into tables, report on them, and mail the reports."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillbook import files
from tillbook.analytics import sales
from tillbook.catalog import discover_queries
from tillbook.functions.dates import Period
from tillbook.operators.star import Star
from tillbook.plans import database_jobs, delivery, reporting, workbook_load
from tillbook.plans.csv_load import load_csv
from tillbook.plans.full_run import plan_run
from tillbook.plans.loading import (
    LoadFailed,
    Outcome,
    is_complete,
    record_audit,
    verdict,
)
from tillbook.plans.reporting import Envelope
from tillbook.quality import constraints
from tillbook.schema import SALES, TABLES
from tillbook.session import build_session
from tillbook.sources.csv_files import CsvExport
from tillbook.sources.database import URL_VARIABLE, Database
from tillbook.sources.mail import PickupFolderMailer, SmtpMailer
from tillbook.sources.tables import TARGET_FILE_BYTES, Store
from tillbook.sources.workbook_export import ROWS_PER_FILE
from tillbook.streaming.workbooks import ingest_available_workbooks, ingest_workbooks

log = logging.getLogger("tillbook")

SMTP_PASSWORD_VARIABLE = "TILLBOOK_SMTP_PASSWORD"


def _database_from_env(spark: SparkSession) -> Database:
    if database := Database.configured(spark):
        return database
    raise ValueError(f"set {URL_VARIABLE} to the address of the database")


def _open_existing_store(spark: SparkSession, options: Namespace) -> Store:
    store = Store(spark, options.store)
    if not files.exists(store.uri):
        raise FileNotFoundError(f"the store does not exist: {store.uri}")
    return store


def _load_report_tables(spark: SparkSession, options: Namespace) -> Star:
    if options.from_database:
        star = database_jobs.read_star(_database_from_env(spark))
    else:
        star = _open_existing_store(spark, options).star()
    return star.with_sales(
        star.sales.filter(Period(options.first, options.last).contains())
    )


def _print_summary(lines: DataFrame) -> None:
    print(
        "\n".join(line for _, line in sorted(lines.collect())) or "No sales to report."
    )


def _print_outcomes(outcomes: Sequence[Outcome]) -> int:
    for outcome in outcomes:
        print(f"{outcome.table_name}: {outcome.status}, {outcome.row_count} rows")
    print(verdict(outcomes))
    return 0 if is_complete(outcomes) else 1


def run(spark: SparkSession, options: Namespace) -> int:
    """Load workbooks, write both reports and queue the message. Resumes after a stop."""
    envelope = Envelope(options.sender, options.recipient)
    database = _database_from_env(spark) if options.database else None
    planned = plan_run(
        spark,
        options.input,
        options.store,
        envelope,
        options.at,
        options.run_id,
        options.rows_per_file,
        database,
    )
    planned.execute()
    status = _print_outcomes(planned.outcomes())
    _print_summary(planned.summary())
    return status


def load(spark: SparkSession, options: Namespace) -> int:
    """Load workbooks or CSV files into the three tables."""
    store = Store(spark, options.store)
    if options.csv and options.mode in ("upsert", "infer"):
        raise ValueError("CSV files can only replace or append")
    if options.csv:
        result = load_csv(store, options.input, options.mode)
    elif options.mode == "upsert":
        result = workbook_load.upsert_workbooks(store, options.input)
    elif options.mode == "infer":
        result = workbook_load.load_inferred(store, options.input)
    else:
        result = workbook_load.load_workbooks(store, options.input, options.mode)
    return _print_outcomes(result.outcomes)


def watch(spark: SparkSession, options: Namespace) -> int:
    """Append each workbook that this command has not seen before."""
    store = Store(spark, options.store)
    if options.every:
        ingest_workbooks(store, options.input, every=options.every).awaitTermination()
    else:
        ingest_available_workbooks(store, options.input)
    return 0


def check(spark: SparkSession, options: Namespace) -> int:
    """Count the stored rows that break each declared rule."""
    findings = constraints.scorecard(
        _open_existing_store(spark, options).star()
    ).collect()
    for table, column, rule, failing_rows in sorted(findings):
        print(f"{f'{table}.{column}':24}{rule:14}{failing_rows}")
    return int(any(finding.failing_rows for finding in findings))


def report(spark: SparkSession, options: Namespace) -> int:
    """Print the summary and write the brief workbook."""
    star = _load_report_tables(spark, options)
    store = Store(spark, options.store)
    export = reporting.export_of(store, "brief", options.rows_per_file)
    _print_summary(reporting.console_report(star, export, options.at))
    if options.csv:
        CsvExport(spark, f"{store.uri}/reports/csv").write(
            sales.sort_by_date_desc(sales.detail_rows(star))
        )
    return 0


def email(spark: SparkSession, options: Namespace) -> int:
    """Write the detailed workbook and queue the message that carries it."""
    star = _load_report_tables(spark, options)
    store = Store(spark, options.store)
    name, job = (
        ("monthly", reporting.monthly_reports)
        if options.monthly
        else ("detail", reporting.email_report)
    )
    envelope = Envelope(options.sender, options.recipient)
    job(
        star,
        reporting.export_of(store, name, options.rows_per_file),
        reporting.outbox_of(store),
        envelope,
        options.at,
    )
    return 0


def deliver(spark: SparkSession, options: Namespace) -> int:
    """Send the queued messages that have not been delivered."""
    if options.pickup:
        mailer = PickupFolderMailer(files.qualify_path(spark, options.pickup))
    else:
        password = os.environ.get(SMTP_PASSWORD_VARIABLE)
        mailer = SmtpMailer(
            options.smtp_host, options.smtp_port, options.smtp_user, password
        )
    outcomes = delivery.deliver(_open_existing_store(spark, options), mailer)
    counts = dict(outcomes.groupBy("status").count().collect())
    print(f"{counts.get('delivered', 0)} delivered, {counts.get('failed', 0)} failed")
    return int("failed" in counts)


def publish(spark: SparkSession, options: Namespace) -> int:
    """Load the stored tables into the SQL database."""
    database = _database_from_env(spark)
    store = _open_existing_store(spark, options)
    if options.enforce or options.mode == "upsert":
        counts = database_jobs.load_enforced(
            database, store, store.star(), options.mode
        )
        counts.show()
        return 0
    if options.mode == "append":
        outcomes = database_jobs.append(database, store.star(), options.load_name)
    else:
        outcomes = database_jobs.publish(database, store.star(keep_extra=True))
    record_audit(store, f"publish --mode {options.mode}", outcomes)
    return _print_outcomes(outcomes)


def extract(spark: SparkSession, options: Namespace) -> int:
    """Copy the three tables from the SQL database, or bring an earlier copy up to date."""
    database = _database_from_env(spark)
    if absent := [spec.name for spec in TABLES if not database.has_table(spec.name)]:
        raise ValueError(f"the database has no table {', '.join(absent)}")
    database_jobs.extract(database, Store(spark, options.store)).show()
    return 0


def compact(spark: SparkSession, options: Namespace) -> int:
    """Merge the small files of a stored table."""
    table = _open_existing_store(spark, options).table(options.table)
    if not table.exists:
        raise FileNotFoundError(f"no table has been published in {table.uri}")
    print(f"{table.compact(options.file_bytes)} rows rewritten")
    return 0


def query(spark: SparkSession, options: Namespace) -> int:
    """Run a ready-made query over a folder of Parquet tables."""
    rows = discover_queries()[options.name](spark, options.data)
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(truncate=False)
    return 0


def build_parser() -> ArgumentParser:
    source, store, exporting, addressed, selection = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    source.add_argument("input", help="the folder that the files arrive in")
    store.add_argument("store", help="the folder of the tables and reports")
    exporting.add_argument(
        "--at",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="the report's time",
    )
    exporting.add_argument(
        "--rows-per-file", type=int, default=ROWS_PER_FILE, help="default: %(default)s"
    )
    addressed.add_argument("--sender", required=True)
    addressed.add_argument("--recipient", required=True)
    selection.add_argument(
        "--first", type=date.fromisoformat, help="leave out sales before this day"
    )
    selection.add_argument(
        "--last", type=date.fromisoformat, help="leave out sales after this day"
    )
    selection.add_argument(
        "--from-database", action="store_true", help="read the tables over JDBC"
    )

    parser = ArgumentParser(
        prog="tillbook", description=__doc__, fromfile_prefix_chars="@"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Callable, *parents: ArgumentParser) -> ArgumentParser:
        added = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__, parents=parents
        )
        added.set_defaults(job=job)
        return added

    running = command(run, source, store, addressed, exporting)
    running.add_argument("--run-id", help="default: a hash of the files")
    running.add_argument(
        "--database",
        action="store_true",
        help="keep the three tables in the SQL database",
    )
    loading = command(load, source, store)
    loading.add_argument(
        "--mode", choices=["replace", "append", "upsert", "infer"], default="replace"
    )
    loading.add_argument(
        "--csv",
        action="store_true",
        help="read INPUT/<table>/*.csv, to replace or append",
    )
    command(watch, source, store).add_argument(
        "--every", help="keep watching, as in '5 minutes'"
    )
    command(check, store)
    command(report, store, selection, exporting).add_argument(
        "--csv", action="store_true", help="also export CSV"
    )
    mailing = command(email, store, selection, addressed, exporting)
    mailing.add_argument(
        "--monthly",
        action="store_true",
        help="one report and message per calendar month",
    )
    sending = command(deliver, store)
    route = sending.add_mutually_exclusive_group(required=True)
    route.add_argument("--pickup", help="a folder to leave .eml files in")
    route.add_argument(
        "--smtp-host",
        help=f"a mail relay, with its password in {SMTP_PASSWORD_VARIABLE}",
    )
    sending.add_argument("--smtp-port", type=int, default=587)
    sending.add_argument("--smtp-user", help="default: the message's sender")
    publishing = command(publish, store)
    publishing.add_argument(
        "--mode", choices=["replace", "append", "upsert"], default="replace"
    )
    publishing.add_argument(
        "--enforce",
        action="store_true",
        help="keep the declared rules; upsert always does",
    )
    publishing.add_argument(
        "--load-name", help="names an append, so that repeating it adds nothing"
    )
    command(extract, store)
    compacting = command(compact, store)
    compacting.add_argument("--table", default=SALES.name, help="default: %(default)s")
    compacting.add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="default: %(default)s"
    )
    querying = command(query)
    querying.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    querying.add_argument("data", help="the folder of <table>.parquet")
    querying.add_argument(
        "--output",
        help="a new folder for the whole result; default: show its first rows",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 0 only if all of it succeeded."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        return options.job(SparkSession.getActiveSession() or build_session(), options)
    except (AnalysisException, FileNotFoundError, LoadFailed, ValueError) as error:
        log.error("%s", error)
        return 1
