"""Sending queued messages through a mailer on the executors.

A report split across several workbooks is sent as one email per workbook, which keeps email size bounded.
Each email has its own retries, receipt and outcome.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    length,
    substr,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType

from tillbook.files import exists, read_bytes, write_bytes
from tillbook.operators.joins import join_aggregate
from tillbook.plans.reporting import outbox_of
from tillbook.schema import TEXT, struct
from tillbook.scratch import materialize
from tillbook.sources.mail import Mailer, Message
from tillbook.sources.tables import Store
from tillbook.sources.workbook_export import manifests

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 3
RETRY_DELAY_SECONDS = 5

DELIVERY_SCHEMA = struct(
    message_id=TEXT,
    recipient=TEXT,
    subject=TEXT,
    attachment=TEXT,
    status=TEXT,
    attempts=IntegerType(),
    error=TEXT,
)


def _build_email_rows(messages: DataFrame) -> DataFrame:
    """Return one row per workbook in each message's export manifest. Split reports get part numbers in their subjects."""
    folders = [
        folder
        for (folder,) in messages.select("attachment_folder").distinct().collect()
    ]
    join_keys = ["attachment_folder", "attachment"]
    parts_df = (
        manifests(messages.sparkSession, folders).drop("rows").toDF(*join_keys, "part")
    )
    emails_df = join_aggregate(
        messages, parts_df.groupBy(join_keys).count(), join_keys, "left"
    ).join(parts_df, join_keys, "left")
    is_part = col("part") != col("attachment")
    part_number = substr(
        "part", length("attachment") - 3, length("part") - length("attachment") - 1
    )
    overrides = {
        "message_id": concat_ws("-", "message_id", part_number),
        "subject": format_string("%s (%s/%d)", "subject", part_number, "count"),
        "attachment": col("part"),
    }
    return emails_df.withColumns(
        {
            name: when(is_part, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )


def _build_message(email: dict[str, str]) -> Message:
    workbook_path = f"{email['attachment_folder']}/{email['attachment']}"
    if not exists(workbook_path):
        raise FileNotFoundError(workbook_path)
    fields = {
        name: email[name]
        for name in ("message_id", "sender", "recipient", "subject", "body")
    }
    return Message(**fields, attachments=(workbook_path,))


@dataclass(frozen=True)
class _EmailSender:
    mailer: Mailer
    receipts: str
    attempts: int
    pause_seconds: float

    def deliver(self, email: dict[str, str]) -> dict:
        receipt_path = f"{self.receipts}/{email['message_id']}.json"
        if exists(receipt_path):
            return json.loads(read_bytes(receipt_path))
        outcome = {}
        for attempt in range(1, self.attempts + 1):
            if outcome:
                time.sleep(self.pause_seconds)
            try:
                self.mailer(_build_message(email))
            except Exception as error:
                outcome = {
                    "status": "failed",
                    "attempts": attempt,
                    "error": f"{type(error).__name__}: {error}",
                }
            else:
                outcome = {"status": "delivered", "attempts": attempt}
                write_bytes(receipt_path, json.dumps(outcome).encode())
                break
        return outcome

    def deliver_all(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outcomes = [email | self.deliver(email) for email in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(outcomes, to_arrow_schema(DELIVERY_SCHEMA))


def deliver(
    store: Store,
    mailer: Mailer,
    max_attempts: int = MAX_ATTEMPTS,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Try to send every undelivered email in the outbox, append the outcomes to `deliveries`, and return them.

    Failed emails, including those with a missing workbook, stay queued for the next call. A task writes a
    receipt as soon as the mailer accepts an email, so task or job retries do not resend it. Only a crash
    between those two steps can cause a duplicate, which has the same `message_id`. Once all its emails are
    sent, a message is recorded in `sent_messages` and no longer needs its files.
    """
    spark = store.spark
    if spark.sparkContext.getConf().get("spark.speculation", "false").lower() == "true":
        log.warning(
            "spark.speculation is on: two copies of a task may both send the message they are at"
        )
    deliveries_table = store.table("deliveries", DELIVERY_SCHEMA)
    sent_table = store.table("sent_messages", struct(message_id=TEXT))
    unsent_df = (
        outbox_of(store).read().join(sent_table.read(), "message_id", "left_anti")
    )
    delivered_df = deliveries_table.read().where(col("status") == "delivered")
    pending_df = _build_email_rows(unsent_df).join(
        delivered_df, "message_id", "left_anti"
    )
    sender = _EmailSender(
        mailer, f"{store.uri}/receipts", max_attempts, retry_delay_seconds
    )
    repartitioned_df = pending_df.repartition(
        spark.sparkContext.defaultParallelism, "message_id"
    )
    outcomes_df = materialize(
        repartitioned_df.mapInArrow(sender.deliver_all, DELIVERY_SCHEMA)
    )
    deliveries_table.append(outcomes_df)
    failed_ids_df = outcomes_df.where(col("status") == "failed").select(
        substring_index("message_id", "-", 1)
    )
    sent_table.append(unsent_df.select("message_id").subtract(failed_ids_df))
    return outcomes_df
