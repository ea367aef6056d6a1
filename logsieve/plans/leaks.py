"""Stored secrets that turn up in logged messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.operators.text_search import find_texts
from logsieve.sources.records import RECORD_ID, distinct_records


def leaked_secrets(messages: DataFrame, secrets: DataFrame) -> DataFrame:
    """One row per message and stored secret that its text contains.

    ``messages`` are deliveries with ``topic, kafka_partition, kafka_offset, text``;
    copies count once and null texts are not searched.  ``secrets`` are rows of the
    table of stored secrets, of which empty plaintexts are left out.  Fields that
    share a plaintext give a row each.
    """
    searched = messages.select(*RECORD_ID, "text").where(F.col("text").isNotNull())
    found = distinct_records(find_texts(searched, secrets.select(F.col("plaintext").alias("needle"))), RECORD_ID)
    fields = secrets.select("field_id", "account_id", "field_name", F.col("plaintext").alias("needle"))
    return found.join(fields, "needle").select(*RECORD_ID, "field_id", "account_id", "field_name")
