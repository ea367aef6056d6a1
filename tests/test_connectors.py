"""Connector glue that can be checked without a broker or a database."""

from __future__ import annotations

import datetime as dt

import pytest

from logsieve.sinks.tables import append_jdbc
from logsieve.sources.stream import RECORD_SCHEMA, from_kafka_columns

KAFKA_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int")


def test_kafka_columns_match_the_record_table(spark):
    ts = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(b"k", b"v", "api_events", 3, 42, ts, 0)], KAFKA_SCHEMA)
    out = from_kafka_columns(df)
    assert out.schema.simpleString() == spark.createDataFrame([], RECORD_SCHEMA).schema.simpleString()
    row = out.first()
    assert (row.topic, row.kafka_partition, row.kafka_offset, bytes(row.value)) == ("api_events", 3, 42, b"v")


@pytest.mark.parametrize("table", ["t; drop table x", "a b", "1abc", "x.y.z", ""])
def test_jdbc_sink_refuses_non_identifiers(spark, table):
    df = spark.createDataFrame([("x",)], "kafka_value string")
    with pytest.raises(ValueError):
        append_jdbc(df, "jdbc:none://unused", table)
