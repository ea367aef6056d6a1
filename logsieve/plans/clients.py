"""Jobs about the clients that events come from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.functions.json_members import string_member
from logsieve.operators.networks import address_bits, network_table, with_network
from logsieve.plans.events import error_status, events
from logsieve.sources.records import EVENTS_TOPIC, TOPIC_RECORD_ID, distinct_records

NETWORKS = ("192.0.2.0/24", "192.0.2.0/28", "198.51.100.0/24", "198.51.100.128/25", "203.0.113.64/26",
            "2001:db8::/32", "2001:db8::80/121")


def traffic_per_network(spark: SparkSession, tables_dir: str, networks: Sequence[str] = NETWORKS,
                        topic: str = EVENTS_TOPIC) -> DataFrame:
    """Clients, events and errors per network; each address counts in the most specific block that contains it.

    Addresses outside all blocks count as ``other``; events whose ip is no address
    count nowhere.  Events are summed up per ip text first, so a hot client is one row
    by the time its network is looked up.
    """
    ip = string_member(F.col("event"), "ip").alias("ip")
    rows = events(spark, tables_dir, ["STATUS", "ip"], topic, extra=()).select(
        *TOPIC_RECORD_ID, ip, error_status(F.col("event")).alias("is_error")).where(F.col("ip").isNotNull())
    texts = (distinct_records(rows, TOPIC_RECORD_ID).groupBy("ip")
             .agg(F.count("*").alias("events"), F.count_if("is_error").alias("errors")))
    addresses = (texts.withColumn("bits", address_bits(F.col("ip"))).where(F.col("bits").isNotNull())
                 .groupBy("bits").agg(F.sum("events").alias("events"), F.sum("errors").alias("errors")))
    return (with_network(addresses.checkpoint(), network_table(spark, networks))
            .groupBy(F.coalesce("network", F.lit("other")).alias("network"))
            .agg(F.count("*").alias("clients"), F.sum("events").alias("events"), F.sum("errors").alias("errors")))
