"""Jobs that match events with whole lookup tables instead of single operands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.functions.json_members import parse_all_texts
from logsieve.operators.lookups import kv_directory_lines, last_value_per_key, properties
from logsieve.operators.rule_table import match_rule_table, operand_history
from logsieve.operators.rules import STRING, TEXT, trimmed
from logsieve.plans.lookups import parse_properties_lookup
from logsieve.sources.records import (EVENTS_TOPIC, TOPIC_RECORD_ID, distinct_records, message_text, read_records,
                                      topic_records)


def member_frame(records: DataFrame) -> DataFrame:
    """Accepted events as ``kafka_partition, kafka_offset, kafka_ts, kafka_value, members``."""
    texts = records.select(*TOPIC_RECORD_ID, "kafka_ts", message_text().alias("kafka_value"))
    candidates = texts.where(F.col("kafka_value").rlike(r"^[ \t\r\n]*\{"))
    return candidates.withColumn("members", parse_all_texts(F.col("kafka_value"))).where(F.col("members").isNotNull())


def property_rules(lookup: DataFrame) -> DataFrame:
    """Rules from ``path, key, value`` rows: the part of the key after its last dot names the member."""
    return lookup.select("path", "key", F.substring_index("key", ".", -1).alias("field"), F.lit(TEXT).alias("mode"),
                         F.col("value").alias("operand"))


def route_by_table(spark: SparkSession, tables_dir: str, rules: DataFrame, topic: str = EVENTS_TOPIC) -> DataFrame:
    """Route events by a table of ``rule_id, field, mode, operand``: one row per event and matching rule.

    The rows are those of ``route_rule_list`` with the same rules, for any number
    of them.  A lookup with many values per key is such a table too.
    """
    frame = member_frame(topic_records(read_records(spark, tables_dir), topic))
    found = match_rule_table(frame, rules.select("rule_id", "field", "mode", "operand"), TOPIC_RECORD_ID)
    return distinct_records(found.select(*TOPIC_RECORD_ID, "rule_id", "kafka_value"), [*TOPIC_RECORD_ID, "rule_id"])


def route_property_rules(spark: SparkSession, tables_dir: str, topic: str = EVENTS_TOPIC) -> DataFrame:
    """Route events by every rule of every properties file; the rule id is ``path#key``."""
    rules = property_rules(parse_properties_lookup(spark, tables_dir))
    return route_by_table(spark, tables_dir, rules.withColumn("rule_id", F.concat("path", F.lit("#"), "key")), topic)


def audit_lookup_rules(spark: SparkSession, tables_dir: str, topic: str = EVENTS_TOPIC) -> DataFrame:
    """How many events each rule of the properties files matches, and when first and last.

    Rules that match nothing stay, with 0 events.  Rules with one field and operand
    are matched once, and only counts are joined back to them.
    """
    rules = property_rules(parse_properties_lookup(spark, tables_dir))
    frame = member_frame(topic_records(read_records(spark, tables_dir), topic)).drop("kafka_value")
    matches = match_rule_table(frame, rules.select("field", "mode", "operand").distinct(), TOPIC_RECORD_ID)
    counts = (distinct_records(matches, [*TOPIC_RECORD_ID, "field", "operand"]).groupBy("field", "operand")
              .agg(F.count("*").alias("events"), F.min("kafka_ts").alias("first_match"), F.max("kafka_ts").alias("last_match")))
    return (rules.drop("mode").join(counts, ["field", "operand"], "left").fillna(0, ["events"])
            .select("path", "key", "field", "operand", "events", "first_match", "last_match"))


def ip_history(files: DataFrame) -> DataFrame:
    """Versions of the ip rule from properties files that have a ``valid_from``."""
    found = properties(files).where(F.col("key") == "ip").select("path", F.col("value").alias("operand"))
    return _history(files, found, "ip", STRING)


def age_history(files: DataFrame) -> DataFrame:
    """Versions of the age rule from ``key:value`` files that have a ``valid_from``."""
    found = last_value_per_key(kv_directory_lines(files), ["line_no"], ["path"]).where(F.col("key") == "age")
    return _history(files, found.select("path", F.col("value").alias("operand")), "age", TEXT)


def _history(files: DataFrame, operands: DataFrame, field: str, mode: str) -> DataFrame:
    versions = operand_history(files.select("path", "valid_from").join(operands, "path", "left"))
    return versions.select(F.lit(field).alias("rule_id"), F.lit(field).alias("field"), F.lit(mode).alias("mode"),
                           "operand", "valid_from", "valid_to")


def route_by_history(spark: SparkSession, tables_dir: str, ip_files: DataFrame, age_files: DataFrame,
                     status: str = "404", topic: str = EVENTS_TOPIC) -> DataFrame:
    """Route events by the ip and age operands that were valid when each event was recorded.

    Both file listings (``path, content, valid_from``) hold successive versions of a
    lookup file.  While none is valid, or the valid one lacks the key, the rule is
    off.  The status rule always holds.  ``operand`` is the value that matched.
    """
    always = spark.createDataFrame([("status", "STATUS", STRING, trimmed(status))], "rule_id string, field string, mode string, operand string")
    rules = always.unionByName(ip_history(ip_files), allowMissingColumns=True).unionByName(age_history(age_files))
    frame = member_frame(topic_records(read_records(spark, tables_dir), topic))
    found = match_rule_table(frame, rules, TOPIC_RECORD_ID)
    return distinct_records(found.select(*TOPIC_RECORD_ID, "rule_id", "operand", "kafka_value"), [*TOPIC_RECORD_ID, "rule_id"])
