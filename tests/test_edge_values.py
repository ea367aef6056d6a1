"""Values at the edge of what the parsers accept."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from logsieve.functions.cipher import decrypt_column, encrypt_column
from logsieve.functions.json_members import parse_members
from logsieve.functions.stamps import parse_stamp
from logsieve.operators.access import entries
from logsieve.operators.lookups import properties
from logsieve.plans.routing import route_rule_list
from logsieve.sinks.tables import existing_table, upsert_by_key


@pytest.mark.parametrize("end", ["\n", "\r", "\u0085", "\u2028"])
def test_a_line_break_at_the_end_is_no_part_of_a_value(spark, end):
    row = spark.range(1).select(
        parse_stamp(F.lit("2017-03-1315:20:31" + end)).alias("stamp"),
        decrypt_column(F.concat(encrypt_column(F.lit("x"), "k" * 16, "v" * 16), F.lit("\u2028")), "k" * 16,
                       "v" * 16).alias("plain")).first()
    assert row.stamp is None and row.plain is None
    line = spark.createDataFrame([("2017-03-1315:20:31 api user 5" + end,)], "text string")
    assert entries(line).count() == 0


def test_deeply_nested_objects_are_read(spark):
    deep = '{"STATUS":"404","x":' + "[" * 20_000 + "]" * 20_000 + ',"n":1.50}'
    ok, found = parse_members(deep, None)
    assert ok and found["STATUS"] == {"type": "string", "text": "404"}
    assert found["n"] == {"type": "number", "text": "1.50"} and found["x"]["type"] == "array"
    for broken in (deep[:-1], deep + "x", deep.replace("]]]", "]],]", 1), deep.replace('"n":', '"n"')):
        assert parse_members(broken, None) == (False, None)


def test_long_property_keys_and_empty_logical_lines(spark):
    long = "k" * 100_000
    files = spark.createDataFrame([("a", bytearray(f"{long}={long}\n\\\n\nb=1\n".encode()))], "path string, content binary")
    assert {(r.key, r.value) for r in properties(files).collect()} == {(long, long), ("b", "1")}


def test_an_unreadable_target_keeps_its_rows(spark, scratch):
    path = scratch + "/t"
    rows = spark.createDataFrame([(1, "a")], "k int, day string")
    assert existing_table(spark, path, rows.schema) is None
    upsert_by_key(spark, rows, path, ["k"], ["day"])
    upsert_by_key(spark, rows.withColumn("k", F.lit(2)), path, ["k"], ["day"])
    assert spark.read.parquet(path).count() == 2
    assert existing_table(spark, path, rows.schema).count() == 2


def test_small_partitions_are_written_as_one_file(spark, scratch):
    target = Path(scratch, "rebalanced")
    rows = spark.range(0, 200, 1, 8).select("id", (F.col("id") % 3).alias("day"))
    upsert_by_key(spark, rows, str(target), ["id"], ["day"])
    assert [len(list(day.glob("*.parquet"))) for day in target.glob("day=*")] == [1, 1, 1]


def test_rules_find_escaped_and_missing_members(spark, scratch):
    # Made-up events: the operand spelled out, escaped, missing, null and absent.
    texts = ['{"STATUS":"404"}', '{"STATUS":"4\\u00304"}', '{"\\u0053TATUS":"404","age":1}', '{"age":null}', '{"age":"18"}',
             '{"STATUS":404}', '404', None]
    rows = [("api_events", 0, i, t if t is None else bytearray(t.encode())) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, value binary").write.parquet(
        scratch + "/kafka_records.parquet")
    found = lambda *rule: sorted(r.kafka_offset for r in route_rule_list(spark, scratch, [("r", *rule)]).collect())
    assert found("STATUS", "string", "404") == [0, 1, 2]
    assert found("STATUS", "text", "404") == [0, 1, 2, 5]
    assert found("age", "text", "null") == [0, 1, 3, 5]
    assert found("age", "text", None) == []
