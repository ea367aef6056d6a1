"""Plan-level invariants: one scan, one parse, results independent of partitioning."""

from __future__ import annotations

import re
from collections import Counter

import pytest

import brute as B
from logsieve.plans import access, events, routing


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [routing.route_status_ip_age_batch, events.status_counts_per_day,
                                 events.json_field_type_counts, routing.reconcile_routing_counts],
                         ids=lambda f: f.__name__)
def test_events_are_scanned_and_parsed_once(spark, sf01, job):
    df = job(spark, sf01)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert len(re.findall(r"Scan parquet", physical(df))) == 1
    assert len(re.findall(r"ArrowEvalPython", physical(df))) == 1
    assert "EqualTo(topic,api_events)" in plan


def test_access_entries_are_parsed_without_python(spark, sf01):
    df = access.parse_access_entries(spark, sf01)
    df.write.format("noop").mode("overwrite").save()
    assert "ArrowEvalPython" not in physical(df) and "BatchEvalPython" not in physical(df)


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_results_do_not_depend_on_partitioning(spark, sf01, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = Counter(tuple(r) for r in routing.route_status_ip_age_batch(spark, sf01).collect())
        assert got == B.multiset(B.flagship(sf01))
        counts = {r.rule_id: r.matches for r in routing.rule_match_counts(spark, sf01).collect()}
        assert counts["status"] + counts["ip"] + counts["age"] == sum(got.values())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
