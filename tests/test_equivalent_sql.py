"""Jobs against their equivalent SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.plans import access, lookups, records, secrets
from logsieve.streaming import jobs

TABLES = ["kafka_records", "kv_dir_files", "account_secrets"]

CASES = {
    "project_message_value": (records.project_message_value, records.PROJECT_MESSAGE_VALUE_SQL),
    "dedupe_replayed_records": (records.dedupe_replayed_records, records.DISTINCT_RECORDS_SQL),
    "message_length_stats": (records.message_length_stats, records.MESSAGE_LENGTH_STATS_SQL),
    "messages_per_key": (records.messages_per_key, records.MESSAGES_PER_KEY_SQL),
    "heavy_hitter_keys": (records.heavy_hitter_keys, records.HEAVY_HITTER_KEYS_SQL),
    "key_sessions": (records.key_sessions, records.KEY_SESSIONS_SQL),
    "flag_messages_containing": (records.flag_messages_containing, records.FLAG_MESSAGES_CONTAINING_SQL),
    "select_from_message_view": (records.select_from_message_view, records.SELECT_FROM_MESSAGE_VIEW_SQL),
    "hourly_message_volume": (jobs.hourly_message_volume, records.HOURLY_MESSAGE_VOLUME_SQL),
    "read_topic_stream": (jobs.read_topic_stream, records.READ_TOPIC_STREAM_SQL),
    "archive_access_messages": (jobs.archive_access_messages, records.ARCHIVE_ACCESS_MESSAGES_SQL),
    "stream_dedupe_by_offset": (jobs.stream_dedupe_by_offset, records.DISTINCT_RECORDS_SQL),
    "parse_access_entries": (access.parse_access_entries, access.PARSE_ACCESS_ENTRIES_SQL),
    "user_request_stats": (access.user_request_stats, access.USER_REQUEST_STATS_SQL),
    "user_day_request_stats": (access.user_day_request_stats, access.USER_DAY_REQUEST_STATS_SQL),
    "streaming_user_day_stats": (jobs.streaming_user_day_stats, access.USER_DAY_REQUEST_STATS_SQL),
    "day_request_stats": (access.day_request_stats, access.DAY_REQUEST_STATS_SQL),
    "top_users_by_flow": (access.top_users_by_flow, access.TOP_USERS_BY_FLOW_SQL),
    "top_users_per_day": (access.top_users_per_day, access.TOP_USERS_PER_DAY_SQL),
    "top_apis_per_day": (access.top_apis_per_day, access.TOP_APIS_PER_DAY_SQL),
    "flow_rollup_day_api": (access.flow_rollup_day_api, access.FLOW_ROLLUP_DAY_API_SQL),
    "cumulative_user_flow": (access.cumulative_user_flow, access.CUMULATIVE_USER_FLOW_SQL),
    "parse_log_timestamp": (access.parse_log_timestamp, access.PARSE_LOG_TIMESTAMP_SQL),
    "derive_log_day": (access.derive_log_day, access.DERIVE_LOG_DAY_SQL),
    "parse_kv_directory": (lookups.parse_kv_directory, lookups.PARSE_KV_DIRECTORY_SQL),
    "last_value_per_lookup_key": (lookups.last_value_per_lookup_key, lookups.LAST_VALUE_PER_LOOKUP_KEY_SQL),
    "lookup_key_conflicts": (lookups.lookup_key_conflicts, lookups.LOOKUP_KEY_CONFLICTS_SQL),
    "list_missing_offsets": (records.list_missing_offsets, records.LIST_MISSING_OFFSETS_SQL),
    "replayed_deliveries": (records.replayed_deliveries, records.REPLAYED_DELIVERIES_SQL),
    "equal_ciphertext_groups": (secrets.equal_ciphertext_groups, secrets.EQUAL_CIPHERTEXT_GROUPS_SQL),
    "archive_access_to_day_folders": (jobs.archive_access_to_day_folders,
                                      access.ARCHIVE_ACCESS_TO_DAY_FOLDERS_SQL),
}


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return int((v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    cols = [F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType)
            else F.col(f.name) for f in df.schema.fields]
    return Counter(tuple(norm(v) for v in r) for r in df.select(*cols).collect())


def duck_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return Counter(tuple(norm(v) for v in r) for r in con.execute(sql).fetchall())


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_job_equals_equivalent_sql(spark, request, name, folder_name):
    folder = request.getfixturevalue(folder_name)
    job, sql = CASES[name]
    got, want = spark_rows(job(spark, folder)), duck_rows(folder, sql)
    assert not (want - got) and not (got - want), (
        f"missing {list(want - got)[:3]} extra {list(got - want)[:3]}")


def test_shares_are_fractions(spark, sf01):
    total = Counter()
    for r in records.messages_per_key(spark, sf01).collect():
        total[r.topic] += r.share
    assert all(math.isclose(v, 1.0) for v in total.values())
