"""Hand-built rows for the corner cases of each rule.

All rows are made up for these tests; IP addresses are documentation ranges.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logsieve.functions.json_members import parse_members
from logsieve.plans import access, events, lookups, records, routing, secrets
from logsieve.streaming import jobs

T0 = dt.datetime(2026, 3, 1, 0, 0, tzinfo=dt.timezone.utc)

RECORD_SCHEMA = pa.schema([("topic", pa.string()), ("kafka_partition", pa.int32()),
                           ("kafka_offset", pa.int64()), ("kafka_ts", pa.timestamp("us", tz="UTC")),
                           ("key", pa.binary()), ("value", pa.binary())])
FILE_SCHEMA = pa.schema([("path", pa.string()), ("modification_time", pa.timestamp("us", tz="UTC")),
                         ("length", pa.int64()), ("content", pa.binary())])

# Made-up JSON events: which of the status / ip / age rules each one matches.
EVENTS = [
    ('{"STATUS":"404","ip":"192.0.2.1","age":18}', {"status", "ip", "age"}),
    ('{"STATUS":"404","ip":"192.0.2.9","age":30}', {"status"}),
    ('{"STATUS":404}', set()),
    ('{"status":"404"}', set()),
    ('{"STATUS":" 404"}', set()),
    ('{"STATUS":"200","ip":"192.0.2.1","age":"18"}', {"ip", "age"}),
    ('{"age":18.0}', set()),
    ('{"STATUS":null,"ip":null,"age":null}', set()),
    ('{"req":{"STATUS":"404"}}', set()),
    ('{ "STATUS" : "404", "msg":"未找到" }', {"status"}),
    ('{"age":18.50}', set()),
    ('{"age":true,"ip":["192.0.2.1"]}', set()),
    ('{"STATUS":"500","STATUS":"404"}', {"status"}),
    (' \t{"STATUS":"404"}\n', {"status"}),
    ('{"IP":"192.0.2.1","ip":" 192.0.2.1"}', set()),
]
REJECTED = ['{"STATUS":"404"', '[1]', 'null', '', "{'STATUS':'404'}", '{"STATUS":"404"} x',
            '{"a":1}{"b":2}', '{"a":NaN}', '\ufeff{"a":1}']


def write_tables(folder, recs=(), props=(), kv=(), zips=(), secrets_rows=()):
    rows = [{"topic": t, "kafka_partition": 0, "kafka_offset": i, "kafka_ts": T0 + dt.timedelta(seconds=i),
             "key": b"k", "value": v} for i, (t, v) in enumerate(recs)]
    pq.write_table(pa.Table.from_pylist(rows, RECORD_SCHEMA), f"{folder}/kafka_records.parquet")
    for name, files in (("props_files", props), ("kv_dir_files", kv), ("kv_zip_archives", zips)):
        frows = [{"path": p, "modification_time": T0, "length": len(c), "content": c} for p, c in files]
        pq.write_table(pa.Table.from_pylist(frows, FILE_SCHEMA), f"{folder}/{name}.parquet")
    srows = [{"field_id": i, "account_id": i % 3, "field_name": "note", "plaintext": p,
              "stored_cipher": c} for i, (p, c) in enumerate(secrets_rows)]
    schema = pa.schema([("field_id", pa.int64()), ("account_id", pa.int64()), ("field_name", pa.string()),
                        ("plaintext", pa.string()), ("stored_cipher", pa.string())])
    pq.write_table(pa.Table.from_pylist(srows, schema), f"{folder}/account_secrets.parquet")
    return folder


@pytest.fixture
def event_tables(scratch):
    recs = [("api_events", t.encode()) for t, _ in EVENTS]
    recs += [("api_events", t.encode()) for t in REJECTED]
    recs += [("api_events", None), ("api_events", b'{"STATUS":"404","x":"\xff"}')]
    return write_tables(scratch, recs,
                        props=[("file:/data/conf/ip.txt", b"ip=192.0.2.1\n")],
                        kv=[("file:/data/lookup/age/a.txt", b"age:18\n")])


def texts(df, col="kafka_value"):
    return sorted(r[col] for r in df.collect())


def test_parser_keeps_literals_and_last_duplicate():
    ok, m = parse_members('{"a":18.50,"b":1e2,"a":-0.0,"c":"\\u00e9"}', None)
    assert ok and m["a"] == {"type": "number", "text": "-0.0"}
    assert m["b"]["text"] == "1e2" and m["c"]["text"] == "é"
    for bad in REJECTED + [None]:
        assert parse_members(bad, None)[0] is False


def test_rules_fan_out_once_per_rule(spark, event_tables):
    out = routing.route_status_ip_age_batch(spark, event_tables).collect()
    got = sorted((r.kafka_value, r.rule_id) for r in out)
    want = sorted((t, rid) for t, ids in EVENTS for rid in ids)
    assert got == want
    streamed = jobs.route_status_ip_age_messages(spark, event_tables).collect()
    assert sorted((r.kafka_value, r.rule_id) for r in streamed) == want


def test_single_rule_filters(spark, event_tables):
    status = [t for t, ids in EVENTS if "status" in ids]
    assert texts(events.filter_status_string(spark, event_tables)) == sorted(status)
    assert texts(events.filter_status_string(spark, event_tables, " 404 ")) == sorted(status)
    age = [t for t, ids in EVENTS if "age" in ids]
    assert texts(events.filter_age_text(spark, event_tables)) == sorted(age)
    nulls = ['{"STATUS":404}', '{"status":"404"}', '{"STATUS":" 404"}',
             '{"STATUS":null,"ip":null,"age":null}', '{"req":{"STATUS":"404"}}',
             '{ "STATUS" : "404", "msg":"未找到" }', '{"STATUS":"500","STATUS":"404"}',
             ' \t{"STATUS":"404"}\n', '{"IP":"192.0.2.1","ip":" 192.0.2.1"}']
    assert texts(events.filter_age_text(spark, event_tables, "null")) == sorted(nulls)
    ip = [t for t, ids in EVENTS if "ip" in ids]
    assert texts(routing.match_ip_lookup(spark, event_tables)) == sorted(ip)


def test_quarantine_reasons(spark, event_tables):
    out = {r.kafka_offset: r.reject_reason
           for r in records.quarantine_invalid_messages(spark, event_tables).collect()}
    n = len(EVENTS)
    assert all(out[i] is None for i in range(n))
    assert all(out[n + i] == "not_json_object" for i in range(len(REJECTED)))
    assert out[n + len(REJECTED)] == "null_value"
    assert out[n + len(REJECTED) + 1] == "not_utf8"


def test_reconcile_counts_add_up(spark, event_tables):
    r = routing.reconcile_routing_counts(spark, event_tables).first()
    assert r.records == r.rejected + r.events
    assert r.rejected == len(REJECTED) + 2
    assert r.output_rows == sum(len(ids) for _, ids in EVENTS)
    assert r.unmatched == sum(1 for _, ids in EVENTS if not ids)


def test_access_lines_and_stamps(spark, scratch):
    lines = [b"2017-03-1315:20:31 search alice 128", b"  2017-03-1300:30:00\tgeo  bob 7 ",
             b"20170313152031 search carol 1", b"2017-02-3010:00:00 search dave 1",
             b"2017-03-13 15:20:31 search erin 1", b"GET /missing 404", b"",
             b"2017-03-1315:20:31 search frank 99999999999999999999", b"2017-03-1315:20:31 a b c d",
             b"2017-03-1315:20:31 search Alice +5", b"\xff\xfe bad"]
    folder = write_tables(scratch, [("access_log", v) for v in lines])
    stamps = {r.kafka_offset: r for r in access.parse_log_timestamp(spark, folder).collect()}
    assert stamps[0].epoch_ms == 1489389631000
    assert stamps[0].local_ts == dt.datetime(2017, 3, 13, 15, 20, 31)
    assert stamps[1].daystr == "" and stamps[1].local_ts is None
    for i in (2, 3, 4, 5, 6):
        assert stamps[i].epoch_ms is None
    assert 10 not in stamps
    utc = {r.kafka_offset: r.epoch_ms for r in access.parse_log_timestamp(spark, folder, "UTC").collect()}
    assert utc[0] == 1489418431000
    days = {r.kafka_offset: r.day_text for r in access.derive_log_day(spark, folder).collect()}
    assert days[0] == "2017-03-13" and days[3] is None
    entries = {r.kafka_offset: r for r in access.parse_access_entries(spark, folder).collect()}
    assert sorted(entries) == [0, 1]
    assert entries[1].user_name == "bob" and entries[1].flow == 7 and entries[1].api == "geo"


def test_properties_files(spark, scratch):
    content = (b"# comment \\\nip=192.0.2.1\n  ip : 192.0.2.2\nip 192.0.2.3\nspace=192.0.2.4 \n"
               b"flag\nurl=a=b:c\n! bang\n\ngreeting=caf\\u00e9 \\\n    au lait\ntab\\tkey=x\n"
               b"key\\=with\\:sep=v\npath=C:\\\\logs\r\nlatin=r\xe9sum\xe9\nempty=\ncont=a\\\n\nnext=1\n"
               b"pair=\\uD83D\\uDE00\nodd=\\\\\\\nend")
    folder = write_tables(scratch, props=[("file:/p.properties", content)])
    got = {r.key: r.value for r in lookups.parse_properties_lookup(spark, folder).collect()}
    assert got["ip"] == "192.0.2.3"
    assert got["space"] == "192.0.2.4 " and got["flag"] == "" and got["url"] == "a=b:c"
    assert got["greeting"] == "café au lait" and got["tab\tkey"] == "x"
    assert got["key=with:sep"] == "v" and got["path"] == "C:\\logs"
    assert got["latin"] == "résumé" and got["empty"] == "" and got["cont"] == "a"
    assert got["next"] == "1" and got["pair"] == "\U0001F600" and got["odd"] == "\\end"
    assert "#" not in "".join(got) and "! bang" not in got


def test_kv_directory_and_zip(spark, scratch):
    edge = b"age: 18\nt:12:30\na::b\nage: \n:\nage:\nword\n\n  city : Lyon  \r\nAge:21"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("dir/", b"")
        z.writestr("dir/a.txt", b"age:1\nage: 18\n")
        z.writestr("dir/sub/b.txt", b"age:30\nbad\xe9x:1\n", compress_type=zipfile.ZIP_DEFLATED)
    empty = io.BytesIO()
    zipfile.ZipFile(empty, "w").close()
    folder = write_tables(scratch, kv=[("file:/d/b.txt", edge), ("file:/d/a.txt", b"age:18\nage:40")],
                          zips=[("file:/z/good.zip", buf.getvalue()), ("file:/z/empty.zip", empty.getvalue()),
                                ("file:/z/cut.zip", buf.getvalue()[:40])])
    rows = {(r.path, r.line_no): (r.key, r.value) for r in lookups.parse_kv_directory(spark, folder).collect()}
    assert rows[("file:/d/b.txt", 1)] == ("age", "18")
    assert rows[("file:/d/b.txt", 2)] == ("t", "12") and rows[("file:/d/b.txt", 3)] == ("a", "")
    assert rows[("file:/d/b.txt", 4)] == ("age", "") and rows[("file:/d/b.txt", 9)] == ("city", "Lyon")
    assert ("file:/d/b.txt", 5) not in rows and ("file:/d/b.txt", 6) not in rows
    last = {r.key: (r.value, r.n_lines) for r in lookups.last_value_per_lookup_key(spark, folder).collect()}
    assert last["age"] == ("", 4) and last["Age"] == ("21", 1)
    zrows = sorted((r.path, r.entry_index, r.entry_name, r.line_no, r.key, r.value)
                   for r in lookups.parse_kv_zip(spark, folder).collect())
    assert zrows == [("file:/z/good.zip", 1, "dir/a.txt", 1, "age", "1"),
                     ("file:/z/good.zip", 1, "dir/a.txt", 2, "age", " 18"),
                     ("file:/z/good.zip", 2, "dir/sub/b.txt", 1, "age", "30"),
                     ("file:/z/good.zip", 2, "dir/sub/b.txt", 2, "bad\ufffdx", "1")]
    with pytest.raises(lookups.LookupUnavailable):
        lookups.kv_zip_value(spark, folder, "file:/z/cut.zip", "age")
    assert lookups.kv_zip_value(spark, folder, "file:/z/good.zip", "age") == "30"
    assert lookups.kv_zip_value(spark, folder, "file:/z/empty.zip", "age") is None


def test_cipher_known_answers(spark, scratch):
    # Made-up values; the ciphertexts were produced by OpenSSL with the same key and IV.
    pairs = [("hello", "8tz/RY233U1lodc0qdCWKg=="), ("0123456789abcdef", "CbPWGUBcw5u2tcwy4PJpVw=="),
             ("0123456789abcdefg", "CbPWGUBcw5u2tcwy4PJpV4UKJi/ZdFpkIQwFYpLKtbA="),
             ("数据", "Em5dwtfyUyx4Kzyk04ZaMg=="), (" pad\t", "GCNBLWPd35PvCjNmA1mzdg=="), ("", ""),
             (None, None)]
    stored = [c for _, c in pairs] + ["CbPWGUBcw5u2\r\ntcwy4PJpVw==", " 8tz/RY233U1lodc0qdCWKg==\t",
                                      "not base64!", "AAAA", "8tz/RY233U1lodc0qdCWKg="]
    rows = [(p, None) for p, _ in pairs] + [(None, c) for c in stored]
    folder = write_tables(scratch, secrets_rows=rows)
    enc = {r.field_id: r.ciphertext for r in secrets.encrypt_secret_column(spark, folder).collect()}
    for i, (_, c) in enumerate(pairs):
        assert enc[i] == c
    dec = {r.field_id: r.decrypted for r in secrets.decrypt_secret_column(spark, folder).collect()}
    n = len(pairs)
    assert [dec[n + i] for i in range(len(pairs))] == [
        "hello", "0123456789abcdef", "0123456789abcdefg", "数据", "pad", "", None]
    assert dec[2 * n] == "0123456789abcdef" and dec[2 * n + 1] == "hello"
    assert dec[2 * n + 2] is None and dec[2 * n + 3] is None and dec[2 * n + 4] is None


def test_replayed_records_count_once(spark, scratch):
    recs = [("access_log", b"2026-03-0108:00:00 search u_a 5")] * 1
    folder = write_tables(scratch, recs)
    import pyarrow.parquet as pq2
    t = pq2.read_table(f"{folder}/kafka_records.parquet")
    pq2.write_table(pa.concat_tables([t, t]), f"{folder}/kafka_records.parquet")
    assert records.dedupe_replayed_records(spark, folder).count() == 1
    assert access.user_request_stats(spark, folder).first().requests == 1
    assert jobs.stream_dedupe_by_offset(spark, folder).count() == 1


def test_missing_lookup_files_stop_the_job(spark, event_tables):
    from logsieve.plans import routing as routing_plans
    with pytest.raises(lookups.LookupUnavailable):
        lookups.properties_value(spark, event_tables, "file:/data/conf/missing.txt", "ip")
    with pytest.raises(lookups.LookupUnavailable):
        lookups.kv_zip_value(spark, event_tables, "file:/data/lookup/zip/missing.zip", "age")
    with pytest.raises(lookups.LookupUnavailable):
        routing_plans.status_ip_rules(spark, event_tables, ip_path="file:/data/conf/missing.txt")


def test_lookup_without_key_switches_the_rule_off(spark, scratch):
    folder = write_tables(scratch, [("api_events", b'{"ip":"192.0.2.1","age":"null"}')],
                          props=[("file:/data/conf/ip.txt", b"region=west\n")],
                          kv=[("file:/data/lookup/age/a.txt", b"tier:1\n")])
    rules = routing.status_ip_age_rules(spark, folder)
    assert [r.operand for r in rules] == ["404", None, None]
    assert routing.route_status_ip_age_batch(spark, folder).count() == 0
