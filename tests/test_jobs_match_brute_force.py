"""Every job against its brute-force model, on sf0.01 and on the odd tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import brute as B
from logsieve.plans import access, events, lookups, records, routing, secrets
from logsieve.streaming import jobs

FOLDERS = ["sf01", "odd"]


def rows(df) -> list[tuple]:
    """Collected rows; instants as epoch microseconds (no time-zone shift)."""
    cols = [F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType)
            else F.col(f.name) for f in df.schema.fields]
    return [tuple(r) for r in df.select(*cols).collect()]


def same(df, expected) -> None:
    got, want = Counter(rows(df)), Counter(tuple(r) for r in expected)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"missing {sum(missing.values())} e.g. {list(missing)[:3]}; "
        f"extra {sum(extra.values())} e.g. {list(extra)[:3]}")


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def key(r):
    return (r["kafka_partition"], r["kafka_offset"])


# ------------------------------------------------------------------ records

def test_project_message_value(spark, folder):
    want = [(*key(r), B.text_of(r["value"])) for r in B.distinct(folder, "access_log")]
    same(records.project_message_value(spark, folder), want)


def test_dedupe_replayed_records(spark, folder):
    want = [(r["topic"], r["kafka_partition"], r["kafka_offset"], B.micros(r["kafka_ts"]),
             r["key"], r["value"]) for r in B.distinct(folder)]
    out = records.dedupe_replayed_records(spark, folder)
    got = [(t, p, o, ts, bytes(k) if k is not None else None, bytes(v) if v is not None else None)
           for t, p, o, ts, k, v in rows(out)]
    assert Counter(got) == Counter(want)


def test_message_length_stats(spark, folder):
    acc = defaultdict(list)
    for r in B.distinct(folder):
        acc[(r["topic"], r["kafka_partition"])].append(r)
    want = []
    for (t, p), rs in acc.items():
        sizes = [len(r["value"]) for r in rs if r["value"] is not None]
        want.append((t, p, len(rs), sum(r["value"] is None for r in rs), sizes.count(0),
                     min(sizes) if sizes else None, max(sizes) if sizes else None,
                     sum(sizes) if sizes else None,
                     min(r["kafka_offset"] for r in rs), max(r["kafka_offset"] for r in rs)))
    same(records.message_length_stats(spark, folder), want)


def test_messages_per_key(spark, folder):
    per, parts, tot = Counter(), defaultdict(set), Counter()
    for r in B.distinct(folder):
        per[(r["topic"], r["key"])] += 1
        parts[(r["topic"], r["key"])].add(r["kafka_partition"])
        tot[r["topic"]] += 1
    got = {(t, bytes(k) if k is not None else None): (n, s, p)
           for t, k, n, s, p in rows(records.messages_per_key(spark, folder))}
    assert set(got) == set(per)
    for k, n in per.items():
        assert got[k][0] == n and got[k][2] == len(parts[k])
        assert math.isclose(got[k][1], n / tot[k[0]])


def test_heavy_hitter_keys(spark, folder):
    counts = Counter(r["key"] for r in B.distinct(folder))
    n = sum(counts.values())
    got = {(bytes(k) if k is not None else None): c
           for k, c in rows(records.heavy_hitter_keys(spark, folder))}
    for k, c in counts.items():
        if c >= 0.05 * n:
            assert k in got
        if c < 0.04 * n:
            assert k not in got
    for k, c in got.items():
        assert abs(c - counts[k]) <= 0.01 * n


def test_key_sessions(spark, folder):
    by_key = defaultdict(list)
    for r in B.distinct(folder):
        if r["key"] is not None:
            by_key[r["key"]].append((B.micros(r["kafka_ts"]), r["topic"]))
    want = []
    gap = 30 * 60 * 1_000_000
    for k, items in by_key.items():
        items.sort()
        cur = [items[0]]
        for it in items[1:]:
            if it[0] - cur[-1][0] > gap:
                want.append((k, cur[0][0], cur[-1][0], len(cur), len({t for _, t in cur})))
                cur = [it]
            else:
                cur.append(it)
        want.append((k, cur[0][0], cur[-1][0], len(cur), len({t for _, t in cur})))
    got = [(bytes(k), a, b, n, t) for k, a, b, n, t in rows(records.key_sessions(spark, folder))]
    assert Counter(got) == Counter(want)


def _verdict(r, max_bytes=65536):
    v = r["value"]
    if v is None:
        return "null_value"
    t = B.text_of(v)
    if t is None:
        return "not_utf8"
    if len(v) > max_bytes:
        return "too_long"
    if r["topic"] == "api_events" and B.members(t) is None:
        return "not_json_object"
    return None


def test_quarantine_invalid_messages(spark, folder):
    want = [(r["topic"], r["kafka_partition"], r["kafka_offset"], _verdict(r) is None, _verdict(r))
            for r in B.distinct(folder)]
    same(records.quarantine_invalid_messages(spark, folder), want)


def test_reject_reason_counts(spark, folder):
    want = Counter((r["topic"], _verdict(r) or "accepted") for r in B.distinct(folder))
    same(records.reject_reason_counts(spark, folder), [(*k, n) for k, n in want.items()])


def test_flag_messages_containing(spark, folder):
    want = [(*key(r), B.text_of(r["value"])) for r in B.distinct(folder, "access_log")
            if B.text_of(r["value"]) is not None and "404" in B.text_of(r["value"])]
    same(records.flag_messages_containing(spark, folder), want)


def test_select_from_message_view(spark, folder):
    want = [(t,) for _, t in B.access_texts(folder)]
    same(records.select_from_message_view(spark, folder), want)


# ------------------------------------------------------------------- events

def test_extract_json_fields(spark, folder):
    want = []
    for r, _, m in B.events(folder):
        cells = []
        for name in ("STATUS", "ip", "age"):
            cells += list(m.get(name, (None, None)))
        want.append((*key(r), *cells))
    same(events.extract_json_fields(spark, folder), want)


def test_filter_status_string(spark, folder):
    want = [(*key(r), t) for r, t, m in B.events(folder) if B.string_is(m, "STATUS", "404")]
    same(events.filter_status_string(spark, folder), want)


def test_filter_age_text(spark, folder):
    want = [(*key(r), t) for r, t, m in B.events(folder) if B.text_form(m, "age") == "18"]
    same(events.filter_age_text(spark, folder), want)


def test_match_ip_lookup(spark, folder):
    ip = B.properties(folder).get(("file:/data/conf/ip.txt", "ip"))
    want = [(*key(r), t) for r, t, m in B.events(folder) if B.string_is(m, "ip", ip)]
    same(routing.match_ip_lookup(spark, folder), want)


def test_flagship_routing_batch(spark, folder):
    same(routing.route_status_ip_age_batch(spark, folder), B.flagship(folder))


def test_flagship_routing_stream(spark, folder):
    same(jobs.route_status_ip_age_messages(spark, folder), B.flagship(folder))


def test_route_status_messages(spark, folder):
    want = [(p, o, t) for p, o, rid, t in B.flagship(folder) if rid == "status"]
    same(jobs.route_status_messages(spark, folder), want)


def test_route_status_ip_messages(spark, folder):
    want = [r for r in B.flagship(folder) if r[2] != "age"]
    same(jobs.route_status_ip_messages(spark, folder), want)


def test_route_zip_lookup(spark, folder):
    same(jobs.route_status_ip_age_zip_lookup(spark, folder), B.flagship(folder, age="30"))


def test_route_rule_list(spark, folder):
    same(routing.route_rule_list(spark, folder), B.flagship(folder))
    custom = [("s200", "STATUS", "text", "200"), ("none", "ip", "string", None)]
    want = [(*key(r), "s200", t) for r, t, m in B.events(folder) if B.text_form(m, "STATUS") == "200"]
    same(routing.route_rule_list(spark, folder, custom), want)


def test_rule_match_counts_and_reconcile(spark, folder):
    rows_ = B.flagship(folder)
    per = Counter(r[2] for r in rows_)
    anyn = len({(r[0], r[1]) for r in rows_})
    same(routing.rule_match_counts(spark, folder),
         [("status", per["status"]), ("ip", per["ip"]), ("age", per["age"]), ("any", anyn)])
    recs = len(B.distinct(folder, "api_events"))
    evs = len(B.events(folder))
    same(routing.reconcile_routing_counts(spark, folder),
         [(recs, recs - evs, evs, per["status"], per["ip"], per["age"], len(rows_), evs - anyn)])


def test_status_counts_per_day(spark, folder):
    want = Counter()
    for r, _, m in B.events(folder):
        v = m.get("STATUS")
        s = "(missing)" if v is None else (v[1] if v[0] == "string" else "(other)")
        want[(B.utc_day(r["kafka_ts"]), s)] += 1
    same(events.status_counts_per_day(spark, folder), [(*k, n) for k, n in want.items()])


def test_ip_activity(spark, folder):
    acc = {}
    for r, _, m in B.events(folder):
        v = m.get("ip")
        if not v or v[0] != "string":
            continue
        ts = B.micros(r["kafka_ts"])
        a = acc.setdefault(v[1], [0, 0, ts, ts])
        a[0] += 1
        a[1] += B.string_is(m, "STATUS", "404")
        a[2], a[3] = min(a[2], ts), max(a[3], ts)
    same(events.ip_activity(spark, folder), [(ip, *a) for ip, a in acc.items()])


def test_approx_distinct_ips_per_day(spark, folder):
    acc = defaultdict(set)
    for r, _, m in B.events(folder):
        v = m.get("ip")
        if v and v[0] == "string":
            acc[B.utc_day(r["kafka_ts"])].add(v[1])
    got = dict(rows(events.approx_distinct_ips_per_day(spark, folder)))
    assert set(got) == set(acc)
    for d, s in acc.items():
        assert abs(got[d] - len(s)) <= 0.05 * len(s)


def test_json_field_type_counts(spark, folder):
    want = Counter()
    for _, _, m in B.events(folder):
        for name, (kind, _) in m.items():
            want[(name, kind)] += 1
    same(events.json_field_type_counts(spark, folder), [(*k, n) for k, n in want.items()])


def test_error_rate_per_hour(spark, folder):
    import re
    acc = defaultdict(lambda: [0, 0])
    for r, _, m in B.events(folder):
        a = acc[B.micros(B.utc_hour(r["kafka_ts"]))]
        a[0] += 1
        v = m.get("STATUS")
        a[1] += bool(v and v[0] == "string" and re.fullmatch(r"[45][0-9]{2}", v[1]))
    got = {h: (e, x, rate) for h, e, x, rate in rows(events.error_rate_per_hour(spark, folder))}
    assert set(got) == set(acc)
    for h, (e, x) in acc.items():
        assert got[h][:2] == (e, x) and math.isclose(got[h][2], x / e)


def _event_times(folder):
    out = []
    for r, _, m in B.events(folder):
        ets = B.event_ts(m)
        kts = B.micros(r["kafka_ts"])
        if ets is None:
            out.append((*key(r), None, kts, None))
        else:
            e = B.micros(ets)
            out.append((*key(r), e, kts, (kts - e) // 1000))
    return out


def test_parse_event_time(spark, folder):
    same(events.parse_event_time(spark, folder), _event_times(folder))


def test_late_event_report(spark, folder):
    want = [(*r, r[4] // 3_600_000) for r in _event_times(folder)
            if r[4] is not None and r[4] > 3_600_000]
    same(events.late_event_report(spark, folder), want)


# ------------------------------------------------------------------- access

def test_parse_log_timestamp(spark, folder):
    import re
    want = []
    for r, t in B.access_texts(folder):
        daystr = re.match(r"[^ \t]*", t).group(0)
        ts = B.parse_stamp(daystr)
        want.append((*key(r), daystr, ts, B.epoch_ms(ts, "Asia/Shanghai") if ts else None))
    same(access.parse_log_timestamp(spark, folder), want)
    utc = {(p, o): ms for p, o, _, _, ms in rows(access.parse_log_timestamp(spark, folder, "UTC"))}
    for p, o, _, ts, _ in want:
        assert utc[(p, o)] == (B.epoch_ms(ts, "UTC") if ts else None)


def test_derive_log_day(spark, folder):
    import re
    want = []
    for r, t in B.access_texts(folder):
        ts = B.parse_stamp(re.match(r"[^ \t]*", t).group(0))
        want.append((*key(r), ts.date() if ts else None, ts.strftime("%Y-%m-%d") if ts else None))
    same(access.derive_log_day(spark, folder), want)


def test_parse_access_entries(spark, folder):
    want = [(e["kafka_partition"], e["kafka_offset"], B.micros(e["kafka_ts"]), e["local_ts"],
             e["day"], e["api"], e["user_name"], e["flow"]) for e in B.entries(folder)]
    same(access.parse_access_entries(spark, folder), want)


def _user_stats(folder):
    acc = {}
    for e in B.entries(folder):
        a = acc.setdefault(e["user_name"], [0, 0, 0, e["day"], e["day"]])
        a[0] += 1
        a[1] += e["flow"]
        a[2] = max(a[2], e["flow"])
        a[3], a[4] = min(a[3], e["day"]), max(a[4], e["day"])
    return acc


def test_user_request_stats(spark, folder):
    same(access.user_request_stats(spark, folder), [(u, *a) for u, a in _user_stats(folder).items()])


def test_user_day_request_stats(spark, folder, scratch):
    want = [(*k, *v) for k, v in B.user_day_stats(folder).items()]
    target = f"{scratch}/t_user_day_stat"
    same(access.user_day_request_stats(spark, folder, target=target), want)
    # A rerun replaces rows instead of adding them.
    same(access.user_day_request_stats(spark, folder, target=target), want)


def test_day_request_stats(spark, folder):
    acc = defaultdict(lambda: [0, set(), set(), 0])
    for e in B.entries(folder):
        a = acc[e["day"]]
        a[0] += 1
        a[1].add(e["user_name"])
        a[2].add(e["api"])
        a[3] += e["flow"]
    same(access.day_request_stats(spark, folder),
         [(d, a[0], len(a[1]), len(a[2]), a[3]) for d, a in acc.items()])


def test_top_users_by_flow(spark, folder):
    stats = _user_stats(folder)
    order = sorted(stats, key=lambda u: (-stats[u][1], B.binary_key(u)))[:10]
    same(access.top_users_by_flow(spark, folder),
         [(i + 1, u, stats[u][1], stats[u][0]) for i, u in enumerate(order)])


def test_top_users_per_day(spark, folder):
    by_day = defaultdict(list)
    for (d, u), (n, flow, _) in B.user_day_stats(folder).items():
        by_day[d].append((u, flow, n))
    want = []
    for d, items in by_day.items():
        items.sort(key=lambda x: (-x[1], B.binary_key(x[0])))
        want += [(d, i + 1, u, f, n) for i, (u, f, n) in enumerate(items[:3])]
    same(access.top_users_per_day(spark, folder), want)


def test_top_apis_per_day(spark, folder):
    acc = defaultdict(lambda: [0, 0])
    for e in B.entries(folder):
        a = acc[(e["day"], e["api"])]
        a[0] += 1
        a[1] += e["flow"]
    by_day = defaultdict(list)
    for (d, api), (n, f) in acc.items():
        by_day[d].append((api, n, f))
    want = []
    for d, items in by_day.items():
        items.sort(key=lambda x: (-x[1], B.binary_key(x[0])))
        want += [(d, i + 1, api, n, f) for i, (api, n, f) in enumerate(items[:3])]
    same(access.top_apis_per_day(spark, folder), want)


def test_flow_rollup_day_api(spark, folder):
    acc = defaultdict(lambda: [0, 0])
    for e in B.entries(folder):
        for k in ((2, e["day"], e["api"]), (1, e["day"], None), (0, None, None)):
            acc[k][0] += 1
            acc[k][1] += e["flow"]
    same(access.flow_rollup_day_api(spark, folder), [(*k, *v) for k, v in acc.items()])


def test_cumulative_user_flow(spark, folder):
    by_user = defaultdict(list)
    for (d, u), (_, flow, _) in B.user_day_stats(folder).items():
        by_user[u].append((d, flow))
    want = []
    for u, days in by_user.items():
        run = 0
        for i, (d, f) in enumerate(sorted(days)):
            run += f
            want.append((u, d, f, run, i + 1))
    same(access.cumulative_user_flow(spark, folder), want)


def test_approx_flow_quantiles_per_api(spark, folder):
    flows = defaultdict(list)
    for e in B.entries(folder):
        flows[e["api"]].append(e["flow"])
    got = {r[0]: r[1:] for r in rows(access.approx_flow_quantiles_per_api(spark, folder))}
    assert set(got) == set(flows)
    for api, fs in flows.items():
        fs.sort()
        n = len(fs)
        assert got[api][0] == n
        for q, v in zip((0.5, 0.95, 0.99), got[api][1:]):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, f in enumerate(fs) if f == v]
            assert ranks and min(abs(r - exact) for r in ranks) <= max(1, 0.01 * n)


# ------------------------------------------------------------------ lookups

def test_parse_kv_directory(spark, folder):
    same(lookups.parse_kv_directory(spark, folder), B.kv_directory(folder))


def test_last_value_and_conflicts(spark, folder):
    rows_ = sorted(B.kv_directory(folder), key=lambda r: (B.binary_key(r[0]), r[1]))
    last, n, vals, files = {}, Counter(), defaultdict(set), defaultdict(set)
    for path, _, k, v in rows_:
        last[k] = v
        n[k] += 1
        vals[k].add(v)
        files[k].add(path)
    same(lookups.last_value_per_lookup_key(spark, folder), [(k, last[k], n[k]) for k in last])
    want = [(k, len(vals[k]), len(files[k]), last[k], sorted(vals[k], key=B.binary_key))
            for k in last if len(vals[k]) >= 2]
    got = [(k, a, b, w, list(vs)) for k, a, b, w, vs in rows(lookups.lookup_key_conflicts(spark, folder))]
    assert sorted(got) == sorted(want)


def test_parse_kv_zip(spark, folder):
    want, _ = B.kv_zip(folder)
    same(lookups.parse_kv_zip(spark, folder), want)


def test_parse_properties_lookup(spark, folder):
    want = [(p, k, v) for (p, k), v in B.properties(folder).items()]
    same(lookups.parse_properties_lookup(spark, folder), want)


# ---------------------------------------------------------------- streaming

def test_archive_access_messages(spark, folder):
    want = [(*key(r), t) for r, t in B.access_texts(folder)]
    same(jobs.archive_access_messages(spark, folder), want)


def test_archive_access_to_day_folders(spark, folder):
    import re
    want = []
    for r, t in B.access_texts(folder):
        ts = B.parse_stamp(re.match(r"[^ \t]*", t).group(0))
        want.append((*key(r), t, ts.strftime("%Y-%m-%d") if ts else "unparsed"))
    same(jobs.archive_access_to_day_folders(spark, folder), want)


def test_read_topic_stream(spark, folder):
    want = [(r["key"], r["value"], r["topic"], *key(r), B.micros(r["kafka_ts"]))
            for r in B.distinct(folder, "access_log")]
    got = [(bytes(k) if k is not None else None, bytes(v) if v is not None else None, *rest)
           for k, v, *rest in rows(jobs.read_topic_stream(spark, folder))]
    assert Counter(got) == Counter(want)


def test_stream_dedupe_by_offset(spark, folder):
    assert jobs.stream_dedupe_by_offset(spark, folder).count() == len(B.distinct(folder))


def test_hourly_message_volume(spark, folder):
    acc = defaultdict(lambda: [0, 0, 0])
    for r in B.distinct(folder):
        a = acc[(r["topic"], B.micros(B.utc_hour(r["kafka_ts"])))]
        a[0] += 1
        a[1] += r["value"] is None
        a[2] += len(r["value"]) if r["value"] is not None else 0
    same(jobs.hourly_message_volume(spark, folder), [(*k, *v) for k, v in acc.items()])


def test_streaming_user_day_stats(spark, folder):
    same(jobs.streaming_user_day_stats(spark, folder),
         [(*k, *v) for k, v in B.user_day_stats(folder).items()])


def test_approx_distinct_users_per_hour(spark, folder):
    acc = defaultdict(list)
    for e in B.entries(folder):
        acc[e["local_ts"].replace(minute=0, second=0)].append(e["user_name"])
    got = {h: (u, n) for h, u, n in rows(jobs.approx_distinct_users_per_hour(spark, folder))}
    assert set(got) == set(acc)
    for h, users in acc.items():
        exact = len(set(users))
        assert got[h][1] == len(users) and abs(got[h][0] - exact) <= 0.05 * exact


def test_windowed_rule_counts(spark, folder):
    ts = {key(r): B.micros(r["kafka_ts"]) for r in B.distinct(folder, "api_events")}
    acc = Counter()
    for p, o, rid, _ in B.flagship(folder):
        start = ts[(p, o)] - ts[(p, o)] % 60_000_000
        acc[(start, start + 60_000_000, rid)] += 1
    same(jobs.windowed_rule_counts(spark, folder), [(*k, n) for k, n in acc.items()])


def test_sliding_404_counts_per_ip(spark, folder):
    acc = Counter()
    for r, _, m in B.events(folder):
        v = m.get("ip")
        if not (B.string_is(m, "STATUS", "404") and v and v[0] == "string"):
            continue
        t = B.micros(r["kafka_ts"])
        last = t - t % 60_000_000
        for i in range(5):
            start = last - i * 60_000_000
            acc[(start, start + 300_000_000, v[1])] += 1
    same(jobs.sliding_404_counts_per_ip(spark, folder), [(*k, n) for k, n in acc.items()])


def test_backfill_merges_without_duplicates(spark, folder, scratch):
    target = f"{scratch}/routed"
    full = B.flagship(folder)
    same(routing.backfill_routed_messages(spark, folder, target=target), full)
    # Re-running a sub-range leaves the same table, rows outside untouched.
    same(routing.backfill_routed_messages(spark, folder, 3, 40, target=target), full)
    same(routing.backfill_routed_messages(spark, folder, 3, 40, target=target), full)


# ------------------------------------------------------------------ secrets

def test_round_trip_law(spark, folder):
    out = rows(secrets.encrypt_decrypt_round_trip(spark, folder))
    plain = {r["field_id"]: r["plaintext"] for r in B.table(folder, "account_secrets")}
    for fid, cipher, dec, expected, ok in out:
        if plain[fid] is None:
            assert (cipher, dec, expected, ok) == (None, None, None, None)
        else:
            assert expected == B.java_trim(plain[fid]) and ok is True


def test_equal_ciphertext_groups(spark, folder):
    acc = defaultdict(list)
    for r in B.table(folder, "account_secrets"):
        c = r["stored_cipher"]
        if c is None:
            continue
        c = B.java_trim(c.replace("\r", "").replace("\n", ""))
        if c:
            acc[c].append(r)
    want = [(c, len(rs), len({r["account_id"] for r in rs}), sorted(r["field_id"] for r in rs))
            for c, rs in acc.items() if len(rs) >= 2]
    got = [(c, a, b, list(ids)) for c, a, b, ids in rows(secrets.equal_ciphertext_groups(spark, folder))]
    assert sorted(got) == sorted(want)


# --------------------------------------------------------- monitoring jobs

def test_replayed_deliveries(spark, folder):
    copies = Counter((r["topic"], r["kafka_partition"], r["kafka_offset"])
                     for r in B.table(folder, "kafka_records"))
    acc = defaultdict(lambda: [0, 0, 0])
    for (t, p, _), n in copies.items():
        a = acc[(t, p)]
        a[0] += n
        a[1] += 1
        a[2] += n > 1
    same(records.replayed_deliveries(spark, folder), [(*k, *v) for k, v in acc.items()])


def test_unreadable_lookup_archives(spark, folder):
    _, bad = B.kv_zip(folder)
    assert sorted(r.path for r in lookups.unreadable_lookup_archives(spark, folder).collect()) == sorted(bad)


def test_properties_key_overrides(spark, folder):
    acc = defaultdict(list)
    for f in B.table(folder, "props_files"):
        for k, v in B.load_properties(f["content"]):
            acc[(f["path"], k)].append(v)
    want = [(p, k, len(vs), len(set(vs)), vs[-1]) for (p, k), vs in acc.items() if len(vs) >= 2]
    same(lookups.properties_key_overrides(spark, folder), want)


def test_backfill_replaces_stale_rows_in_range_only(spark, sf01, scratch):
    target = f"{scratch}/routed"
    routing.backfill_routed_messages(spark, sf01, target=target, status="200")
    got = routing.backfill_routed_messages(spark, sf01, 3, 40, target=target, status="404")
    old, new = B.flagship(sf01, status="200"), B.flagship(sf01, status="404")
    want = [r for r in old if not 3 <= r[1] < 40] + [r for r in new if 3 <= r[1] < 40]
    same(got, want)
    assert any(r[2] == "status" and 3 <= r[1] < 40 for r in old)


def test_quarantine_by_hour(spark, folder):
    want = Counter((r["topic"], _verdict(r), B.micros(B.utc_hour(r["kafka_ts"])))
                   for r in B.distinct(folder) if _verdict(r) is not None)
    same(records.quarantine_by_hour(spark, folder), [(*k, n) for k, n in want.items()])


def test_route_counts_per_partition(spark, folder):
    want = Counter((p, rid) for p, _, rid, _ in B.flagship(folder))
    same(routing.route_counts_per_partition(spark, folder), [(*k, n) for k, n in want.items()])


ZONE_SENSITIVE = [test_status_counts_per_day, test_error_rate_per_hour, test_ip_activity,
                  test_parse_event_time, test_parse_log_timestamp, test_derive_log_day,
                  test_parse_access_entries, test_hourly_message_volume,
                  test_windowed_rule_counts, test_sliding_404_counts_per_ip,
                  test_approx_distinct_ips_per_day, test_key_sessions]


@pytest.mark.parametrize("check", ZONE_SENSITIVE, ids=lambda f: f.__name__)
def test_results_do_not_depend_on_session_zone(spark, sf01, check):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        check(spark, sf01)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_event_lag_quantiles_per_hour(spark, folder):
    lags = defaultdict(list)
    for r, _, m in B.events(folder):
        ets = B.event_ts(m)
        if ets is not None:
            k = B.micros(r["kafka_ts"])
            lags[B.micros(B.utc_hour(r["kafka_ts"]))].append((k - B.micros(ets)) // 1000)
    got = {r[0]: r[1:] for r in rows(events.event_lag_quantiles_per_hour(spark, folder))}
    assert set(got) == set(lags)
    for hour, ls in lags.items():
        ls.sort()
        n, (events_, p50, p95, p99, top) = len(ls), got[hour]
        assert events_ == n and top == ls[-1]
        for q, v in zip((0.5, 0.95, 0.99), (p50, p95, p99)):
            ranks = [i + 1 for i, x in enumerate(ls) if x == v]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= max(1, 0.01 * n)
