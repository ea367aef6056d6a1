"""Brute-force models of the jobs, in plain Python over the Parquet files.

Each function follows the job's definition record by record, with no Spark,
so the Spark plans can be checked against it row for row.
"""

from __future__ import annotations

import datetime as dt
import io
import json
import math
import re
import zipfile
from collections import Counter, defaultdict
from functools import lru_cache
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

UTC = dt.timezone.utc


@lru_cache(maxsize=None)
def table(folder: str, name: str) -> tuple:
    return tuple(pq.read_table(f"{folder}/{name}.parquet").to_pylist())


def distinct(folder: str, topic: str | None = None) -> list[dict]:
    seen = {}
    for r in table(folder, "kafka_records"):
        if topic is not None and r["topic"] != topic:
            continue
        seen.setdefault((r["topic"], r["kafka_partition"], r["kafka_offset"]), r)
    return list(seen.values())


def text_of(value: bytes | None) -> str | None:
    if value is None:
        return None
    try:
        return value.decode("utf-8")
    except UnicodeDecodeError:
        return None


# ------------------------------------------------------------------ JSON

class _Num(str):
    pass


class _Obj(list):
    pass


def _bad_constant(x):
    raise ValueError(x)


def members(text: str | None):
    """None when not exactly one JSON object; else {name: (type, text)}."""
    if text is None:
        return None
    dec = json.JSONDecoder(object_pairs_hook=_Obj, parse_int=_Num, parse_float=_Num,
                           parse_constant=_bad_constant)
    try:
        doc = dec.decode(text)
    except ValueError:
        return None
    if not isinstance(doc, _Obj):
        return None
    out = {}
    for k, v in doc:
        if v is None:
            out[k] = ("null", None)
        elif v is True or v is False:
            out[k] = ("boolean", "true" if v else "false")
        elif isinstance(v, _Num):
            out[k] = ("number", str(v))
        elif isinstance(v, str):
            out[k] = ("string", v)
        elif isinstance(v, _Obj):
            out[k] = ("object", None)
        else:
            out[k] = ("array", None)
    return out


def events(folder: str, topic: str = "api_events") -> list[tuple[dict, str, dict]]:
    out = []
    for r in distinct(folder, topic):
        t = text_of(r["value"])
        m = members(t)
        if m is not None:
            out.append((r, t, m))
    return out


def string_is(m: dict, name: str, operand: str | None) -> bool:
    return operand is not None and m.get(name) == ("string", operand)


def text_form(m: dict, name: str) -> str | None:
    v = m.get(name)
    if v is None or v[0] == "null":
        return "null"
    if v[0] in ("string", "number", "boolean"):
        return v[1]
    return None


def flagship(folder: str, status="404", ip="192.0.2.1", age="18") -> list[tuple]:
    rows = []
    for r, t, m in events(folder):
        key = (r["kafka_partition"], r["kafka_offset"])
        if string_is(m, "STATUS", status):
            rows.append((*key, "status", t))
        if string_is(m, "ip", ip):
            rows.append((*key, "ip", t))
        if age is not None and text_form(m, "age") == age:
            rows.append((*key, "age", t))
    return rows


# ------------------------------------------------------------ access lines

STAMP = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[0-9]{2}:[0-9]{2}:[0-9]{2}")


def parse_stamp(s: str):
    if not STAMP.fullmatch(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d%H:%M:%S")
    except ValueError:
        return None


def epoch_ms(local: dt.datetime, zone: str) -> int:
    aware = local.replace(tzinfo=ZoneInfo(zone), fold=0)
    return int(aware.timestamp() * 1000)


def access_texts(folder: str):
    for r in distinct(folder, "access_log"):
        t = text_of(r["value"])
        if t is not None:
            yield r, t


def entries(folder: str) -> list[dict]:
    out = []
    for r, t in access_texts(folder):
        toks = re.split(r"[ \t]+", re.sub(r"^[ \t]+|[ \t]+$", "", t))
        if len(toks) != 4:
            continue
        ts = parse_stamp(toks[0])
        if ts is None or not re.fullmatch(r"[0-9]+", toks[3]) or int(toks[3]) > 2**63 - 1:
            continue
        out.append({"kafka_partition": r["kafka_partition"], "kafka_offset": r["kafka_offset"],
                    "kafka_ts": r["kafka_ts"], "local_ts": ts, "day": ts.date(),
                    "api": toks[1], "user_name": toks[2], "flow": int(toks[3])})
    return out


def user_day_stats(folder: str) -> dict:
    acc = defaultdict(lambda: [0, 0, set()])
    for e in entries(folder):
        a = acc[(e["day"], e["user_name"])]
        a[0] += 1
        a[1] += e["flow"]
        a[2].add(e["api"])
    return {k: (v[0], v[1], len(v[2])) for k, v in acc.items()}


def binary_key(s: str) -> bytes:
    return s.encode("utf-8")


# ------------------------------------------------------------------ times

def utc_day(ts: dt.datetime) -> dt.date:
    return ts.astimezone(UTC).date()


def utc_hour(ts: dt.datetime) -> dt.datetime:
    return ts.astimezone(UTC).replace(minute=0, second=0, microsecond=0)


def event_ts(m: dict):
    v = m.get("ts")
    if v is None:
        return None
    kind, text = v
    if kind == "string":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
            return None
        try:
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)
        except ValueError:
            return None
    if kind == "number" and re.fullmatch(r"-?(0|[1-9][0-9]*)", text):
        ms = int(text)
        try:
            return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=ms)
        except OverflowError:
            return None
    return None


def micros(ts: dt.datetime) -> int:
    d = ts - dt.datetime(1970, 1, 1, tzinfo=UTC)
    return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds


# ------------------------------------------------------------------ lookups

def java_trim(s: str) -> str:
    return s.strip("".join(chr(i) for i in range(0x21)))


def kv_parts(line: str) -> list[str]:
    parts = line.split(":")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def split_lines(text: str) -> list[str]:
    return re.split(r"\r\n|\r|\n", text)


def kv_directory(folder: str) -> list[tuple]:
    rows = []
    for f in table(folder, "kv_dir_files"):
        text = f["content"].decode("utf-8", errors="replace")
        for i, line in enumerate(split_lines(text), start=1):
            p = kv_parts(line)
            if len(p) >= 2:
                rows.append((f["path"], i, java_trim(p[0]), java_trim(p[1])))
    return rows


def kv_zip(folder: str) -> tuple[list[tuple], list[str]]:
    rows, bad = [], []
    for f in table(folder, "kv_zip_archives"):
        try:
            z = zipfile.ZipFile(io.BytesIO(f["content"]))
            entries_ = [(i, z.read(i)) for i in z.infolist() if not i.is_dir()]
        except Exception:
            bad.append(f["path"])
            continue
        for idx, (info, data) in enumerate(entries_, start=1):
            text = data.decode("utf-8", errors="replace")
            for n, line in enumerate(split_lines(text), start=1):
                p = kv_parts(line)
                if len(p) >= 2:
                    rows.append((f["path"], idx, info.filename, n, p[0], p[1]))
    return rows, bad


def load_properties(data: bytes) -> list[tuple[str, str]]:
    """Java Properties.load, character by character (ISO-8859-1 input)."""
    text = data.decode("latin-1")
    physical = split_lines(text)
    logical, cur, cont = [], "", False
    for line in physical:
        s = line.lstrip(" \t\f")
        if not cont and (s == "" or s[0] in "#!"):
            continue
        body = cur + s
        trailing = len(s) - len(s.rstrip("\\"))
        if trailing % 2 == 1:
            cur, cont = body[:-1], True
        else:
            if body:  # a lone backslash before a blank line leaves nothing
                logical.append(body)
            cur, cont = "", False
    if cont and cur:
        logical.append(cur)
    out = []
    for line in logical:
        i, key, esc = 0, [], False
        while i < len(line):
            c = line[i]
            if not esc and c in "=: \t\f":
                break
            esc = (c == "\\") and not esc
            key.append(c)
            i += 1
        rest = line[i:]
        j = 0
        while j < len(rest) and rest[j] in " \t\f":
            j += 1
        if j < len(rest) and rest[j] in "=:":
            j += 1
            while j < len(rest) and rest[j] in " \t\f":
                j += 1
        elif i < len(line) and line[i] in "=:":
            pass
        out.append((unescape("".join(key)), unescape(rest[j:])))
    return out


def unescape(s: str) -> str:
    out, i = [], 0
    while i < len(s):
        c = s[i]
        if c != "\\" or i + 1 >= len(s):
            out.append(c)
            i += 1
            continue
        n = s[i + 1]
        if n == "u" and re.fullmatch(r"[0-9a-fA-F]{4}", s[i + 2:i + 6] or ""):
            out.append(chr(int(s[i + 2:i + 6], 16)))
            i += 6
            continue
        out.append({"t": "\t", "n": "\n", "r": "\r", "f": "\f"}.get(n, n))
        i += 2
    joined = "".join(out)
    try:
        return joined.encode("utf-16", "surrogatepass").decode("utf-16")
    except UnicodeDecodeError:
        return re.sub("[\ud800-\udfff]", "\ufffd", joined)


def properties(folder: str) -> dict:
    out = {}
    for f in table(folder, "props_files"):
        for k, v in load_properties(f["content"]):
            out[(f["path"], k)] = v
    return out


def approx_equal(a: float, b: float) -> bool:
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def multiset(rows) -> Counter:
    return Counter(tuple(r) for r in rows)
