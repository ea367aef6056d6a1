"""Seeded random inputs: many generated files and lines per Spark job.

Generated text is made up for these tests.  Each test builds one table of
random cases, runs the job once and checks every case against the
brute-force model (or, for the cipher, against its round-trip law).
"""

from __future__ import annotations

import random
from collections import Counter

import pytest

import brute as B
from logsieve.plans import access, lookups, secrets
from test_edge_cases import write_tables

PROPERTY_PIECES = ["ip", "key", "a\\=b", "x\\:y", "sp\\ ace", "tab\\tkey", "u\\u00e9", "#", "!",
                   "=", ":", " ", "\t", "\f", "  ", "\\", "\\\\", "value", "1.2.3.4", "caf\\u00e9",
                   "é", "\\n", "\\r", "\\f", "\\q", "a=b:c", "\\uD83D\\uDE00", "\\u12", "\\uZZZZ"]
LINE_ENDS = ["\n", "\r\n", "\r"]


def random_properties(rng: random.Random) -> bytes:
    lines = []
    for _ in range(rng.randint(0, 12)):
        line = "".join(rng.choice(PROPERTY_PIECES) for _ in range(rng.randint(0, 6)))
        if rng.random() < 0.2:
            line += "\\"  # continuation
        lines.append(line + rng.choice(LINE_ENDS))
    text = "".join(lines)
    if rng.random() < 0.3:
        text = text.rstrip("\r\n")
    return text.encode("latin-1", errors="replace")


def test_properties_files_match_model(spark, scratch):
    rng = random.Random(7)
    files = [(f"file:/r/{i:03d}.properties", random_properties(rng)) for i in range(200)]
    folder = write_tables(scratch, props=files)
    got = Counter(tuple(r) for r in lookups.parse_properties_lookup(spark, folder).collect())
    want = Counter()
    for path, content in files:
        last = {}
        for k, v in B.load_properties(content):
            last[k] = v
        want.update((path, k, v) for k, v in last.items())
    assert got == want, (list(want - got)[:3], list(got - want)[:3])


KV_PIECES = ["age", "Age", ":", "::", " ", "\t", "18", "x", "\ufeff", "\u540d\u524d", "\x00", "a b"]


def test_kv_lines_match_model(spark, scratch):
    rng = random.Random(11)
    files = []
    for i in range(100):
        text = "".join("".join(rng.choice(KV_PIECES) for _ in range(rng.randint(0, 5)))
                       + rng.choice(LINE_ENDS) for _ in range(rng.randint(0, 10)))
        files.append((f"file:/d/{i:03d}.txt", text.encode("utf-8")))
    folder = write_tables(scratch, kv=files)
    got = Counter(tuple(r) for r in lookups.parse_kv_directory(spark, folder).collect())
    assert got == B.multiset(B.kv_directory(folder))


ACCESS_PIECES = ["2026-03-0108:00:00", "2026-02-3010:00:00", "20260301", "2026-03-01 08:00:00",
                 "search", "u_\u00e9", "u_e\u0301", "12", "0", "-3", "99999999999999999999",
                 "9223372036854775807", "9223372036854775808", "404", "+7", "\uff11\uff12"]


def test_access_lines_match_model(spark, scratch):
    rng = random.Random(3)
    lines = []
    for _ in range(2000):
        sep = [" ", "\t", "  ", " \t"]
        toks = [rng.choice(ACCESS_PIECES) for _ in range(rng.choice([2, 3, 4, 4, 4, 5]))]
        if rng.random() < 0.7:
            toks[0] = "2026-03-0108:00:00"
        if rng.random() < 0.7:
            toks[-1] = rng.choice(["12", "0", "9223372036854775807"])
        line = "".join(t + rng.choice(sep) for t in toks)
        lines.append((rng.choice(["", " ", "\t"]) + line).encode("utf-8"))
    folder = write_tables(scratch, [("access_log", v) for v in lines])
    got = Counter((r.kafka_offset, r.local_ts, r.day, r.api, r.user_name, r.flow)
                  for r in access.parse_access_entries(spark, folder).collect())
    want = Counter((e["kafka_offset"], e["local_ts"], e["day"], e["api"], e["user_name"], e["flow"])
                   for e in B.entries(folder))
    assert got == want
    assert sum(want.values()) > 100


@pytest.mark.parametrize("seed", [1, 2])
def test_cipher_round_trip_law(spark, scratch, seed):
    rng = random.Random(seed)
    alphabet = ["a", "Z", "0", " ", "\t", "\x00", "\n", "é", "数", "😀", "\x1f", "~"]
    plains = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(500)]
    plains += [None, "", "x" * 16, "y" * 32]
    folder = write_tables(scratch, secrets_rows=[(p, None) for p in plains])
    for r in secrets.encrypt_decrypt_round_trip(spark, folder).collect():
        p = plains[r.field_id]
        if p is None:
            assert (r.ciphertext, r.decrypted, r.ok) == (None, None, None)
        else:
            assert r.ok and r.decrypted == B.java_trim(p), (p, r)
            assert len(r.ciphertext) % 4 == 0 and "\n" not in r.ciphertext
