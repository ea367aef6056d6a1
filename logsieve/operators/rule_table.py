"""Routing rules held in a table: any number of them, matched in one pass.

A rule says that a top-level member equals an operand, so rules are found by an
equi-join of the events' members with the rules' fields and operands.  The cost
of an event depends on its members, not on the number of rules.  Rules can
be valid for a time only: then an event meets those valid when it was recorded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsieve.operators.rules import STRING, TEXT

#: A rule table of up to this many bytes is sent to every task; a larger one is shuffled with the members.
BROADCAST_BYTES = 64 << 20


def table_bytes(table: DataFrame) -> int:
    """About how many bytes the rows of a small table of texts and numbers take."""
    width = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 16 for c in table.columns), F.lit(0))
    return table.agg(F.coalesce(F.sum(width.cast("long")), F.lit(0))).first()[0]


def operand_history(versions: DataFrame) -> DataFrame:
    """Add ``valid_to`` to versions of one operand: the ``valid_from`` of the next, null for the last.

    A version with a null ``operand`` switches the rule off for its time.
    """
    return versions.withColumn("valid_to", F.lead("valid_from").over(Window.orderBy("valid_from")))


def _members(events: DataFrame, rules: DataFrame) -> Column:
    """The members an event can be found by; one that is missing reads ``null`` where a rule asks for that."""
    absent = [r[0] for r in rules.where((F.col("mode") == TEXT) & (F.col("operand") == "null")).select("field").distinct().collect()]
    if not absent:
        return F.col("members")
    missing = F.array_except(F.array(*map(F.lit, absent)), F.col("members.field"))
    as_null = F.transform(missing, lambda f: F.struct(f.alias("field"), F.lit("null").alias("text"), F.lit(False).alias("is_string")))
    return F.concat(F.col("members"), as_null)


def match_rule_table(events: DataFrame, rules: DataFrame, key: list[str], at: str = "kafka_ts",
                     broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """One row per event and matching rule, with the columns of both.

    ``events`` have ``members`` (see ``parse_all_texts``), which is dropped, and are
    identified by ``key``.  ``rules`` have ``field, mode, operand`` and columns of their
    own; names must not clash.  With ``valid_from`` and ``valid_to`` a rule holds from
    the first, inclusive, up to the second; null leaves that side open.  Modes are
    those of ``Rule``.  A null operand matches nothing.  Equal rules match each.
    """
    rules = rules.where(F.col("operand").isNotNull())
    columns = [c for c in rules.columns if c not in ("mode", "valid_from", "valid_to")]
    small = table_bytes(rules) <= broadcast_bytes
    every = events.withColumn("member", F.explode(_members(events, rules))).drop("members")
    asked = every if small else every.select(*dict.fromkeys([*key, *([at] if "valid_from" in rules.columns else [])]), "member")
    on = ((F.col("member.field") == F.col("field")) & (F.col("member.text") == F.col("operand"))
          & ((F.col("mode") != STRING) | F.col("member.is_string")))
    if "valid_from" in rules.columns:
        on = (on & F.coalesce(F.col(at) >= F.col("valid_from"), F.lit(True))
              & F.coalesce(F.col(at) < F.col("valid_to"), F.lit(True)))
    if small:
        return asked.join(F.broadcast(rules), on).select(*[c for c in events.columns if c != "members"], *columns)
    # Only ids and members meet a large table; the events themselves join the matches.
    found = asked.join(rules, on).select(*key, *columns).distinct()
    return events.drop("members").join(found, key).select(*[c for c in events.columns if c != "members"], *columns)
