"""Routing rules and the once-per-matching-rule fan-out.

A rule tests one top-level member of an event:

* mode ``string``: the member is a JSON string equal to the operand;
* mode ``text``: the member's text form (see ``text_form``) equals it.

Rules are independent: an event matching three rules is emitted three times,
once per ``rule_id`` (UNION ALL semantics, never OR).  The fan-out is one
``explode`` over the matching rule ids, so the messages are scanned and
parsed once however many rules there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.functions.json_members import string_member, text_form

STRING = "string"
TEXT = "text"

# Characters U+0000..U+0020, which a trimmed operand loses at its edges.
_EDGE_CHARS = "".join(chr(i) for i in range(0x21))


def trimmed(operand: str | None) -> str | None:
    """The operand without edge characters up to U+0020."""
    return None if operand is None else operand.strip(_EDGE_CHARS)


@dataclass(frozen=True)
class Rule:
    rule_id: str
    field: str
    mode: str
    operand: str | None

    def __post_init__(self):
        if self.mode not in (STRING, TEXT):
            raise ValueError(f"rule {self.rule_id}: mode must be 'string' or 'text'")

    def matches(self, event: Column) -> Column:
        """Boolean column, never null; a rule without operand never matches."""
        if self.operand is None:
            return F.lit(False)
        if self.mode == STRING:
            probe = string_member(event, self.field)
        else:
            probe = text_form(event, self.field)
        return F.coalesce(probe == F.lit(self.operand), F.lit(False))

    def may_match(self, text: Column) -> Column:
        """False only for messages that cannot match, judged before they are parsed.

        A matching message spells the operand out or has an escape in it.  Only
        the text ``null`` also stands for members that are missing.
        """
        if self.operand is None:
            return F.lit(False)
        if self.mode == TEXT and self.operand == "null":
            return F.lit(True)
        return text.contains(F.lit(self.operand)) | text.contains(F.lit("\\"))


def rule_fields(rules: Sequence[Rule]) -> list[str]:
    """The member names the rules read (the parser returns only these)."""
    return sorted({r.field for r in rules})


def flagship_rules(status: str | None, ip: str | None, age: str | None = None,
                   with_age: bool = True) -> list[Rule]:
    """The status, ip and age rules, in that order."""
    rules = [Rule("status", "STATUS", STRING, trimmed(status)),
             Rule("ip", "ip", STRING, ip)]
    if with_age:
        rules.append(Rule("age", "age", TEXT, age))
    return rules


def matched_rule_ids(event: Column, rules: Sequence[Rule]) -> Column:
    """Array holding each matching rule id, null in place of the others."""
    return F.array(*[F.when(r.matches(event), F.lit(r.rule_id)) for r in rules])


def fan_out(df: DataFrame, rules: Sequence[Rule], event_col: str = "event") -> DataFrame:
    """One row per input row and matching rule, with a ``rule_id`` column."""
    ids = matched_rule_ids(F.col(event_col), rules)
    return (df.withColumn("rule_id", F.explode(ids))
              .where(F.col("rule_id").isNotNull()))
