"""Conversations of many layouts in one chat format, with the text to learn from marked.

Records come as rows of single turns, lists of messages, prompts with answers or
instructions with outputs, also mixed in one table.  A record's fingerprint is a
hash of the paths of the fields it has.  It selects a declared mapping, which
says how the fields become turns.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, combinations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from logsieve.llm.tables import free_name

START, END = "<|im_start|>", "<|im_end|>\n"


@dataclass(frozen=True)
class Layout:
    """One arrangement of fields: pairs of a role and the path of its text.

    A role is a path too if it has a ``$`` before it.  ``list[].member`` is a path
    into a list of structs; role and text then come from the same element.
    ``optional`` paths may be missing from a record.
    """

    name: str
    turns: tuple[tuple[str, str], ...]
    optional: tuple[str, ...] = ()
    #: Names that stand for others in this layout's roles.
    roles: tuple[tuple[str, str], ...] = ()

    @property
    def paths(self) -> list[str]:
        return sorted({p.removeprefix("$") for turn in self.turns for p in turn if p == turn[1] or p.startswith("$")})


LAYOUTS = (
    Layout("turn", (("$role", "text"),), optional=("role", "text")),
    Layout("messages", (("$messages[].role", "messages[].content"),), optional=("messages[].content",)),
    Layout("speakers", (("$conversations[].from", "conversations[].value"),), optional=("conversations[].value",),
           roles=(("human", "user"), ("gpt", "assistant"))),
    Layout("instruction", (("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")),
           optional=("system", "input")),
    Layout("completion", (("system", "system"), ("user", "prompt"), ("assistant", "completion")), optional=("system",)),
    Layout("response", (("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=("system",)),
    Layout("answer", (("user", "question"), ("assistant", "answer"))),
)


def field_paths(schema: StructType) -> set[str]:
    """Paths of all fields of a table, those inside lists of structs included."""
    found = set()
    for f in schema.fields:
        inner = f.dataType.elementType if isinstance(f.dataType, ArrayType) else None
        found |= {f"{f.name}[].{m.name}" for m in inner.fields} if isinstance(inner, StructType) else {f.name}
    return found


def _present(path: str) -> Column:
    """Whether a record has a value at ``path``."""
    outer, _, member = path.partition("[].")
    return F.exists(outer, lambda x: x[member].isNotNull()) if member else F.col(outer).isNotNull()


def _turns(layout: Layout, have: set[str]) -> Column:
    """The turns of a record of this layout, as an array of ``role, text``."""
    names = F.create_map(*[F.lit(x) for pair in layout.roles for x in pair]) if layout.roles else None
    called = lambda role: F.coalesce(names[role], role) if layout.roles else role
    turn = lambda role, text: F.struct(F.coalesce(role.cast("string"), F.lit("")).alias("role"),
                                       F.coalesce(text.cast("string"), F.lit("")).alias("text"))
    parts = []
    for role, text in layout.turns:
        outer, _, member = text.partition("[].")
        if member:
            speaker = role.partition("[].")[2]
            parts.append(F.transform(outer, lambda x: turn(called(x[speaker]), x[member] if text in have else F.lit(None))))
        elif role.startswith("$"):
            value = lambda p: F.col(p) if p in have else F.lit(None)
            parts.append(F.array(turn(called(value(role[1:])), value(text))))
        elif text in have:
            parts.append(F.when(F.col(text).isNotNull() | F.lit(text not in layout.optional),
                                F.array(turn(F.lit(role), F.col(text)))).otherwise(F.array().cast("array<struct<role:string,text:string>>")))
    return F.concat(*parts)


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Every record's turns: ``conv_id, turn, position, layout, role, text``.

    ``records`` need ``conv_id`` and may have ``turn``, which orders the records of a
    conversation; ``position`` orders the turns of one record.  Tables of different
    layouts can be put together with ``unionByName(..., allowMissingColumns=True)``.
    Fields that no layout names are ignored.  A record whose fields fit no layout gives
    one row with null ``layout``, ``role`` and ``text``.  Null roles and texts are empty.
    """
    have = field_paths(records.schema)
    usable = [x for x in layouts if set(x.paths) - set(x.optional) <= have and set(x.paths) & have]
    known = sorted({p for x in usable for p in x.paths if p in have})
    fingerprint = free_name(records, "fingerprint")
    records = records.withColumn(fingerprint, F.xxhash64(F.array_join(F.array_compact(F.array(
        [F.when(_present(p), F.lit(p)) for p in known] or [F.lit(None).cast("string")])), ",")))
    turns, name, taken = F.lit(None), F.lit(None).cast("string"), set()
    for layout in reversed(usable):
        free = [p for p in layout.optional if p in have]
        fixed = set(layout.paths) - set(layout.optional)
        prints = {",".join(sorted(fixed | set(some)))
                  for some in chain.from_iterable(combinations(free, n) for n in range(len(free) + 1))} - taken
        taken |= prints
        chosen = F.col(fingerprint).isin([])
        for joined in sorted(prints):
            chosen = chosen | (F.col(fingerprint) == F.xxhash64(F.lit(joined)))
        turns, name = F.when(chosen, _turns(layout, have)).otherwise(turns), F.when(chosen, F.lit(layout.name)).otherwise(name)
    order = F.col("turn").cast("long") if "turn" in have else F.lit(0).cast("long")
    found = records.select("conv_id", order.alias("turn"), name.alias("layout"),
                           F.posexplode_outer(turns.cast("array<struct<role:string,text:string>>")).alias("position", "said"))
    return found.select("conv_id", "turn", F.coalesce("position", F.lit(0)).alias("position"), "layout", "said.role", "said.text")


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, and one more where there are some, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_turns(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Add ``formatted``, ``loss_start`` and ``loss_chars`` to canonical turns.

    A conversation in the chat format is its ``formatted`` values in the order of
    ``turn, position``.  The loss mask covers ``loss_chars`` characters from
    ``loss_start`` (from 0) of each: the text of ``learn_from``, without markers.
    Roles are URL-encoded, so they never end their line early.
    """
    head = F.concat(F.lit(START), F.url_encode("role"), F.lit("\n"))
    learnt = F.col("role") == learn_from
    return (turns.withColumn("formatted", F.concat(head, escape(F.col("text")), F.lit(END)))
            .withColumn("loss_start", F.length(head))
            .withColumn("loss_chars", F.when(learnt, F.length("formatted") - F.length(head) - len(END)).otherwise(0)))


def read_turns(formatted: DataFrame) -> DataFrame:
    """Read ``role``, ``text`` and ``learnt`` (the text under the loss mask) back from formatted turns."""
    head = F.instr("formatted", "\n")
    body = F.substr("formatted", head + 1, F.length("formatted") - head - len(END))
    return (formatted.withColumn("role", F.url_decode(F.substr("formatted", F.lit(len(START) + 1), head - len(START) - 1)))
            .withColumn("text", unescape(body))
            .withColumn("learnt", unescape(F.substr("formatted", F.col("loss_start") + 1, F.col("loss_chars")))))


def conversation_digests(records: DataFrame) -> DataFrame:
    """Format all conversations and return checksums of what can be read back from them.

    Columns: ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``.  Turns with equal places are taken by role and text.
    A conversation's turns pass through one task in order and are never held
    together, however many there are.  Records that fit no layout raise an error.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, turns, learnt, counts = None, None, None, [0, 0, 0]
        row = lambda: (at, counts[0], turns.hexdigest(), counts[1], learnt.hexdigest(), counts[2])
        for batch in batches:
            rows = []
            for conv_id, role, text, under_loss, chars in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if turns is None or conv_id != at:
                    if turns is not None:
                        rows.append(row())
                    at, turns, learnt, counts = conv_id, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                turns.update(f"{role}\n{text}\n".encode())
                learnt.update(under_loss.encode())
                counts = [counts[0] + 1, counts[1] + len(under_loss), counts[2] + chars]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        if turns is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row(), types)], names)

    turns = canonical_turns(records)
    fits = F.when(F.col("layout").isNull(), F.raise_error(F.lit("a record fits no declared layout"))).otherwise(F.col("text"))
    ordered = (turns.withColumn("text", fits).repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "position", "role", "text"))
    return read_turns(format_turns(ordered)).select("conv_id", "role", "text", "learnt", F.length("formatted").alias("chars")).mapInArrow(
        run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
