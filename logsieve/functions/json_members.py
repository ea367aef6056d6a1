"""Top-level members of JSON event messages.

An *event* is a message that is exactly one RFC 8259 JSON object, optionally
surrounded by whitespace.  Routing rules read its top-level members by exact
name, where a repeated name takes its last value, and compare either the JSON
string content or the member's text *as written* (``18.50`` stays ``18.50``).

Spark's JSON readers cannot express this: ``parse_json`` accepts trailing text
and refuses repeated names, and every built-in renders numbers in canonical
form.  So one Arrow-batched function parses each message once, on the
executors, and returns the members' types and texts as plain string columns
that all later rules read with built-in expressions.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterable

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _type_field(name: str) -> str:
    # Spark finds fields whatever their case, but members STATUS and status differ.
    return f"type:{name}:{name.encode().hex()}"


def _text_field(name: str) -> str:
    return f"text:{name}:{name.encode().hex()}"


def parsed_event_type(names: Iterable[str] | None) -> T.StructType:
    """Result type of the parser.

    With ``names``: ``is_object`` and, per name, a flat type and a flat text
    string (null when the member is absent).  Without: the
    ``names`` and ``types`` of all top-level members as two string arrays.
    Flat strings and string arrays cross from Python to the JVM as plain
    Arrow buffers.
    """
    fields = [T.StructField("is_object", T.BooleanType())]
    if names is None:
        fields += [T.StructField("names", T.ArrayType(T.StringType())),
                   T.StructField("types", T.ArrayType(T.StringType()))]
    else:
        for n in names:
            fields += [T.StructField(_type_field(n), T.StringType()),
                       T.StructField(_text_field(n), T.StringType())]
    return T.StructType(fields)


class _Object(list):
    """A parsed JSON object as its (name, value) pairs in document order."""


class _Number(str):
    """A JSON number kept as the literal text it was written with."""


def _no_constants(name: str):
    raise ValueError(f"{name} is not JSON")


def strict_decoder() -> json.JSONDecoder:
    """RFC 8259 decoder keeping objects as pairs and numbers as written."""
    return json.JSONDecoder(object_pairs_hook=_Object, parse_float=_Number,
                            parse_int=_Number, parse_constant=_no_constants)


_JSON_TOKEN = re.compile(
    r'[ \t\n\r]*(?:(?P<mark>[][{},:])|(?P<string>"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*")'
    r'|(?P<scalar>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|true|false|null)|(?P<end>\Z))')
_AFTER_VALUE = {"": "end", "[": ",]", "{": ",}"}


def _decode_deep(text: str, decoder: json.JSONDecoder):
    """Decode a text nested too deeply for ``decoder``; inner objects and arrays come back empty.

    Open brackets are kept in a list instead of nested calls, so any depth can be read.
    """
    at, opened, wanted = 0, [], "value"
    top, name = None, None
    while True:
        token = _JSON_TOKEN.match(text, at)
        if token is None:
            raise ValueError("not JSON")
        at, kind, mark = token.end(), token.lastgroup, token["mark"]
        if kind == "end":
            if wanted != "end":
                raise ValueError("text ends early")
            return top
        if mark and mark in "]}" and mark in wanted:
            opened.pop()
        elif mark and mark in ",:" and mark in wanted:
            wanted = "value" if mark == ":" or opened[-1] == "[" else "name"
            continue
        elif kind == "string" and wanted.startswith("name"):
            if len(opened) == 1:
                name = decoder.decode(token[kind])
            wanted = ":"
            continue
        elif wanted.startswith("value") and (kind != "mark" or mark in "[{"):
            value = _Object() if mark == "{" else [] if mark else decoder.decode(token[kind])
            if not opened:
                top = value
            elif len(opened) == 1 and isinstance(top, _Object):
                top.append((name, value))
            if mark:
                opened.append(mark)
                wanted = "value]" if mark == "[" else "name}"
                continue
        else:
            raise ValueError("not JSON")
        wanted = _AFTER_VALUE[opened[-1] if opened else ""]


def decode_message(text: str, decoder: json.JSONDecoder):
    """The decoded text, however deeply nested; ``ValueError`` if it is not JSON."""
    try:
        return decoder.decode(text)
    except RecursionError:
        return _decode_deep(text, decoder)


_SURROGATE = re.compile("[\ud800-\udfff]")


def _clean(s: str) -> str:
    # A lone \uD800-style escape decodes to an unpaired surrogate, which has
    # no UTF-8 form; show it as U+FFFD.
    return _SURROGATE.sub("\ufffd", s)


_KIND = {str: "string", _Number: "number", bool: "boolean", type(None): "null",
         _Object: "object", list: "array"}


def _typed(value) -> tuple[str, str | None]:
    kind = _KIND[type(value)]
    if kind == "boolean":
        return kind, "true" if value else "false"
    if kind in ("string", "number"):
        return kind, str(value)
    return kind, None


def parse_members(text: str | None, names: frozenset[str] | None,
                  decoder: json.JSONDecoder | None = None):
    """(is_object, {name: (type, text)}) for one message.

    ``names`` limits the members returned; ``None`` returns all of them.
    """
    if text is None:
        return False, None
    try:
        doc = decode_message(text, decoder or strict_decoder())
    except ValueError:
        return False, None
    if not isinstance(doc, _Object):
        return False, None
    escaped = "\\u" in text
    members = {}
    for name, value in doc:  # later pairs overwrite earlier ones
        if escaped:
            name = _clean(name)
        if names is not None and name not in names:
            continue
        kind, literal = _typed(value)
        if escaped and literal is not None:
            literal = _clean(literal)
        members[name] = {"type": kind, "text": literal}
    return True, members


def event_parser(names: Iterable[str] | None = None):
    """Pandas UDF: message text -> ``parsed_event_type(names)`` struct.

    Restricting ``names`` keeps the result small when a job reads only a few
    members (the routing rules read three).
    """
    wanted = None if names is None else tuple(dict.fromkeys(names))

    @F.pandas_udf(parsed_event_type(wanted))
    def parse_event(texts: pd.Series) -> pd.DataFrame:
        decoder = strict_decoder()
        flags = []
        if wanted is None:
            all_names, all_types = [], []
            for t in texts:
                ok, members = parse_members(t, None, decoder)
                flags.append(ok)
                all_names.append(list(members) if ok else None)
                all_types.append([m["type"] for m in members.values()] if ok else None)
            return pd.DataFrame({"is_object": flags, "names": all_names, "types": all_types})
        wanted_set = frozenset(wanted)
        kinds = {n: [] for n in wanted}
        literals = {n: [] for n in wanted}
        for t in texts:
            doc = None
            if t is not None:
                try:
                    doc = decode_message(t, decoder)
                except ValueError:
                    doc = None
            if type(doc) is not _Object:
                flags.append(False)
                for n in wanted:
                    kinds[n].append(None)
                    literals[n].append(None)
                continue
            flags.append(True)
            escaped = "\\u" in t
            found = {}
            for name, value in doc:  # later pairs overwrite earlier ones
                if escaped:
                    name = _clean(name)
                if name in wanted_set:
                    found[name] = value
            for n in wanted:
                if n not in found:
                    kinds[n].append(None)
                    literals[n].append(None)
                    continue
                kind, literal = _typed(found[n])
                if escaped and literal is not None:
                    literal = _clean(literal)
                kinds[n].append(kind)
                literals[n].append(literal)
        out = {"is_object": flags}
        for n in wanted:
            out[_type_field(n)] = kinds[n]
            out[_text_field(n)] = literals[n]
        return pd.DataFrame(out)

    # The parser is deterministic, but marking it otherwise keeps the
    # optimizer from copying it into filters pushed below a repartition,
    # which would parse every message twice.
    return parse_event.asNondeterministic()


def parse_event(text: Column, names: Iterable[str] | None = None) -> Column:
    """Parsed event struct of a message text column."""
    return event_parser(names)(text)


def all_members(event: Column) -> Column:
    """Array of ``(name, type)`` structs of every top-level member."""
    return F.arrays_zip(event["names"].alias("name"), event["types"].alias("type"))


def member_type(event: Column, name: str) -> Column:
    """JSON type of a top-level member; null when absent."""
    return event.getField(_type_field(name))


def member_text(event: Column, name: str) -> Column:
    """Text of a member: string content, number literal, 'true'/'false';
    null for JSON null, objects, arrays and absent members."""
    return event.getField(_text_field(name))


def string_member(event: Column, name: str) -> Column:
    """Content of the member when it is a JSON string, else null."""
    return F.when(member_type(event, name) == "string", member_text(event, name))


def text_form(event: Column, name: str) -> Column:
    """The member turned into text, as string concatenation would show it.

    Strings give their content, numbers their literal, booleans ``true`` or
    ``false``, JSON null and a missing member ``null``; objects and arrays
    have no text form and give SQL null (they never equal an operand).
    """
    kind = member_type(event, name)
    return (F.when(kind.isNull() | (kind == "null"), F.lit("null"))
            .when(kind.isin("string", "number", "boolean"), member_text(event, name)))


MEMBERS_TYPE = "array<struct<field: string, text: string, is_string: boolean>>"


def member_texts(text: str | None, decoder: json.JSONDecoder) -> tuple[list, list, list] | None:
    """The top-level members of an event: names, text forms, and which are strings; ``None`` if it is no event."""
    try:
        doc = None if text is None else decode_message(text, decoder)
    except ValueError:
        return None
    if type(doc) is not _Object:
        return None
    last = dict(doc)  # later pairs overwrite earlier ones
    if "\\u" in text:
        last = {_clean(name): _clean(value) if type(value) is str else value for name, value in doc}
    texts = [v if isinstance(v, str) else "null" if v is None else _typed(v)[1] for v in last.values()]
    return list(last), texts, [type(v) is str for v in last.values()]


def parse_all_texts(text: Column) -> Column:
    """Every top-level member of an event with its text form, as ``MEMBERS_TYPE``; null if it is no event.

    A JSON null reads ``null``; objects and arrays have no text form and a null ``text``.
    The members of a whole batch are collected in three columns, which Spark reads as they are.
    """
    @F.arrow_udf(MEMBERS_TYPE)
    def parse(messages: pa.Array) -> pa.Array:
        decoder, starts, fields, texts, strings = strict_decoder(), [], [], [], []
        for message in messages.to_pylist():
            found = member_texts(message, decoder)
            starts.append(None if found is None else len(fields))  # a null start makes a null list
            for column, more in zip((fields, texts, strings), found or ()):
                column += more
        members = pa.StructArray.from_arrays(
            [pa.array(fields, pa.string()), pa.array(texts, pa.string()), pa.array(strings, pa.bool_())],
            ["field", "text", "is_string"])
        return pa.ListArray.from_arrays(pa.array([*starts, len(fields)], pa.int32()), members)

    return parse.asNondeterministic()(text)


# Executors run this module's parser; ship it with the UDF so that they do
# not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_event(df, text_col: str, names: Iterable[str] | None, out_col: str = "event"):
    """Add the parsed event struct of ``text_col`` as ``out_col``.

    A JSON object starts with '{' after optional whitespace; other texts are
    not sent to the parser at all (they parse as non-objects either way).
    """
    text = F.col(text_col)
    candidate = F.when(text.rlike(r"^[ \t\r\n]*\{"), text)
    return df.withColumn(out_col, parse_event(candidate, names))
