"""Accept or reject records, with the first reason that applies.

Reasons, in order: ``null_value``, ``not_utf8``, ``too_long`` (when a byte
limit is set), and for JSON topics ``not_json_object``.  A bad record is
labelled, never dropped silently and never allowed to fail the batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


NULL_VALUE = "null_value"
NOT_UTF8 = "not_utf8"
TOO_LONG = "too_long"
NOT_JSON_OBJECT = "not_json_object"


def reject_reason(value: Column, text: Column, *, is_json_topic: Column | bool,
                  is_object: Column | None = None, max_bytes: int | None = None) -> Column:
    """Reason a record is rejected, or null when it is accepted.

    ``value`` is the raw bytes, ``text`` its UTF-8 decoding (null when
    invalid) and ``is_object`` the event parser's verdict on ``text``.
    """
    json_topic = F.lit(is_json_topic) if isinstance(is_json_topic, bool) else is_json_topic
    reason = F.when(value.isNull(), F.lit(NULL_VALUE)).when(text.isNull(), F.lit(NOT_UTF8))
    if max_bytes is not None:
        reason = reason.when(F.octet_length(value) > F.lit(max_bytes), F.lit(TOO_LONG))
    if is_object is not None:
        reason = reason.when(json_topic & ~F.coalesce(is_object, F.lit(False)),
                             F.lit(NOT_JSON_OBJECT))
    return reason
