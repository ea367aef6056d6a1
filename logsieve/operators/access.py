"""Access-log lines: ``<stamp> <api> <user> <flow>``.

A line is split at runs of spaces and tabs (edges ignored).  It is an entry
only with exactly four tokens, a valid stamp first and a flow of ASCII digits
that fits a signed 64-bit integer last.  User names are kept exactly as
written, so case and Unicode normal form distinguish users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.functions.stamps import epoch_ms_in_zone, leading_token, parse_stamp


ENTRY = T.StructType([T.StructField("local_ts", T.TimestampNTZType()),
                      T.StructField("day", T.DateType()),
                      T.StructField("api", T.StringType()),
                      T.StructField("user_name", T.StringType()),
                      T.StructField("flow", T.LongType())])


def stamp_columns(text: Column, zone: str) -> dict[str, Column]:
    """daystr, local_ts and epoch_ms of a line's leading stamp."""
    daystr = leading_token(text)
    local_ts = parse_stamp(daystr)
    return {"daystr": daystr, "local_ts": local_ts,
            "epoch_ms": epoch_ms_in_zone(local_ts, zone)}


def tokens(text: Column) -> Column:
    """Tokens of a line split at runs of spaces and tabs, edges ignored."""
    return F.split(F.regexp_replace(text, r"\A[ \t]+|[ \t]+\z", ""), r"[ \t]+")


def flow_value(text: Column) -> Column:
    """A flow of ASCII digits as a number; null if it is none or exceeds 64 bits."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("long"))


def usage(line_tokens: Column) -> Column:
    """An access line of any documented layout as a struct, or null.

    Lines have four tokens (date, api, user name, flow) or seven (date, api, api
    url, api prefix, user name, user id, flow).  The date is a stamp or a plain
    ``yyyyMMdd`` day, which leaves ``local_ts`` null.
    """
    t, wide = line_tokens, F.size(line_tokens) == 7
    date = F.get(t, 0)
    local_ts = parse_stamp(date)
    plain = F.concat_ws("-", F.substring(date, 1, 4), F.substring(date, 5, 2), F.substring(date, 7, 2))
    day = F.coalesce(F.to_date(local_ts), F.when(date.rlike(r"\A[0-9]{8}\z"), plain.try_cast("date")))
    flow = flow_value(F.when(wide, F.get(t, 6)).otherwise(F.get(t, 3)))
    fields = F.struct(day.alias("day"), local_ts.alias("local_ts"), F.get(t, 1).alias("api"),
                      F.when(wide, F.get(t, 2)).alias("api_url"), F.when(wide, F.get(t, 3)).alias("api_prefix"),
                      F.when(wide, F.get(t, 4)).otherwise(F.get(t, 2)).alias("user_name"),
                      F.when(wide, F.get(t, 5)).alias("user_id"), flow.alias("flow"))
    return F.when(F.size(t).isin(4, 7) & day.isNotNull() & flow.isNotNull(), fields)


def entries(df: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per access line that is an entry, with local_ts, day, api,
    user_name and flow added to the ``keep`` columns.

    Lines are tokenised once; non-entries produce no row through ``inline``
    of an empty result, so no filter re-evaluates the parse.
    """
    keep = keep if keep is not None else [c for c in df.columns if c != text_col]
    tokenised = df.select(*keep, tokens(F.col(text_col)).alias("_tokens"))
    t = F.col("_tokens")
    local_ts = parse_stamp(F.get(t, 0))
    flow = flow_value(F.get(t, 3))
    is_entry = (F.size(t) == 4) & local_ts.isNotNull() & flow.isNotNull()
    entry = F.struct(local_ts.alias("local_ts"), F.to_date(local_ts).alias("day"),
                     F.get(t, 1).alias("api"), F.get(t, 2).alias("user_name"),
                     flow.alias("flow"))
    none = F.array().cast(T.ArrayType(ENTRY))
    return tokenised.select(*keep, F.inline(F.when(is_entry, F.array(entry)).otherwise(none)))
