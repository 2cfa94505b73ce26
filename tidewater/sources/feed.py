"""Parsing raw feed lines ``id,ts,vc`` into typed readings.

The rule: split on commas with trailing empty fields dropped; at least three
fields; field 1 is the id exactly as written; fields 2 and 3 are an optional
sign and ASCII digits only, fitting BIGINT and INT.  Anything else is rejected
with a reason, so every record ends up in exactly one of the readings and the
quarantine.  All checks are native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import split_tokens

#: The whole field; ``$`` would also match before a line end.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def parse_columns(value: Column | str = "value") -> dict[str, Column]:
    """Expressions for ``id``, ``ts``, ``vc`` and ``reason`` (null when the line
    parses) from a raw line."""
    v = F.col(value) if isinstance(value, str) else value
    fields = split_tokens(v, ",")
    ts_text, vc_text = F.get(fields, 1), F.get(fields, 2)
    ts = F.when(ts_text.rlike(INTEGER_TEXT), ts_text.try_cast("bigint"))
    vc = F.when(vc_text.rlike(INTEGER_TEXT), vc_text.try_cast("int"))
    reason = (F.when(v.isNull(), F.lit("null line"))
              .when(F.size(fields) < 3, F.lit("fewer than three fields"))
              .when(~ts_text.rlike(INTEGER_TEXT), F.lit("time is not an integer"))
              .when(ts.isNull(), F.lit("time out of range"))
              .when(~vc_text.rlike(INTEGER_TEXT), F.lit("level is not an integer"))
              .when(vc.isNull(), F.lit("level out of range")))
    return {"id": F.get(fields, 0), "ts": ts, "vc": vc, "reason": reason}


def parse_records(records: DataFrame, value: str = "value") -> DataFrame:
    """Add ``id``, ``ts``, ``vc`` and ``reason`` to every record."""
    cols = parse_columns(value)
    return records.select("*", *[c.alias(n) for n, c in cols.items()])


def split_parsed(records: DataFrame, value: str = "value"):
    """``(readings, quarantine)`` from feed records.

    readings: ``offset, partition, id, ts, vc, ingest_time``;
    quarantine: ``offset, partition, value, reason, ingest_time``.
    """
    parsed = parse_records(records, value)
    good = parsed.where(F.col("reason").isNull()).select(
        "offset", "partition", "id", "ts", "vc", "ingest_time")
    bad = parsed.where(F.col("reason").isNotNull()).select(
        "offset", "partition", value, "reason", "ingest_time")
    return good, bad


def level_field(value: Column | str = "value") -> Column:
    """The third comma field as INT when it is an integer in range, else null."""
    v = F.col(value) if isinstance(value, str) else value
    text = F.get(split_tokens(v, ","), 2)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))
