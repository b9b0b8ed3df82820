"""Column-level helpers shared by every layer.

All of them build JVM-side expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written for a NULL part of a surrogate key.
NULL_SENTINEL = "__null__"
# Text form of a timestamp inside a surrogate key.
TS_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Web events that count as conversions.
CONVERSION_EVENTS = ("form_submit", "demo_request", "content_download")
# Web events that become touches.
WEB_TOUCH_EVENTS = ("page_view",) + CONVERSION_EVENTS


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: _dt.datetime | _dt.date | str) -> Column:
    """A TIMESTAMP_NTZ literal that does not depend on the session time zone."""
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: _dt.date | str) -> Column:
    if isinstance(value, _dt.datetime):
        value = value.date()
    text = value.isoformat() if isinstance(value, _dt.date) else str(value)
    return F.lit(text).cast("date")


def key_text(c: Column | str, dtype: str | None = None) -> Column:
    """Text of one surrogate-key part; timestamps use a fixed microsecond format."""
    c = col_of(c)
    if dtype in ("timestamp", "timestamp_ntz"):
        text = F.date_format(c, TS_TEXT_FORMAT)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_SENTINEL))


def surrogate_key(*parts: Column | str | tuple) -> Column:
    """Deterministic, NULL-safe hash key: MD5 of the parts joined by '-'.

    A part may be a column name, a Column, or a ``(column, type)`` tuple where
    type ``timestamp`` selects the microsecond text format.  NULL parts are
    written as ``__null__`` before joining, since ``concat_ws`` skips NULLs.
    """
    texts = []
    for p in parts:
        if isinstance(p, tuple):
            texts.append(key_text(p[0], p[1]))
        else:
            texts.append(key_text(p))
    return F.md5(F.concat_ws("-", *texts))


def normalise_email(c: Column | str) -> Column:
    """Trim surrounding spaces and lower-case; NULL stays NULL."""
    return F.lower(F.trim(col_of(c)))


def slug(c: Column | str) -> Column:
    """Campaign-name slug: lower case, each space turned into a hyphen."""
    return F.replace(F.lower(col_of(c)), F.lit(" "), F.lit("-"))


_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970 of a TIMESTAMP_NTZ, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), col_of(c))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds between two timestamps after truncating each to the second."""
    return F.floor(epoch_micros(end) / F.lit(1_000_000)) - F.floor(
        epoch_micros(start) / F.lit(1_000_000)
    )


def midnight(c: Column | str) -> Column:
    """Midnight starting a date, as TIMESTAMP_NTZ."""
    return col_of(c).cast("timestamp_ntz")


def exact_sum(c: Column | str, scale: int = 18) -> Column:
    """Order-independent sum of a double column.

    Each value is first fixed to ``scale`` decimal places, so the sum does not
    depend on the order in which partitions are combined; the result is a
    double again.
    """
    return F.sum(col_of(c).cast(f"decimal(38,{scale})")).cast("double")


def spread_key(c: Column | str, *salt: Column | str) -> Column:
    """Join key that keeps equality for non-NULL values and spreads NULLs.

    In a shuffle join every NULL key hashes to the same partition, so a
    column that is mostly NULL (an untagged touch, a member without a lead)
    becomes one hot task.  Non-NULL values become ``k:<value>``; a NULL
    becomes ``n:<hash of the salt columns>``, which spreads the rows and can
    never equal a ``k:`` key, so NULLs still match nothing.  Use
    ``lookup_key`` on the other side.
    """
    c = col_of(c)
    spread = F.concat(F.lit("n:"), F.xxhash64(*[col_of(s) for s in salt]).cast("string"))
    return F.when(c.isNull(), spread).otherwise(F.concat(F.lit("k:"), c.cast("string")))


def lookup_key(c: Column | str) -> Column:
    """The other side of ``spread_key``: ``k:<value>``, NULL for NULL."""
    return F.concat(F.lit("k:"), col_of(c).cast("string"))
