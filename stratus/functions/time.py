"""Date and time expressions.  Every day and month is a UTC calendar unit.

Stored times are ``timestamp_ntz`` holding UTC wall time, so extracting a
date or month never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def epoch_to_utc(seconds: Column | str) -> Column:
    """Epoch seconds to UTC wall time as ``timestamp_ntz``.

    ``timestamp_seconds`` followed by a cast would shift with the session time
    zone; adding seconds to an NTZ epoch does not.
    """
    return F.timestamp_add("SECOND", F.col(seconds) if isinstance(seconds, str) else seconds, _epoch_ntz())


def reading_date(ts: Column | str) -> Column:
    """Calendar day of a UTC ``timestamp_ntz``."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def month_of_year(ts: Column | str) -> Column:
    """Month number 1 to 12, with no year."""
    return F.month(F.col(ts) if isinstance(ts, str) else ts)


def local_date(epoch_seconds: Column | str, offset_seconds: Column | str) -> Column:
    """Local calendar day of an epoch instant shifted by a stored UTC offset (NULL counts as 0)."""
    e = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    o = F.col(offset_seconds) if isinstance(offset_seconds, str) else offset_seconds
    return F.to_date(epoch_to_utc(e + F.coalesce(o, F.lit(0)).cast("bigint")))


def utc_timestamp_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with ``.ffffff`` only when the fraction is non-zero."""
    c = F.col(ts) if isinstance(ts, str) else ts
    base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    frac = F.date_format(c, "SSSSSS")
    return F.when(frac == "000000", base).otherwise(F.concat(base, F.lit("."), frac))
