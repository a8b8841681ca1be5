"""Calendar and second arithmetic on zone-less (``timestamp_ntz``) times.

Everything is computed on the wall-clock value as stored, so results do not
depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from pantry.functions.text import col_

_EPOCH = _dt.datetime(1970, 1, 1)


def event_day(ts: str | Column) -> Column:
    """Calendar date of a timestamp as stored."""
    return F.to_date(col_(ts))


def epoch_second(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of the wall-clock value, rounded down.

    Built from the date and the hour, minute and second fields, which Spark
    reads from a ``timestamp_ntz`` without any time-zone conversion; a
    difference of two such values never gains or loses a daylight-saving hour.
    """
    t = col_(ts)
    days = F.datediff(F.to_date(t), F.lit(_EPOCH.date())).cast("long")
    return (days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)).cast("long")


def second_boundaries_between(start: str | Column, end: str | Column) -> Column:
    """Number of whole-second boundaries crossed from ``start`` to ``end``.

    From 00.9 s to 01.1 s this is 1, not 0 as a truncated difference gives.
    """
    return (epoch_second(end) - epoch_second(start)).cast("long")
