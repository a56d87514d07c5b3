"""Wall-clock literals for timestamp-without-time-zone columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal of a wall-clock time.

    Built from ISO text, so neither the Python process's nor the session's time
    zone can shift it; a date means its midnight.
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
