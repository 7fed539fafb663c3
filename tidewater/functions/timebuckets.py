"""Epoch-aligned time arithmetic that does not depend on the session time zone.

Windows, days and storage periods are computed on microseconds since
1970-01-01 UTC, so a daily window is a UTC day on every cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_instant(value) -> Column:
    """A timestamp literal from an aware/naive (taken as UTC) datetime or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * MICROS + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def epoch_seconds(c) -> Column:
    return F.unix_seconds(_col(c))


def bucket_start(c, width_seconds: int) -> Column:
    """Start of the ``width_seconds`` window holding ``c``, windows aligned to the epoch."""
    us = F.unix_micros(_col(c))
    width = F.lit(int(width_seconds) * MICROS)
    return F.timestamp_micros(us - F.pmod(us, width))


def seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (negative when ``later`` is earlier)."""
    return F.unix_seconds(_col(later)) - F.unix_seconds(_col(earlier))


def month_period(c) -> Column:
    """First UTC day of the month holding ``c``: the storage partition of a point."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / F.lit(86400)).cast("int"))
    return F.trunc(day, "month")
