"""Helpers for UTC instants given as parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

Instant = str | dt.datetime


def instant_text(value: Instant) -> str:
    """ISO text of an instant; a naive datetime or text without a zone is UTC."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    return value


def instant(value: Instant) -> Column:
    """A timestamp literal for a UTC instant (the session time zone must be UTC)."""
    return F.lit(instant_text(value)).cast("timestamp")


def to_datetime(value: Instant) -> dt.datetime:
    """A naive UTC datetime for an instant given as text or datetime."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return to_datetime(parsed) if (parsed := dt.datetime.fromisoformat(value)).tzinfo else parsed
