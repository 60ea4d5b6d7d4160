"""Keep the events of one processing interval."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.events import parse_event_time
from tidemark.functions.time import Instant, instant, to_datetime

# The widest shift between an ISO time's written date and its UTC date.
_MAX_OFFSET = dt.timedelta(days=1)


def text_prefilter(time_column: str, start: Instant, end: Instant):
    """A coarse predicate on the raw time text that Parquet can push down.

    ISO-8601 text sorts like time once the zone offset is allowed for, so every
    text inside the interval lies between the day before ``start`` and two days after
    ``end``. The exact test follows after parsing; this only lets the scan skip
    row groups whose time text is far outside the interval. A side that would leave the
    calendar is open.
    """
    c = F.col(time_column)
    bounds = c.isNotNull()
    if (low := to_datetime(start)) - dt.datetime.min >= _MAX_OFFSET:
        bounds &= c >= F.lit((low - _MAX_OFFSET).date().isoformat())
    if dt.datetime.max - (high := to_datetime(end)) >= 2 * _MAX_OFFSET:
        bounds &= c < F.lit((high + 2 * _MAX_OFFSET).date().isoformat())
    return bounds


def time_interval_filter(
    events: DataFrame, start: Instant, end: Instant, time_column: str = "timestamp"
) -> DataFrame:
    """Rows whose event time lies in ``[start, end]``, both ends included, unchanged.

    Rows whose time is NULL or not readable are dropped; ``start`` after ``end``
    gives no rows.
    """
    parsed = parse_event_time(time_column)
    return events.filter(text_prefilter(time_column, start, end)).filter(
        parsed.between(instant(start), instant(end))
    )
