"""Column expressions that read the event envelope and its JSON payload.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.schema import STATUS_BY_REASON

# ISO-8601 event times: date, 'T' or space, hh:mm:ss, an optional fraction and an
# optional 'Z' or +hh:mm / -hh:mm offset. Epoch numbers and other text are not times.
ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"

# Calendar dates written as yyyy-mm-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """Parse ISO-8601 text into a timestamp; a time without a zone is read as UTC.

    Anything else (epoch seconds, junk, empty text, impossible dates) gives NULL.
    The session time zone must be UTC (see :func:`tidemark.session.use_utc`).
    """
    c = _col(text)
    return F.when(c.rlike(ISO_TIMESTAMP_PATTERN), c.try_cast("timestamp"))


def parse_iso_date(text: Column | str) -> Column:
    """Parse yyyy-mm-dd text into a date; other shapes and impossible dates give NULL."""
    c = _col(text)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def status_from_reason(reason: Column | str, mapping: Mapping[str, str] = STATUS_BY_REASON) -> Column:
    """Map the envelope's reason to a consumer status by exact match; others give NULL."""
    c = _col(reason)
    expr = None
    for value, status in mapping.items():
        expr = F.when(c == value, F.lit(status)) if expr is None else expr.when(c == value, F.lit(status))
    return expr if expr is not None else F.lit(None).cast("string")


def payload_entries(json_text: Column | str) -> Column:
    """The top level of a JSON object as a map from key to text, every occurrence of a key included.

    A string value comes back unquoted. When a key repeats, looking it up gives its first
    occurrence, also if that is JSON null; single-quoted JSON is accepted, and text that is not
    complete JSON gives NULL.
    """
    return F.from_json(_col(json_text), "map<string,string>")


def payload_fields(json_text: Column | str) -> Column:
    """As :func:`payload_entries`, without nulls: looking up a repeated key gives its first non-null value."""
    entries = payload_entries(json_text)
    # Only a payload that contains the word can hold a null.
    return F.when(
        F.contains(_col(json_text), F.lit("null")), F.map_filter(entries, lambda _, value: value.isNotNull())
    ).otherwise(entries)


def json_field(json_text: Column | str, key: str) -> Column:
    """One top-level field as text (see :func:`payload_fields`)."""
    return payload_fields(json_text)[key]


def json_fragment(json_text: Column | str, key: str) -> Column:
    """One top-level field as JSON, so that the text ``"true"`` keeps its quotes and the value true has none.

    Reads the first non-null value of a repeated key, as :func:`json_field` does.
    """
    # Spark unquotes a field of an object, but not the fields of an array's objects.
    return F.get_json_object(F.concat(F.lit("["), _col(json_text), F.lit("]")), f"$[*].{key}")


def json_text(value: Column | str) -> Column:
    """Text as a quoted JSON string, NULL as null."""
    return F.regexp_replace(F.to_json(F.array(_col(value))), r"^\[|\]\z", "")


def json_array_element_field(json_text: Column | str, index: int, field: str) -> Column:
    """Read ``field`` of element ``index`` of a JSON array held as text.

    The array may also arrive encoded as a JSON string: its text is then read the same way.
    """
    return F.get_json_object(_col(json_text), f"$[{index}].{field}")


def is_complete_json_object(json_text: Column | str) -> Column:
    """True when the text parses as one JSON object; single quotes count like double quotes.

    NULL text is not an object.
    """
    c = _col(json_text)
    return c.isNotNull() & F.json_object_keys(c).isNotNull()


# The event-time rule restated in DuckDB SQL (UTC wall-clock TIMESTAMP), for SQL
# versions of the queries: ISO-8601 text only, zone-less text read as UTC.
EVENT_TIME_DUCKDB = (
    "CASE WHEN regexp_full_match(\"timestamp\", "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?') "
    "THEN CASE WHEN regexp_matches(\"timestamp\", '(Z|[+-][0-9]{2}:[0-9]{2})$') "
    "THEN (TRY_CAST(\"timestamp\" AS TIMESTAMPTZ) AT TIME ZONE 'UTC') "
    "ELSE TRY_CAST(\"timestamp\" AS TIMESTAMP) END END"
)
