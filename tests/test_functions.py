"""Edge cases of the column expressions: times, dates, JSON payloads, emails, statuses."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions.contacts import email_is_invalid, email_norm, phone_digits
from tidemark.functions.events import (
    is_complete_json_object,
    json_array_element_field,
    json_field,
    parse_event_time,
    parse_iso_date,
    status_from_reason,
)


def _one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v")).alias("out")).collect()]


def test_event_time_accepts_iso_forms_and_reads_zone_less_text_as_utc(spark):
    got = _one_column(spark, [
        "2024-03-05T10:11:12.345Z",
        "2024-03-05 10:11:12",
        "2024-03-05T19:11:12+09:00",
        "2024-03-05T10:11:12Z",
        "2024-03-05T05:11:12-05:00",
    ], parse_event_time)
    assert got[0] == dt.datetime(2024, 3, 5, 10, 11, 12, 345000)
    assert got[1:] == [dt.datetime(2024, 3, 5, 10, 11, 12)] * 4


@pytest.mark.parametrize("text", ["1700000000", "2024", "not-a-time", "", " 2024-03-05 10:11:12", "2024-02-30T00:00:00Z", None])
def test_event_time_rejects_other_text(spark, text):
    assert _one_column(spark, [text], parse_event_time) == [None]


def test_birth_date_needs_a_valid_iso_date(spark):
    got = _one_column(spark, ["1990-01-02", "1990-02-30", "1990/01/02", "1990-1-2", None], parse_iso_date)
    assert got == [dt.date(1990, 1, 2), None, None, None, None]


def test_status_mapping_is_exact_and_case_sensitive(spark):
    got = _one_column(spark, ["Enabled", "Disabled", "Updated", "Closed", "enabled", " Updated", None], status_from_reason)
    assert got == ["enabled", "disabled", "closed", None, None, None, None]


def test_json_fields_first_value_wins_single_quotes_and_truncation(spark):
    payloads = [
        '{"e":"1","e":"2"}',
        "{'e':'sq'}",
        '{"e":12}',
        '{"e":null}',
        '{"E":"x"}',
        '{"e":"abc',
        '{"e":null,"e":"later"}',
        '{"e":"first","e":null}',
    ]
    got = _one_column(spark, payloads, lambda c: json_field(c, "e"))
    assert got == ["1", "sq", "12", None, None, None, "later", "first"]


def test_wrapped_record_is_read_from_slot_one_also_when_encoded_as_string(spark):
    payloads = [
        '{"a":["Set",{"l":"v"}]}',
        '{"a":"[\\"Set\\",{\\"l\\":\\"v\\"}]"}',
        '{"a":{"l":"v"}}',
        '{"a":["Unset"]}',
    ]
    got = _one_column(spark, payloads, lambda c: json_array_element_field(json_field(c, "a"), 1, "l"))
    assert got == ["v", "v", None, None]


def test_complete_json_object(spark):
    got = _one_column(spark, ['{"a":1}', "{'a':1}", '{"a":', "[1,2]", "{}", None], is_complete_json_object)
    assert got == [True, True, False, False, True, False]


@pytest.mark.parametrize(
    "email, invalid",
    [
        ("a@b", False), ("a@@", False), ("a@b c", False), ("UPPER@CASE.EXAMPLE", False),
        ("a b@c", True), ("@b", True), ("a@", True), ("", True), ("a%b@c", True), ("é@b", True),
        (" a@b ", True), ("a@b\n", False), ("a@\n", True), ("a@b\nc", True), (None, False),
    ],
)
def test_email_format(spark, email, invalid):
    assert _one_column(spark, [email], email_is_invalid) == [invalid]


def test_email_and_phone_normalisation(spark):
    assert _one_column(spark, ["  A@B.Example ", "\u00a0a@b\u3000", "", "   ", None], email_norm) == [
        "a@b.example", "a@b", None, None, None
    ]
    assert _one_column(spark, ["+81-90-1234-5678", "090 1234", "n/a", None], phone_digits) == [
        "819012345678", "0901234", None, None
    ]


def test_interval_bounds_with_offsets_and_at_the_end_of_the_calendar(spark):
    from tidemark.operators.interval import time_interval_filter

    times = ["2024-03-04T23:30:00Z", "2024-03-06T00:30:00+14:00", "2024-03-08T00:00:00Z", "2024-03-05T00:00:00Z\n"]
    events = spark.createDataFrame([(t,) for t in times], "timestamp string")

    def kept(start, end):
        return [row.timestamp for row in time_interval_filter(events, start, end).collect()]

    assert kept("2024-03-05T13:00:00+14:00", "2024-03-05T08:45:00+09:00") == times[:1]
    assert kept("2024-03-07T00:00:00-12:00", "9999-12-31") == [times[2]]
    assert kept("0001-01-01", "2024-03-07T23:00:00-12:00") == times[:3]
