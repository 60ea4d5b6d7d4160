"""A copy of the event feed without personal data that loads like the original.

Pseudonyms are keyed hashes: equal values of a field get equal ones, so joins, duplicates and the newest
change per consumer come out the same, and nobody can test a guess without the secret. They keep the shape
that the load looks at: a valid email, birth date or missing value stays one, an invalid one stays invalid.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.contacts import email_is_valid
from tidemark.functions.events import json_array_element_field, json_text, parse_iso_date, payload_entries, payload_fields
from tidemark.operators.flatten import WRAPPED_RECORD_INDEX
from tidemark.schema import ENVELOPE_COLUMNS

# Replaced birth dates lie in the hundred years from here.
FIRST_BIRTH_DATE, BIRTH_DAYS = "1920-01-01", 36_525


class Pseudonyms:
    """Replacements for the values of each field, made from ``secret``.

    NULL and empty text stay. Keep the secret away from the copy; it is also part of Spark's query plans,
    so don't share those or the event log of the run either.
    """

    def __init__(self, secret: str):
        self.secret = secret

    def _digest(self, field: str, value: Column) -> Column:
        """32 hexadecimal digits, so that even trillions of values get different ones."""
        return F.substring(F.sha2(F.concat(F.lit(f"{self.secret}:{field}:"), value), 256), 1, 32)

    def text(self, field: str, value: Column, prefix: str = "") -> Column:
        return F.when(value == "", value).otherwise(F.concat(F.lit(prefix), self._digest(field, value)))

    def email(self, value: Column) -> Column:
        name = self.text("email", value)
        return F.when(email_is_valid(value), F.concat(name, F.lit("@example.com"))).otherwise(name)

    def phone(self, value: Column) -> Column:
        """Digits only, so that reports which compare phones by their digits tell them apart."""
        digest = self._digest("phone", value)
        halves = [F.lpad(F.conv(F.substring(digest, start, 15), 16, 10), 19, "0") for start in (1, 16)]
        return F.when(value == "", value).otherwise(F.concat(F.lit("+"), *halves))

    def birth_date(self, value: Column) -> Column:
        """A valid date moves by a number of days that is never a whole turn of the range."""
        first, date = F.lit(FIRST_BIRTH_DATE).cast("date"), parse_iso_date(value)
        steps = F.conv(F.substring(self._digest("birth date", value), 1, 12), 16, 10).cast("long") % (BIRTH_DAYS - 1) + 1
        moved = F.date_add(first, F.pmod(F.date_diff(date, first) + steps, F.lit(BIRTH_DAYS)).cast("int"))
        return F.when(date.isNotNull(), moved.cast("string")).otherwise(self.text("birth date", value))


def _json_object(entries: Column, values: Mapping[str, Column]) -> Column:
    """JSON text of an object with those of ``values`` whose key ``entries`` has; each value is JSON text."""
    members = [
        F.when(F.map_contains_key(entries, key), F.concat(F.lit(f'"{key}":'), value)) for key, value in values.items()
    ]
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))


def _wrapped(wrapper: str, record: str, values: Mapping[str, Column]) -> Column:
    """JSON text of a wrapped record with ``values``; null if the payload has null there."""
    return F.when(F.col(wrapper).isNull(), "null").otherwise(
        F.concat(F.lit('["Set",'), _json_object(F.col(record), values), F.lit("]"))
    )


def pseudonymise(events: DataFrame, secret: str) -> DataFrame:
    """The same events with pseudonyms for ids and for the personal fields of their payloads.

    Payloads keep only what the load reads. One that is not a complete JSON object could still show
    personal data, so it becomes ``{``, which is none either.
    """
    names = Pseudonyms(secret)
    keys = {
        "email": "_email", "phone": "_phone", "name1": "_name1", "name2": "_name2", "dateOfBirth": "_born",
        "source": "_source", "agent": "_agent", "address": "_address", "emailVerificationInfo": "_verification",
    }
    records = {"_address": ("line1", "line2", "city", "state", "zip"), "_verification": ("status", "verifiedAt")}
    parsed = events.select(
        *ENVELOPE_COLUMNS, payload_entries("event").alias("_entries"), payload_fields("event").alias("_fields")
    ).select(*ENVELOPE_COLUMNS, "_entries", *[F.col("_fields")[key].alias(name) for key, name in keys.items()])
    # Columns of their own, so that each JSON text is parsed once and not wherever its values are used.
    for wrapper, fields in records.items():
        parsed = parsed.select(
            "*",
            payload_entries(F.get_json_object(wrapper, f"$[{WRAPPED_RECORD_INDEX}]")).alias(f"{wrapper}_record"),
            *[json_array_element_field(wrapper, WRAPPED_RECORD_INDEX, field).alias(f"_{field}") for field in fields],
        )
    payload = _json_object(
        F.col("_entries"),
        {
            "email": json_text(names.email(F.col("_email"))),
            "phone": json_text(names.phone(F.col("_phone"))),
            "name1": json_text(names.text("name1", F.col("_name1"))),
            "name2": json_text(names.text("name2", F.col("_name2"))),
            "dateOfBirth": json_text(names.birth_date(F.col("_born"))),
            "address": _wrapped(
                "_address",
                "_address_record",
                {field: json_text(names.text(field, F.col(f"_{field}"))) for field in ("line1", "line2", "city", "zip")}
                | {"state": json_text("_state")},
            ),
            "source": json_text("_source"),
            "emailVerificationInfo": _wrapped(
                "_verification", "_verification_record", {field: json_text(f"_{field}") for field in records["_verification"]}
            ),
            "agent": json_text("_agent"),
        },
    )
    replaced = {
        "id": names.text("id", F.col("id"), prefix="cns_"),
        "event": F.when(F.col("_entries").isNotNull(), payload).when(F.col("event").isNotNull(), "{"),
    }
    return parsed.select(*[replaced.get(column, F.col(column)).alias(column) for column in ENVELOPE_COLUMNS])
