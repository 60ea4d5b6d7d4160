"""Flatten raw events into change rows shaped like the consumers table.

Every step is a projection, so flattening never shuffles: it runs inside the scan's
stage and scales with the number of input partitions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.events import (
    json_array_element_field,
    parse_event_time,
    parse_iso_date,
    payload_fields,
    status_from_reason,
)
from tidemark.schema import (
    ADDRESS_FIELDS,
    CONSUMER_COLUMNS,
    LIFECYCLE_COLUMN_BY_STATUS,
    STATUS_BY_REASON,
)

# Wrapped payload records (address, emailVerificationInfo) keep the record in this array slot.
WRAPPED_RECORD_INDEX = 1


def transform_events(
    events: DataFrame,
    status_by_reason: Mapping[str, str] = STATUS_BY_REASON,
    keep: tuple[str, ...] = ("seq",),
    texts_as: str | None = None,
) -> DataFrame:
    """Turn each envelope row into one change row: ``keep`` columns plus the 22 table columns.

    - created_at = updated_at = the parsed event time; created_at_year is its UTC year.
    - status comes from the envelope's reason; the lifecycle column matching the
      status holds the event time, the other two are NULL.
    - Profile fields come from the top level of the JSON payload; address and email
      verification from the record in slot 1 of their wrapper arrays (also when the
      array arrives as a JSON-encoded string). Nothing is trimmed or recased.

    With ``texts_as``, a prefix, the payload texts that date_of_birth and email_verified_at are
    read from are returned too, under the column's name with that prefix.
    """
    kept = [c for c in keep if c in events.columns]
    envelope = events.select(
        *kept,
        "id",
        status_from_reason("reason", status_by_reason).alias("status"),
        parse_event_time("timestamp").alias("_event_time"),
        payload_fields("event").alias("_fields"),
    )
    fields = {
        "email": "email", "phone": "phone", "name1": "name1", "name2": "name2", "source": "source", "agent": "agent",
        "_date_of_birth": "dateOfBirth", "_address": "address", "_verification": "emailVerificationInfo",
    }
    payload = envelope.select(
        *kept, "id", "status", "_event_time", *[F.col("_fields")[key].alias(name) for name, key in fields.items()]
    )
    lifecycle = {
        column: F.when(F.col("status") == status, F.col("_event_time")).alias(column)
        for status, column in LIFECYCLE_COLUMN_BY_STATUS.items()
    }
    verified_at = json_array_element_field("_verification", WRAPPED_RECORD_INDEX, "verifiedAt")
    derived = {
        "date_of_birth": parse_iso_date("_date_of_birth").alias("date_of_birth"),
        **{
            column: json_array_element_field("_address", WRAPPED_RECORD_INDEX, field).alias(column)
            for column, field in ADDRESS_FIELDS.items()
        },
        "email_verification_status": json_array_element_field(
            "_verification", WRAPPED_RECORD_INDEX, "status"
        ).alias("email_verification_status"),
        "email_verified_at": parse_event_time(verified_at).alias("email_verified_at"),
        "created_at": F.col("_event_time").alias("created_at"),
        "updated_at": F.col("_event_time").alias("updated_at"),
        "created_at_year": F.year("_event_time").cast("short").alias("created_at_year"),
        **lifecycle,
    }
    texts = {"date_of_birth": F.col("_date_of_birth"), "email_verified_at": verified_at} if texts_as else {}
    return payload.select(
        *kept,
        *[derived.get(c, F.col(c)) for c in CONSUMER_COLUMNS],
        *[text.alias(f"{texts_as}{column}") for column, text in texts.items()],
    )
