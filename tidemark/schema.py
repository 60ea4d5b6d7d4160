"""Schemas and column groups of the consumer change feed and the consumers table."""

from __future__ import annotations

from pyspark.sql import types as T

# The consumers table: one row per consumer, partitioned by the year it was created.
_CONSUMER_FIELDS = (
    ("id", T.StringType()),
    ("status", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("name1", T.StringType()),
    ("name2", T.StringType()),
    ("date_of_birth", T.DateType()),
    ("address_line1", T.StringType()),
    ("address_line2", T.StringType()),
    ("address_city", T.StringType()),
    ("address_state", T.StringType()),
    ("address_zip", T.StringType()),
    ("source", T.StringType()),
    ("agent", T.StringType()),
    ("email_verification_status", T.StringType()),
    ("email_verified_at", T.TimestampType()),
    ("created_at", T.TimestampType()),
    ("updated_at", T.TimestampType()),
    ("enabled_at", T.TimestampType()),
    ("disabled_at", T.TimestampType()),
    ("closed_at", T.TimestampType()),
    ("created_at_year", T.ShortType()),
)

# Columns the table declares NOT NULL. Parquet does not enforce this, so the
# schema used for reading and writing is nullable and the quality checks report gaps.
REQUIRED_COLUMNS = ("id", "status", "email", "phone", "created_at", "updated_at", "created_at_year")

PARTITION_COLUMN = "created_at_year"
KEY_COLUMN = "id"

CONSUMERS_SCHEMA = T.StructType([T.StructField(name, dtype, True) for name, dtype in _CONSUMER_FIELDS])
CONSUMER_COLUMNS: tuple[str, ...] = tuple(CONSUMERS_SCHEMA.fieldNames())

# Columns that carry the consumer's profile; a closing event overwrites them.
PROFILE_COLUMNS = (
    "email", "phone", "name1", "name2", "date_of_birth",
    "address_line1", "address_line2", "address_city", "address_state", "address_zip",
    "source", "agent", "email_verification_status", "email_verified_at",
)

# The raw event envelope as it lands, one record per delivered event.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), True),
    T.StructField("id", T.StringType(), True),
    T.StructField("timestamp", T.StringType(), True),
    T.StructField("reason", T.StringType(), True),
    T.StructField("event", T.StringType(), True),
    T.StructField("received_at", T.TimestampType(), True),
])
ENVELOPE_COLUMNS: tuple[str, ...] = tuple(ENVELOPE_SCHEMA.fieldNames())

# Envelope fields the load requires, in the order the completeness check visits them.
REQUIRED_ENVELOPE_FIELDS = ("id", "event", "reason", "timestamp")

# How the envelope's reason maps to a consumer status (exact, case-sensitive).
# Any other reason gives no status.
STATUS_BY_REASON = {"Enabled": "enabled", "Disabled": "disabled", "Updated": "closed"}

# The lifecycle timestamp that records entry into each status.
LIFECYCLE_COLUMN_BY_STATUS = {"enabled": "enabled_at", "disabled": "disabled_at", "closed": "closed_at"}

# Payload keys the flattening reads from the top level of the event JSON.
PAYLOAD_KEYS = (
    "email", "phone", "name1", "name2", "dateOfBirth", "address",
    "source", "emailVerificationInfo", "agent", "reason",
)

# Target column -> field of the second element of the address array.
ADDRESS_FIELDS = {
    "address_line1": "line1",
    "address_line2": "line2",
    "address_city": "city",
    "address_state": "state",
    "address_zip": "zip",
}

# Loose email format the job accepts.
EMAIL_PATTERN = r"^[A-Za-z0-9+_.-]+@(.+)$"
