"""The steps of the interval load, each runnable on its own over the full tables.

Every job applies one step to all events or to the stored consumers table, so a
step can be inspected, timed or reused without running the whole load. The steps
are the same expressions and operators the load composes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.events import (
    EVENT_TIME_DUCKDB,
    json_array_element_field,
    json_field,
    parse_event_time,
    parse_iso_date,
    status_from_reason as reason_to_status,
)
from tidemark.operators.flatten import transform_events as flatten_events
from tidemark.operators.upsert import CLOSED_ROUTE, STATUS_ROUTE, merge_changes, state_columns
from tidemark.plans.loads import YEAR_2024, interval_changes
from tidemark.schema import ADDRESS_FIELDS, CONSUMERS_SCHEMA, LIFECYCLE_COLUMN_BY_STATUS, PARTITION_COLUMN, PAYLOAD_KEYS
from tidemark.session import run_dir
from tidemark.sources.inputs import read_consumer_events, read_consumer_state
from tidemark.sources.named_table import consumers_table, new_name

# ---------------------------------------------------------------------------
# Scalar steps over every event
# ---------------------------------------------------------------------------


def json_extract_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The top-level payload fields the load reads, as text, per event."""
    events = read_consumer_events(spark, folder)
    return events.select("seq", *[json_field("event", k).alias(k) for k in PAYLOAD_KEYS])


def json_extract_address(spark: SparkSession, folder: str) -> DataFrame:
    """The five address parts from slot 1 of the address array, per event."""
    address = json_field("event", "address")
    return read_consumer_events(spark, folder).select(
        "seq", *[json_array_element_field(address, 1, field).alias(column) for column, field in ADDRESS_FIELDS.items()]
    )


def json_extract_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Email verification status and time text from slot 1 of its array, per event."""
    info = json_field("event", "emailVerificationInfo")
    return read_consumer_events(spark, folder).select(
        "seq",
        json_array_element_field(info, 1, "status").alias("email_verification_status"),
        json_array_element_field(info, 1, "verifiedAt").alias("verified_at_text"),
    )


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Event time (as created_at and updated_at) and verification time parsed from their text."""
    verified = json_array_element_field(json_field("event", "emailVerificationInfo"), 1, "verifiedAt")
    return read_consumer_events(spark, folder).select(
        "seq",
        "timestamp",
        parse_event_time("timestamp").alias("created_at"),
        parse_event_time("timestamp").alias("updated_at"),
        verified.alias("verified_at_text"),
        parse_event_time(verified).alias("email_verified_at"),
    )


def parse_birth_date(spark: SparkSession, folder: str) -> DataFrame:
    """Birth date parsed from yyyy-mm-dd text; other text gives NULL."""
    dob = json_field("event", "dateOfBirth")
    return read_consumer_events(spark, folder).select(
        "seq", dob.alias("date_of_birth_text"), parse_iso_date(dob).alias("date_of_birth")
    )


def partition_year(spark: SparkSession, folder: str) -> DataFrame:
    """The UTC year of each event time: the table's partition value."""
    return read_consumer_events(spark, folder).select(
        "seq", parse_event_time("timestamp").alias("created_at")
    ).withColumn("created_at_year", F.year("created_at").cast("short"))


def status_from_reason(spark: SparkSession, folder: str) -> DataFrame:
    """The status each event's reason maps to (exact match; others give NULL)."""
    return read_consumer_events(spark, folder).select("seq", "reason", reason_to_status("reason").alias("status"))


def lifecycle_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """The lifecycle time columns of each event: its time in the one matching its status."""
    flat = flatten_events(read_consumer_events(spark, folder))
    return flat.select("seq", "status", "created_at", *LIFECYCLE_COLUMN_BY_STATUS.values())


def target_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Every event projected onto the offset and the 22 consumers columns, in table order."""
    return flatten_events(read_consumer_events(spark, folder))


# ---------------------------------------------------------------------------
# Routing and merging the 2024 changes
# ---------------------------------------------------------------------------


def _changes_2024(spark: SparkSession, folder: str) -> DataFrame:
    return interval_changes(read_consumer_events(spark, folder), *YEAR_2024)


def route_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """The newest 2024 change per consumer with the merge route its status takes (NULL: none)."""
    changes = _changes_2024(spark, folder)
    route = F.when(F.col("status").isin(*CLOSED_ROUTE.statuses), F.lit(CLOSED_ROUTE.kind)).when(
        F.col("status").isin(*STATUS_ROUTE.statuses), F.lit(STATUS_ROUTE.kind)
    )
    return changes.select("seq", "id", "status", route.alias("route"))


def _merge_one_route(spark: SparkSession, folder: str, route) -> DataFrame:
    changes = _changes_2024(spark, folder).filter(F.col("status").isin(*route.statuses))
    return state_columns(merge_changes(read_consumer_state(spark, folder), changes, (route,)))


def merge_closed(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table after applying only the closing 2024 changes (and their inserts)."""
    return _merge_one_route(spark, folder, CLOSED_ROUTE)


def merge_status_change(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table after applying only the enabling and disabling 2024 changes (and their inserts)."""
    return _merge_one_route(spark, folder, STATUS_ROUTE)


def merge_insert_new(spark: SparkSession, folder: str) -> DataFrame:
    """The rows the 2024 upsert inserts: newest mapped changes of consumers not yet stored."""
    merged = merge_changes(read_consumer_state(spark, folder), _changes_2024(spark, folder))
    return state_columns(merged.filter(F.col("change_kind") == "inserted"))


# ---------------------------------------------------------------------------
# The consumers table
# ---------------------------------------------------------------------------


def create_named_table(spark: SparkSession, name: str, location: str) -> None:
    """Create an empty consumers table in the catalog, partitioned by year; one that has the name stays as it is."""
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in CONSUMERS_SCHEMA)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet"
        f" PARTITIONED BY (`{PARTITION_COLUMN}`) LOCATION '{location}'"
    )


def _filled_table(spark: SparkSession, folder: str) -> str:
    """The name of a new catalog table that holds the stored state."""
    name = new_name("consumers")
    create_named_table(spark, name, run_dir(spark, "named-table"))
    read_consumer_state(spark, folder).write.insertInto(name)
    return name


def create_table_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Create a named consumers table and fill it with the stored state; a second create leaves it as it is."""
    name = _filled_table(spark, folder)
    create_named_table(spark, name, run_dir(spark, "named-table"))
    return spark.table(name)


def partitioned_table_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored state as a new consumers table (partitioned by year, bucketed by id)."""
    state = read_consumer_state(spark, folder)
    table = consumers_table(spark, new_name("consumers"), sized_by=state)
    table.write(state.repartition(table.buckets, table.bucket_by))
    return table.read()


def state_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read a consumers table from the catalog by its name."""
    return spark.table(_filled_table(spark, folder))


STATUS_FROM_REASON_SQL = """
SELECT seq, reason,
       CASE reason WHEN 'Enabled' THEN 'enabled' WHEN 'Disabled' THEN 'disabled' WHEN 'Updated' THEN 'closed' END
         AS status
FROM consumer_events
"""

PARTITION_YEAR_SQL = f"""
WITH t AS (SELECT seq, {EVENT_TIME_DUCKDB} AS created_at FROM consumer_events)
SELECT seq, created_at, CAST(year(created_at) AS SMALLINT) AS created_at_year FROM t
"""
