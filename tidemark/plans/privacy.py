"""Jobs that respect the people behind the data: marketing consent, and a feed without personal data."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.events import json_fragment, parse_event_time
from tidemark.functions.time import Instant
from tidemark.operators.interval import time_interval_filter
from tidemark.operators.pseudonyms import pseudonymise
from tidemark.plans.loads import FULL_HISTORY, seeded_table
from tidemark.session import run_dir
from tidemark.sources.inputs import read_consumer_events
from tidemark.sources.json_events import read_json_events, write_json_events
from tidemark.sources.named_table import NamedTable

CONSENT_COLUMNS = T.StructType([
    T.StructField("marketing_opt_in", T.BooleanType()),
    T.StructField("opt_in_at", T.TimestampType()),
])


def newest_consent(events: DataFrame) -> DataFrame:
    """Per consumer, the newest ``marketing_opt_in`` that an event states, and its time ``opt_in_at``.

    Only the JSON values true and false state consent. Any other value, the text "true" included, and a
    missing one say nothing, so earlier consent stays in force. Ties go to the larger offset.
    """
    stated = json_fragment("event", "marketingOptIn")
    return (
        events.select("id", "seq", parse_event_time("timestamp").alias("opt_in_at"), stated.alias("stated"))
        .filter(F.col("id").isNotNull() & F.col("opt_in_at").isNotNull() & F.col("stated").isin("true", "false"))
        .groupBy("id")
        .agg(F.max(F.struct("opt_in_at", "seq", (F.col("stated") == "true").alias("marketing_opt_in"))).alias("newest"))
        .select("id", "newest.marketing_opt_in", "newest.opt_in_at")
    )


def update_consent(table: NamedTable, events: DataFrame) -> None:
    """Note in the consumers table the consent that ``events`` state, unless it already holds newer consent.

    The first run adds the columns ``marketing_opt_in`` and ``opt_in_at``. Interval loads leave them alone.
    """
    table.add_columns(CONSENT_COLUMNS)
    state, consent, buckets = table.for_merge(newest_consent(events))
    stated = consent.select(F.col("id").alias("_id"), F.struct(*CONSENT_COLUMNS.names).alias("_stated"))
    newer = F.col("_stated").isNotNull() & (
        F.col("opt_in_at").isNull() | (F.col("_stated.opt_in_at") >= F.col("opt_in_at"))
    )
    joined = state.join(stated, state["id"] == stated["_id"], "left")
    table.write(
        joined.withColumns({
            "marketing_opt_in": F.when(newer, F.col("_stated.marketing_opt_in")).otherwise(F.col("marketing_opt_in")),
            "opt_in_at": F.when(newer, F.col("_stated.opt_in_at")).otherwise(F.col("opt_in_at")),
        }),
        buckets,
    )


def consumers_with_consent(
    spark: SparkSession, folder: str, start: Instant = FULL_HISTORY[0], end: Instant = FULL_HISTORY[1]
) -> DataFrame:
    """The stored consumers table, widened by the marketing consent that events of the interval state."""
    table = seeded_table(spark, folder)
    update_consent(table, time_interval_filter(read_consumer_events(spark, folder), start, end))
    return table.read()


def pseudonymised_feed(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """A copy of the event feed without personal data, written as JSON Lines that the load can read.

    See :mod:`tidemark.operators.pseudonyms`. Pass the same ``secret`` again for copies that fit together; without
    one, each run takes a new secret and forgets it.
    """
    path = run_dir(spark, "pseudonymised-feed")
    write_json_events(pseudonymise(read_consumer_events(spark, folder), secret or secrets.token_hex(32)), path)
    return read_json_events(spark, path).events
