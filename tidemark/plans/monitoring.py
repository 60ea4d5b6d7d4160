"""Monitoring reports over the raw event feed: volumes, payload shapes, lateness, skew.

All of them are aggregations that Spark combines partially before the shuffle, so a
consumer or key holding a large share of the rows never lands whole in one task.
Windows run only over per-date series, whose length is set by the calendar.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.events import (
    EVENT_TIME_DUCKDB,
    is_complete_json_object,
    parse_event_time,
    payload_entries,
    status_from_reason,
)
from tidemark.operators.calendar import calendar, covered_day_counts
from tidemark.operators.dedup import dedup_redeliveries as one_per_offset
from tidemark.operators.dedup import redelivered_events as repeated_offsets
from tidemark.operators.flatten import transform_events as flatten_events
from tidemark.schema import PAYLOAD_KEYS
from tidemark.session import run_dir
from tidemark.sources.inputs import read_consumer_events

SECONDS = 1_000_000  # microseconds per second


def _distinct_events(spark: SparkSession, folder: str) -> DataFrame:
    return one_per_offset(read_consumer_events(spark, folder))


def _distinct_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened events, one per offset; only the columns a report uses are shuffled."""
    return one_per_offset(flatten_events(read_consumer_events(spark, folder)))


def redelivered_events(spark: SparkSession, folder: str) -> DataFrame:
    """Event offsets delivered more than once, with the number of copies."""
    return repeated_offsets(read_consumer_events(spark, folder))


def dedup_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The event feed with redelivered copies removed: one row per offset."""
    return _distinct_events(spark, folder)


def reason_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Events and consumers per raw reason value, with the status it maps to."""
    events = read_consumer_events(spark, folder)
    return events.groupBy("reason").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("id").alias("consumers"),
    ).withColumn("mapped_status", status_from_reason("reason"))


def daily_event_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC date of event time: events, distinct consumers and events per resulting status."""
    changes = _distinct_changes(spark, folder).filter(F.col("updated_at").isNotNull())
    return changes.groupBy(F.to_date("updated_at").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("id").alias("consumers"),
        F.count_if(F.col("status") == "enabled").alias("enabled"),
        F.count_if(F.col("status") == "disabled").alias("disabled"),
        F.count_if(F.col("status") == "closed").alias("closed"),
        F.count_if(F.col("status").isNull()).alias("unmapped"),
    )


def events_by_source_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Events and distinct consumers per (source, agent) pair as extracted."""
    return _distinct_changes(spark, folder).groupBy("source", "agent").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("id").alias("consumers"),
    )


def top_consumers_by_events(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Consumers ranked by events, keeping every consumer ranked within the top ``k``.

    rank = 1 + the number of consumers with more events, so ties at the cut stay.
    Ranks are computed over the distinct event counts (a short list), never over all
    consumers in one task.
    """
    per_id = (
        _distinct_events(spark, folder).filter(F.col("id").isNotNull())
        .groupBy("id").agg(F.count(F.lit(1)).alias("events"))
    )
    leading_counts = (
        per_id.groupBy("events").agg(F.count(F.lit(1)).alias("_ids"))
        .orderBy(F.col("events").desc()).limit(k)
    )
    ranked = leading_counts.withColumn(
        "rank",
        (F.lit(1) + F.coalesce(
            F.sum("_ids").over(Window.orderBy(F.col("events").desc()).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )).cast("int"),
    ).filter(F.col("rank") <= k).select("events", "rank")
    return per_id.join(F.broadcast(ranked), "events").select("id", "events", "rank")


def rolling_30d_active_consumers(
    spark: SparkSession, folder: str, first: str = "2023-01-01", last: str = "2024-12-31", days: int = 30
) -> DataFrame:
    """For every date of the span: consumers with an event in the trailing ``days`` dates."""
    activity = (
        flatten_events(read_consumer_events(spark, folder))
        .filter(F.col("id").isNotNull() & F.col("updated_at").isNotNull())
        .select("id", F.to_date("updated_at").alias("day"))
    )
    return covered_day_counts(activity, "id", "day", days, first, last, "active")


def daily_volume_anomalies(
    spark: SparkSession,
    folder: str,
    first: str = "2023-01-01",
    last: str = "2024-12-31",
    baseline_days: int = 28,
    threshold: float = 3.0,
) -> DataFrame:
    """Dates whose event volume is more than ``threshold`` standard deviations from the
    previous ``baseline_days`` dates (population statistics; a date without events counts 0).
    """
    volume = daily_event_volume(spark, folder).select(F.col("event_date").alias("day"), "events")
    series = calendar(spark, first, last).join(F.broadcast(volume), "day", "left").select(
        "day", F.coalesce("events", F.lit(0)).cast("long").alias("events")
    )
    baseline = Window.orderBy("day").rowsBetween(-baseline_days, -1)
    scored = (
        series.withColumn("baseline_mean", F.avg("events").over(baseline))
        .withColumn("baseline_std", F.stddev_pop("events").over(baseline))
        .withColumn("_n", F.count(F.lit(1)).over(baseline))
        .withColumn("z", (F.col("events") - F.col("baseline_mean")) / F.col("baseline_std"))
    )
    return scored.filter(
        (F.col("_n") == baseline_days) & (F.col("baseline_std") > 0) & (F.abs("z") > threshold)
    ).select("day", "events", "baseline_mean", "baseline_std", "z")


def late_arrival_report(spark: SparkSession, folder: str, late_after_hours: int = 24) -> DataFrame:
    """Per UTC event date: events, late ones, early ones and the largest lateness in seconds."""
    events = read_consumer_events(spark, folder).withColumn("_t", parse_event_time("timestamp"))
    lateness = F.unix_micros("received_at") - F.unix_micros("_t")
    return (
        events.filter(F.col("_t").isNotNull())
        .groupBy(F.to_date("_t").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(lateness > late_after_hours * 3600 * SECONDS).alias("late_events"),
            F.count_if(lateness < 0).alias("early_events"),
            F.max(lateness).alias("_max"),
        )
        .withColumn("max_lateness_seconds", F.floor(F.col("_max") / F.lit(SECONDS)).cast("long"))
        .drop("_max")
    )


def _complete_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The events whose payload is a complete JSON object, redelivered copies included."""
    return read_consumer_events(spark, folder).filter(F.coalesce(is_complete_json_object("event"), F.lit(False)))


def payload_field_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Per payload key the load reads: rows where it has a value, is JSON null, or is absent.

    Over one row per offset whose payload is a complete JSON object; all keys are
    counted in a single pass, and only one word per key is shuffled.
    """
    payloads = _complete_payloads(spark, folder).select("seq", payload_entries("event").alias("_fields"))
    found = [
        F.when(F.col("_fields")[key].isNotNull(), "present")
        .when(F.map_contains_key("_fields", key), "null_valued")
        .otherwise("absent")
        .alias(key)
        for key in PAYLOAD_KEYS
    ]
    rows = one_per_offset(payloads.select("seq", *found))
    kinds = ("present", "null_valued", "absent")
    counts = rows.agg(*[
        F.struct(F.lit(key).alias("field"), *[F.count_if(F.col(key) == kind).alias(kind) for kind in kinds]).alias(key)
        for key in PAYLOAD_KEYS
    ])
    return counts.select(F.inline(F.array(*PAYLOAD_KEYS)))


def _payload_keys(spark: SparkSession, folder: str) -> DataFrame:
    """One row per offset with a complete payload: when it landed and its top-level keys."""
    keys = F.array_distinct(F.json_object_keys("event")).alias("keys")
    return one_per_offset(_complete_payloads(spark, folder).select("seq", "received_at", keys))


def unknown_payload_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level payload keys the load does not read: rows holding each and when it was first seen."""
    keys = _payload_keys(spark, folder).select(F.explode("keys").alias("key_name"), "received_at")
    return (
        keys.filter(~F.col("key_name").isin(*PAYLOAD_KEYS))
        .groupBy("key_name")
        .agg(F.count(F.lit(1)).alias("events"), F.min("received_at").alias("first_seen"))
    )


def payload_drift_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC date of landing and payload key the load does not read: events holding it, and all of that date.

    Shows on which day a producer began to send a key, and how much of the feed carries it.
    """
    payloads = _payload_keys(spark, folder).select(F.to_date("received_at").alias("received_date"), "keys")
    days = payloads.groupBy("received_date").agg(F.count(F.lit(1)).alias("day_events"))
    keys = payloads.select("received_date", F.explode("keys").alias("key_name"))
    found = keys.filter(~F.col("key_name").isin(*PAYLOAD_KEYS)).groupBy("received_date", "key_name")
    return found.agg(F.count(F.lit(1)).alias("events")).join(days, "received_date")


def approx_distinct_consumers_daily(spark: SparkSession, folder: str, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct consumers per UTC date of event time (HyperLogLog++, fixed memory per date)."""
    events = read_consumer_events(spark, folder).withColumn("_t", parse_event_time("timestamp"))
    return (
        events.filter(F.col("id").isNotNull() & F.col("_t").isNotNull())
        .groupBy(F.to_date("_t").alias("event_date"))
        .agg(F.approx_count_distinct("id", relative_sd).cast("double").alias("consumers_estimate"))
    )


def approx_payload_length_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate payload length (characters) at the median, 90th and 99th percentiles, plus the exact maximum."""
    quantiles = (0.5, 0.9, 0.99)
    events = read_consumer_events(spark, folder).filter(F.col("event").isNotNull())
    lengths = one_per_offset(events.select("seq", F.char_length("event").alias("_len")))
    summary = lengths.agg(
        F.percentile_approx("_len", list(quantiles), accuracy).alias("_q"),
        F.max("_len").alias("_max"),
    )
    return summary.select(F.inline(F.array(
        *[F.struct(F.lit(q).alias("quantile"), F.col("_q")[i].cast("double").alias("length_chars"))
          for i, q in enumerate(quantiles)],
        F.struct(F.lit(1.0).alias("quantile"), F.col("_max").cast("double").alias("length_chars")),
    )))


def approx_verification_lag_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate seconds between email verification and the event, at the median and upper percentiles."""
    quantiles = (0.5, 0.9, 0.99)
    changes = _distinct_changes(spark, folder).filter(
        F.col("updated_at").isNotNull() & F.col("email_verified_at").isNotNull()
    )
    lags = changes.select(
        ((F.unix_micros("updated_at") - F.unix_micros("email_verified_at")) / F.lit(SECONDS)).alias("_lag")
    )
    summary = lags.agg(F.percentile_approx("_lag", list(quantiles), accuracy).alias("_q"))
    return summary.select(F.inline(F.array(*[
        F.struct(F.lit(q).alias("quantile"), F.col("_q")[i].cast("double").alias("lag_seconds"))
        for i, q in enumerate(quantiles)
    ])))


REASON_PROFILE_SQL = """
SELECT reason, count(*) AS events, count(DISTINCT id) AS consumers,
       CASE reason WHEN 'Enabled' THEN 'enabled' WHEN 'Disabled' THEN 'disabled' WHEN 'Updated' THEN 'closed' END
         AS mapped_status
FROM consumer_events GROUP BY reason
"""

REDELIVERED_EVENTS_SQL = """
SELECT seq, any_value(id) AS id, count(*) AS copies FROM consumer_events GROUP BY seq HAVING count(*) > 1
"""

DEDUP_REDELIVERIES_SQL = "SELECT DISTINCT * FROM consumer_events"

TOP_CONSUMERS_BY_EVENTS_SQL = """
WITH per AS (
  SELECT id, count(*) AS events FROM (SELECT DISTINCT * FROM consumer_events) WHERE id IS NOT NULL GROUP BY id
), ranked AS (
  SELECT id, events, CAST(rank() OVER (ORDER BY events DESC) AS INTEGER) AS rank FROM per
)
SELECT id, events, rank FROM ranked WHERE rank <= 10
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH e AS (
  SELECT {EVENT_TIME_DUCKDB} AS t, received_at AT TIME ZONE 'UTC' AS r FROM consumer_events
), l AS (
  SELECT CAST(t AS DATE) AS d, epoch_us(r) - epoch_us(t) AS us FROM e WHERE t IS NOT NULL
)
SELECT d AS event_date, count(*) AS events,
       count(*) FILTER (WHERE us > 86400000000) AS late_events,
       count(*) FILTER (WHERE us < 0) AS early_events,
       CAST(floor(max(us) / 1000000.0) AS BIGINT) AS max_lateness_seconds
FROM l GROUP BY d
"""


def _timed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Consumer, time and offset of the events that have a consumer and a time, one per offset."""
    timed = read_consumer_events(spark, folder).select("seq", "id", parse_event_time("timestamp").alias("event_time"))
    return one_per_offset(timed.filter(F.col("id").isNotNull() & F.col("event_time").isNotNull()))


def consumer_activity_sessions(spark: SparkSession, folder: str, gap_hours: int = 6) -> DataFrame:
    """Bursts of activity: a consumer's events with at most ``gap_hours`` between neighbours.

    Events in one clock window of that length always belong together. They are summed first, so an
    account that sends millions of events brings a few rows per day to the step that joins windows
    into sessions. :func:`tidemark.streaming.jobs.streaming_activity_sessions` follows the feed live.
    """
    gap = gap_hours * 3600 * SECONDS
    windows = _timed_events(spark, folder).groupBy("id", F.window("event_time", f"{gap_hours} hours")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("events")
    )
    micros = F.unix_micros("last") - F.unix_micros("first") + F.lit(gap)
    reach = F.make_interval(secs=micros.cast("decimal(24,6)") / F.lit(SECONDS))
    return windows.groupBy("id", F.session_window("first", reach)).agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("events").alias("events")
    ).select("id", "session_start", "session_end", "events")


# Size of a day's sketch: 2^12 registers, about 1.6 % error at any number of consumers.
SKETCH_LOG_SIZE = 12


def store_daily_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Write one small summary of the active consumers per date of event time, and read the summaries back."""
    active = read_consumer_events(spark, folder).select(
        "id", F.to_date(parse_event_time("timestamp")).alias("day")
    ).filter(F.col("id").isNotNull() & F.col("day").isNotNull())
    target = run_dir(spark, "daily-sketches")
    active.groupBy("day").agg(F.hll_sketch_agg("id", SKETCH_LOG_SIZE).alias("consumers")).write.parquet(target)
    return spark.read.parquet(target)


def rolling_active_consumers_sketch(
    spark: SparkSession,
    folder: str,
    first: str = "2023-01-01",
    last: str = "2024-12-31",
    spans: tuple[int, ...] = (7, 30, 90, 365),
) -> DataFrame:
    """Estimated consumers active in the last 7, 30, 90 and 365 dates, for every date of the span.

    Sketches of dates merge into sketches of spans, so the events are read once, whatever spans are
    asked for. The windows run over one sketch per date.
    """
    asked = calendar(spark, first, last).withColumn("_asked", F.lit(True))
    days = store_daily_sketches(spark, folder).join(asked, "day", "full")
    number = F.unix_date("day")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg("consumers").over(Window.orderBy(number).rangeBetween(1 - span, Window.currentRow))
        ).alias(str(span))
        for span in spans
    ]
    rows = days.select("day", "_asked", *estimates).filter("_asked")
    return rows.select(
        "day",
        F.inline(F.array(*[
            F.struct(
                F.lit(span).alias("span_days"),
                F.coalesce(F.col(str(span)), F.lit(0)).cast("double").alias("active_estimate"),
            )
            for span in spans
        ])),
    )


def _paths(value: object, path: str, found: dict[str, set[str]]) -> None:
    """Add the JSON type at ``path`` and at every path below it."""
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    found.setdefault(path, set()).add(kinds.get(type(value), "number"))
    if isinstance(value, dict):
        for key, inner in value.items():
            _paths(inner, f"{path}.{key}" if path else key, found)
    elif isinstance(value, list):
        for inner in value:
            _paths(inner, f"{path}[]", found)


def _first_values(pairs: list[tuple[str, object]]) -> dict[str, object]:
    """An object's fields; of a repeated key the first value that is not null."""
    fields: dict[str, object] = {}
    for key, value in pairs:
        if fields.get(key) is None:
            fields[key] = value
    return fields


def _shapes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per batch of payloads: every path, a type found there and the payloads that hold the path."""
    for batch in batches:
        types, events = defaultdict(set), Counter()
        for text in batch["payload"]:
            found: dict[str, set[str]] = {}
            for key, value in json.loads(text, object_pairs_hook=_first_values).items():
                _paths(value, key, found)
            for path, kinds in found.items():
                types[path] |= kinds
                events[path] += 1
        yield pd.DataFrame(
            [(path, sorted(kinds), events[path]) for path, kinds in types.items()], columns=["path", "types", "events"]
        )


def inferred_payload_schema(spark: SparkSession, folder: str) -> DataFrame:
    """One schema for the payloads of the whole feed: every path, its JSON types and how many payloads hold it.

    Paths go through nested objects (``a.b``) and array elements (``a[].b``). Several types at one
    path are a conflict between payloads. Each batch of payloads is summed up where it is read, so
    only paths are shuffled. Spark rewrites the payloads as strict JSON first.
    """
    payloads = one_per_offset(_complete_payloads(spark, folder).select("seq", "event")).select(
        F.get_json_object("event", "$").alias("payload")
    )
    shapes = payloads.mapInPandas(_shapes, "path string, types array<string>, events long")
    return shapes.groupBy("path").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("types"), F.sum("events").alias("events")
    )
