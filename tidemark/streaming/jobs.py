"""Structured Streaming versions of the load and its monitors.

Events land as Parquet files; each job reads them as a stream with the fixed envelope
schema, keeps its state in the streaming state store and writes through an
path that a restart can't repeat:

- file sinks (append) record committed files in their own metadata log;
- reports keep what each micro-batch adds and settle repeated rows when they are read;
- the consumers table notes the last micro-batch with its contents and skips it if it comes again.

Checkpoints and outputs live under the session's shared folder. The jobs run with an
available-now trigger (process what has landed, then stop); a long-running deployment
uses a processing-time trigger with the same plans. State grows with the number of
distinct keys (offsets or consumers), so a large deployment should use the RocksDB
state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from tidemark.functions.events import parse_event_time, status_from_reason
from tidemark.operators.flatten import transform_events as flatten_events
from tidemark.operators.latest import latest_event_per_key as newest_per_consumer
from tidemark.operators.quarantine import with_failed_rules
from tidemark.plans.loads import seeded_table, upsert_changes
from tidemark.schema import ENVELOPE_SCHEMA
from tidemark.session import run_dir, use_utc
from tidemark.sources.named_table import consumers_table, new_name


def event_stream(
    spark: SparkSession, folder: str, table: str = "consumer_events", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream ``table`` as it lands in ``folder``, with the envelope schema.

    The table may be one file, a folder of part files, or several of either named ``<table>-<anything>.parquet``.
    """
    use_utc(spark)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{table}{{,-*}}.parquet")


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that has landed, then stop; resumes from ``checkpoint`` on restart."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ---------------------------------------------------------------------------
# Deduplication and quarantine: stateless rules or per-offset state, file sinks
# ---------------------------------------------------------------------------


def dedup_stream(events: DataFrame) -> DataFrame:
    """Drop redelivered records: one row per offset, however late the copy arrives.

    Every offset stays in the state store, so large feeds need the RocksDB one.
    """
    return events.dropDuplicates(["seq"])


def streaming_dedup(
    spark: SparkSession,
    folder: str,
    base: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Deduplicate the event stream into a Parquet sink and read the sink back.

    ``base`` holds the sink and the checkpoint; running again with the same ``base``
    resumes where the last run stopped.
    """
    base = base or run_dir(spark, "stream-dedup")
    stream = event_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    writer = dedup_stream(stream).writeStream.format("parquet").option("path", f"{base}/out")
    run_available(writer.outputMode("append"), f"{base}/checkpoint")
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{base}/out")


def streaming_quarantine(
    spark: SparkSession, folder: str, base: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Route deduplicated streaming events to a clean sink and a quarantine sink.

    Each sink is its own exactly-once file-sink query with its own checkpoint, so a
    restart writes no row twice. Returns the quarantine sink.
    """
    base = base or run_dir(spark, "stream-quarantine")
    tagged = with_failed_rules(dedup_stream(event_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)))
    clean = tagged.filter(F.size("failed_rules") == 0).drop("failed_rules")
    quarantined = tagged.filter(F.size("failed_rules") > 0).select("seq", "id", "failed_rules")
    run_available(
        clean.writeStream.format("parquet").option("path", f"{base}/clean").outputMode("append"),
        f"{base}/checkpoint-clean",
    )
    run_available(
        quarantined.writeStream.format("parquet").option("path", f"{base}/quarantine").outputMode("append"),
        f"{base}/checkpoint-quarantine",
    )
    return spark.read.schema(quarantined.schema).parquet(f"{base}/quarantine")


# ---------------------------------------------------------------------------
# Aggregations into tables
# ---------------------------------------------------------------------------

def keep_complete_result(result: DataFrame, base: str) -> DataFrame:
    """Run an aggregation over everything that has landed and return its result.

    No watermark drops late rows. Each micro-batch appends the complete result under ``base``; the
    last one counts. Running again with the same ``base`` goes on from the stored sums.
    """
    spark = result.sparkSession
    schema = T.StructType([*result.schema, T.StructField("batch", T.LongType())])

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("append").parquet(f"{base}/results")

    spark.createDataFrame([], schema).write.mode("append").parquet(f"{base}/results")
    run_available(result.writeStream.outputMode("complete").foreachBatch(append), f"{base}/checkpoint")
    found = spark.read.schema(schema).parquet(f"{base}/results")
    last = found.agg(F.max("batch").alias("batch"))
    # A micro-batch that was interrupted while it wrote comes twice, with equal rows.
    return found.join(F.broadcast(last), "batch").drop("batch").distinct()


def hourly_status_counts(events: DataFrame) -> DataFrame:
    """Events per one-hour window of event time and status ('unmapped' for none)."""
    timed = events.select(
        parse_event_time("timestamp").alias("event_time"),
        F.coalesce(status_from_reason("reason"), F.lit("unmapped")).alias("status"),
    ).filter(F.col("event_time").isNotNull())
    return timed.groupBy(F.window("event_time", "1 hour"), "status").agg(F.count(F.lit(1)).alias("events")).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "status", "events"
    )


def streaming_event_counts(
    spark: SparkSession, folder: str, base: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Hourly event counts per status over the deduplicated stream, late events included.

    The result has one row per hour and status, so its size is bounded by the time span.
    """
    stream = dedup_stream(event_stream(spark, folder, max_files_per_trigger=max_files_per_trigger))
    return keep_complete_result(hourly_status_counts(stream), base or run_dir(spark, "stream-counts"))


def streaming_activity_sessions(
    spark: SparkSession,
    folder: str,
    base: str | None = None,
    gap_hours: int = 6,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bursts of activity as events stream in, in any arrival order.

    The result is that of :func:`tidemark.plans.monitoring.consumer_activity_sessions`.
    """
    events = dedup_stream(event_stream(spark, folder, max_files_per_trigger=max_files_per_trigger))
    timed = events.select("id", parse_event_time("timestamp").alias("event_time")).filter(
        F.col("id").isNotNull() & F.col("event_time").isNotNull()
    )
    sessions = timed.groupBy("id", F.session_window("event_time", f"{gap_hours} hours")).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"), F.count("*").alias("events")
    )
    return keep_complete_result(
        sessions.select("id", "session_start", "session_end", "events"), base or run_dir(spark, "stream-sessions")
    )


def newest_statuses(events: DataFrame) -> DataFrame:
    """Per consumer, the time, offset and status of its newest mapped event (ties to the larger offset).

    The maximum is order-independent and idempotent, so arrival order, redeliveries
    and micro-batch boundaries do not change the result.
    """
    flat = events.select(
        "seq", "id", status_from_reason("reason").alias("status"), parse_event_time("timestamp").alias("event_time")
    ).filter(F.col("id").isNotNull() & F.col("status").isNotNull() & F.col("event_time").isNotNull())
    return flat.groupBy("id").agg(F.max(F.struct("event_time", "seq", "status")).alias("newest"))


def latest_statuses(newest: DataFrame) -> DataFrame:
    """The latest status of each consumer out of any number of :func:`newest_statuses` results."""
    latest = newest.groupBy("id").agg(F.max("newest").alias("newest"))
    return latest.select("id", "newest.status", F.col("newest.event_time").alias("updated_at"))


def streaming_latest_status(
    spark: SparkSession, folder: str, base: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep each consumer's latest status up to date as events stream in.

    A micro-batch adds one small row per consumer it saw; the newest row per consumer counts when
    the statuses are read. Nothing already written is read or rewritten by the stream, and a
    micro-batch that is written twice changes nothing.
    """
    base = base or run_dir(spark, "stream-latest")

    def append(batch: DataFrame, batch_id: int) -> None:
        newest_statuses(batch).write.mode("append").parquet(f"{base}/newest")

    stream = event_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(append), f"{base}/checkpoint")
    schema = newest_statuses(spark.createDataFrame([], ENVELOPE_SCHEMA)).schema
    return latest_statuses(spark.read.schema(schema).parquet(f"{base}/newest"))


def streaming_upsert_load(
    spark: SparkSession,
    folder: str,
    table: str | None = None,
    base: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply events continuously: each micro-batch's newest change per consumer is upserted.

    ``table`` is the consumers table's name; one that doesn't exist starts from the stored state.
    ``base`` holds the checkpoint. Running again with both resumes where the last run stopped: the
    table notes the last micro-batch applied to it, so none is applied twice. As with any
    interval load, results depend on where micro-batch boundaries fall.
    """
    base = base or run_dir(spark, "stream-upsert")
    consumers = consumers_table(spark, table or new_name("consumers"))
    if not consumers.exists():
        consumers = seeded_table(spark, folder, consumers.name)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if int(consumers.properties().get("stream_batch", -1)) < batch_id:
            changes = flatten_events(newest_per_consumer(batch)).filter(F.col("updated_at").isNotNull())
            upsert_changes(consumers, changes, stream_batch=str(batch_id))

    stream = event_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(upsert), f"{base}/checkpoint")
    return consumers.read()
