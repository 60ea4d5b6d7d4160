"""What follows a disabling, as events stream in: a quick reopening, or nothing for a long time.

Events land in order of arrival, up to ``LATEST_DAYS`` after their event time, so what lies further
back than that from the latest event is final. Each micro-batch is looked at together with the
events that were still pending, and leaves to the next one only those that a late event could still
affect. Both jobs can be stopped and started again with the same ``base`` without losing or
repeating a row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.events import parse_event_time, status_from_reason
from tidemark.operators.history import value_runs
from tidemark.session import run_dir
from tidemark.streaming.jobs import event_stream, run_available

#: An event that lands later than this after its event time doesn't count.
LATEST_DAYS = 21
QUICK_DAYS, LONG_DAYS = 7, 30

_DAY = 24 * 3600 * 1_000_000  # microseconds
_NEVER = -(2**62)  # before any event

REOPENINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("disabled_at", T.TimestampType()),
    T.StructField("reopened_at", T.TimestampType()),
])
LONG_DISABLED = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("disabled_at", T.TimestampType()),
    T.StructField("due_at", T.TimestampType()),
])

#: An event as it is kept for the next micro-batch; ``at`` is its time in microseconds.
PENDING = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("at", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("status", T.StringType()),
])
Settle = Callable[[DataFrame, int, int], tuple[DataFrame, DataFrame]]


def counted_events(events: DataFrame) -> DataFrame:
    """Events with a consumer, a status and a time, that landed at most ``LATEST_DAYS`` after it and not before.

    ``at`` is the event time in microseconds.
    """
    timed = events.select(
        "id", "seq", status_from_reason("reason").alias("status"), parse_event_time("timestamp").alias("event_time"), "received_at"
    )
    in_time = F.col("received_at").between(F.col("event_time"), F.col("event_time") + F.make_dt_interval(F.lit(LATEST_DAYS)))
    counted = timed.filter(F.col("id").isNotNull() & F.col("status").isNotNull() & in_time)
    return counted.select("id", F.unix_micros("event_time").alias("at"), "seq", "status")


def _final_before(events: DataFrame) -> int:
    """No event still to come lies before this time: the latest event's, less ``LATEST_DAYS``."""
    latest = events.agg(F.max("at")).first()[0]
    return _NEVER if latest is None else latest - LATEST_DAYS * _DAY


def _report_by_batch(
    spark: SparkSession, folder: str, settle: Settle, output: T.StructType, base: str, max_files: int | None
) -> DataFrame:
    """Let ``settle`` look at each micro-batch's events together with the pending ones, and read back all it reported.

    ``settle`` gets these events and the times before which events were final until now and are final
    from now on. It returns what to report and which events stay pending. A micro-batch that was
    interrupted comes again with the same events, so its rows may repeat but never differ.
    """
    written: list[int] = []

    def report(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if batch_id:
            pending = session.read.schema(PENDING).parquet(f"{base}/pending/{batch_id - 1}")
        else:
            pending = session.createDataFrame([], PENDING)
        before = _final_before(pending)
        new = batch.filter(F.col("at") >= before).withColumn("carried", F.lit(False))
        events = pending.withColumn("carried", F.lit(True)).unionByName(new).persist()
        try:
            found, still_pending = settle(events, before, _final_before(events))
            found.write.mode("append").parquet(f"{base}/out")
            still_pending.select(PENDING.names).write.mode("append").parquet(f"{base}/pending/{batch_id}")
        finally:
            events.unpersist()
        written.append(batch_id)
        # Only what this run wrote is removed: its first folder may also hold files of an interrupted run.
        # The last two are needed if a micro-batch comes again.
        if len(written) > 3:
            _remove(spark, f"{base}/pending/{written[-3]}")

    spark.createDataFrame([], output).write.mode("append").parquet(f"{base}/out")
    events = counted_events(event_stream(spark, folder, max_files_per_trigger=max_files))
    run_available(events.writeStream.foreachBatch(report), f"{base}/checkpoint")
    return spark.read.schema(output).parquet(f"{base}/out")


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def quick_reopenings(events: DataFrame, before: int, final: int) -> tuple[DataFrame, DataFrame]:
    """Each disabling's first enabling within ``QUICK_DAYS``, if either is new; and what late events could still affect.

    A consumer's events are looked at by stretches of ``QUICK_DAYS``, so that an account that sends a
    large share of all events is spread over many tasks. An enabling also belongs to the stretch before its own.
    """
    span = QUICK_DAYS * _DAY
    start = F.col("at") - F.pmod("at", F.lit(span))
    enabled = F.col("status") == "enabled"
    placed = events.filter(F.col("status").isin("enabled", "disabled")).withColumn(
        "span", F.explode(F.when(enabled, F.array(start, start - span)).otherwise(F.array(start)))
    )
    later = Window.partitionBy("id", "span").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    followed = placed.withColumn("next", F.min(F.when(enabled, F.struct("at", "carried"))).over(later))
    found = followed.filter(
        (F.col("status") == "disabled")
        & (F.col("next.at") <= F.col("at") + span)
        & ~(F.col("carried") & F.col("next.carried"))
    )
    return found.select(
        "seq", "id", F.timestamp_micros("at").alias("disabled_at"), F.timestamp_micros("next.at").alias("reopened_at")
    ), events.filter(F.col("at") >= final - span)


def streaming_quick_reopenings(
    spark: SparkSession, folder: str, base: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Disablings that were followed by an enabling within seven days, probably made by mistake.

    One row per disabling event, with the first enabling after it. If an earlier enabling lands
    later, the disabling is reported again and the earliest one counts.
    """
    base = base or run_dir(spark, "stream-reopenings")
    found = _report_by_batch(spark, folder, quick_reopenings, REOPENINGS, base, max_files_per_trigger)
    return found.groupBy("seq", "id", "disabled_at").agg(F.min("reopened_at").alias("reopened_at"))


def long_disabled(events: DataFrame, before: int, final: int) -> tuple[DataFrame, DataFrame]:
    """Stretches of disabled events that came due between ``before`` and ``final``, if nothing ended them by then.

    Of the final events only the first of a stretch that goes on stays pending: it holds the stretch's time.
    """
    rows = events.select(
        "id", "at", "seq", (F.col("status") == "disabled").alias("disabled"), (F.col("at") - F.pmod("at", F.lit(_DAY))).alias("day")
    )
    stretches = value_runs(rows, "id", ("at", "seq"), "disabled", "day").filter("disabled")
    due, end = F.col("at") + LONG_DAYS * _DAY, F.col("next_start")
    found = stretches.filter((due > before) & (due <= final) & (end.isNull() | (end >= due)))
    going_on = stretches.filter((F.col("at") < final) & (end.isNull() | (end >= final)))
    return found.select(
        "id", F.timestamp_micros("at").alias("disabled_at"), F.timestamp_micros(due).alias("due_at")
    ), events.filter(F.col("at") >= final).select(PENDING.names).unionByName(
        going_on.select("id", "at", "seq", F.lit("disabled").alias("status"))
    )


def streaming_long_disabled(
    spark: SparkSession, folder: str, base: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Consumers who have been disabled for 30 days without any other change, reported once.

    A report comes with the first micro-batch after which no event before its due time can land.
    """
    base = base or run_dir(spark, "stream-long-disabled")
    return _report_by_batch(spark, folder, long_disabled, LONG_DISABLED, base, max_files_per_trigger).distinct()
