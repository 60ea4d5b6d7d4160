"""How likely disabled consumers are to be enabled again, to choose whom a win-back campaign mails.

The model is a small table of rates. Disabled consumers are put into cells by how long ago they were
disabled and how many events they have sent, and each cell's rate is the share of its consumers that
returned in an earlier period of the same length. Sparse cells lean towards all consumers disabled for
as long. Rates come from whole counts, so the same events always give the same scores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.events import parse_event_time, status_from_reason
from tidemark.functions.time import Instant, instant, to_datetime
from tidemark.session import run_dir
from tidemark.sources.inputs import read_consumer_events

#: Days within which a consumer counts as returned.
RETURN_DAYS = 90
#: Cells double in width: the last ones begin at 2**10 - 1 days and at 2**6 events.
QUIET_CELLS, ACTIVITY_CELLS = 11, 7
#: A cell's own consumers weigh as much as its neighbours' rate once it has so many.
PRIOR_CONSUMERS = 20


def status_events(events: DataFrame) -> DataFrame:
    """``seq``, ``id``, ``status``, ``event_time`` and first ``received_at`` of every event that sets a status."""
    return (
        events.select(
            "seq", "id", status_from_reason("reason").alias("status"), parse_event_time("timestamp").alias("event_time"), "received_at"
        )
        .dropna(subset=["id", "status", "event_time"])
        .groupBy("seq", "id", "status", "event_time")
        .agg(F.min("received_at").alias("received_at"))
    )


def known_before(events: DataFrame, at: Instant) -> DataFrame:
    """The events that had happened and landed before ``at``."""
    return events.filter((F.col("event_time") < instant(at)) & (F.col("received_at") < instant(at)))


def disabled_consumers(events: DataFrame, at: Instant, days: int = RETURN_DAYS) -> DataFrame:
    """Consumers disabled at ``at`` by what was known then: ``id``, their cell ``quiet``, ``activity``, and ``returned``.

    ``returned`` tells whether ``events`` has them enabled within ``days`` from ``at``.
    """
    known = (F.col("event_time") < instant(at)) & (F.col("received_at") < instant(at))
    until = to_datetime(at) + dt.timedelta(days=days)
    back = (F.col("status") == "enabled") & (F.col("event_time") >= instant(at)) & (F.col("event_time") < instant(until))
    consumers = events.groupBy("id").agg(
        F.max(F.when(known, F.struct("event_time", "seq", "status"))).alias("newest"),
        F.count_if(known).alias("events"),
        F.coalesce(F.bool_or(back), F.lit(False)).alias("returned"),
    )
    quiet_days = F.floor((F.unix_micros(instant(at)) - F.unix_micros("newest.event_time")) / 86_400_000_000)

    def cell(count, cells: int):
        return F.least(F.floor(F.log2(count)), F.lit(cells - 1)).cast("int")

    return consumers.filter("newest.status = 'disabled'").select(
        "id",
        cell(quiet_days + 1, QUIET_CELLS).alias("quiet"),
        cell(F.col("events"), ACTIVITY_CELLS).alias("activity"),
        "returned",
    )


def return_rates(consumers: DataFrame) -> DataFrame:
    """The model learned from :func:`disabled_consumers`: a ``rate`` for every cell, also for cells without consumers."""
    spark = consumers.sparkSession
    cells = spark.range(QUIET_CELLS * ACTIVITY_CELLS, numPartitions=1).select(
        (F.col("id") / ACTIVITY_CELLS).cast("int").alias("quiet"), (F.col("id") % ACTIVITY_CELLS).cast("int").alias("activity")
    )
    counts = consumers.groupBy("quiet", "activity").agg(
        F.count("*").alias("consumers"), F.count_if("returned").alias("returned")
    )
    counted = cells.join(counts, ["quiet", "activity"], "left").fillna(0, ["consumers", "returned"])
    everywhere, as_quiet = Window.partitionBy(F.lit(0)), Window.partitionBy("quiet")

    def leaning(window: Window | None, towards):
        returned, known = (F.col(c) if window is None else F.sum(c).over(window) for c in ("returned", "consumers"))
        return (returned + PRIOR_CONSUMERS * towards) / (known + PRIOR_CONSUMERS)

    # A window over all cells is one over a fixed, small number of rows.
    overall = (F.sum("returned").over(everywhere) + 1) / (F.sum("consumers").over(everywhere) + 2)
    return (
        counted.withColumn("_overall", overall)
        .withColumn("_as_quiet", leaning(as_quiet, F.col("_overall")))
        .select("quiet", "activity", "consumers", "returned", leaning(None, F.col("_as_quiet")).alias("rate"))
    )


def learn_return_rates(events: DataFrame, at: Instant, path: str, days: int = RETURN_DAYS) -> DataFrame:
    """Learn from what was known at ``at`` about the ``days`` before it; store the model at ``path`` and read it from there."""
    start = to_datetime(at) - dt.timedelta(days=days)
    return_rates(disabled_consumers(known_before(events, at), start, days)).write.parquet(path)
    return events.sparkSession.read.parquet(path)


def score_consumers(consumers: DataFrame, rates: DataFrame) -> DataFrame:
    """Add each consumer's ``score``, the rate of its cell."""
    scores = rates.select("quiet", "activity", F.col("rate").alias("score"))
    # The model has one row per cell, whatever the data.
    return consumers.join(F.broadcast(scores), ["quiet", "activity"])


def reactivation_scores(
    spark: SparkSession, folder: str, at: Instant = "2024-10-01 00:00:00", days: int = RETURN_DAYS
) -> DataFrame:
    """The probability that each consumer disabled at ``at`` is enabled again within ``days``.

    Only events that had happened and landed before ``at`` count. The model stays under the session's shared folder.
    """
    known = known_before(status_events(read_consumer_events(spark, folder)), at)
    rates = learn_return_rates(known, at, run_dir(spark, "return-rates"), days)
    return score_consumers(disabled_consumers(known, at, days), rates).select("id", "score")


def reactivation_backtest(
    spark: SparkSession, folder: str, at: Instant = "2024-10-01 00:00:00", days: int = RETURN_DAYS
) -> DataFrame:
    """How well the scores ranked consumers in the ``days`` before ``at``, learned from the time before those.

    One row: consumers scored, the share that returned, the mean score, and ``ranking``, the share of pairs
    of one consumer who returned and one who didn't in which the first scored higher (equal scores count half;
    NULL without such pairs).
    """
    events = known_before(status_events(read_consumer_events(spark, folder)), at)
    start = to_datetime(at) - dt.timedelta(days=days)
    rates = learn_return_rates(events, start, run_dir(spark, "return-rates"), days)
    scored = score_consumers(disabled_consumers(events, start, days), rates)
    # One row per score, and there are no more scores than cells.
    by_score = scored.groupBy("score").agg(F.count("*").alias("n"), F.count_if("returned").alias("returned"))
    below = Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    stayed = F.col("n") - F.col("returned")
    won = F.col("returned") * (F.coalesce(F.sum(stayed).over(below), F.lit(0)) + stayed / 2)
    return by_score.withColumn("won", won).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("consumers"),
        F.try_divide(F.sum("returned"), F.sum("n")).alias("returned_share"),
        F.try_divide(F.sum(F.col("score") * F.col("n")), F.sum("n")).alias("mean_score"),
        F.try_divide(F.sum("won"), F.sum("returned") * F.sum(stayed)).alias("ranking"),
    )
