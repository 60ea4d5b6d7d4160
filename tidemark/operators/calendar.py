"""Calendars of UTC dates and the day-level window arithmetic built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def calendar(spark: SparkSession, first: str | dt.date, last: str | dt.date, name: str = "day") -> DataFrame:
    """One row per date from ``first`` to ``last``, both included.

    Its size depends only on the span of dates, never on the data.
    """
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date"))).alias(name)
    )


def covered_day_counts(
    activity: DataFrame,
    key: str,
    day: str,
    window_days: int,
    first: str,
    last: str,
    name: str = "active",
) -> DataFrame:
    """For each date D in ``[first, last]``: distinct keys active on a date in ``[D - window_days + 1, D]``.

    Each key's active dates cover the ``window_days`` dates starting at them. Per key,
    overlapping or touching covers are merged into runs (a window over that key's
    distinct dates only, at most one row per date), every run adds +1 on its first
    date and -1 after its last, and a running sum over the calendar turns these
    deltas into counts. The running sum sees one row per date, so it does not grow
    with the data.
    """
    spark = activity.sparkSession
    span = window_days - 1
    lower = (dt.date.fromisoformat(first) - dt.timedelta(days=span)).isoformat()
    dates = (
        activity.select(key, F.col(day).alias("_d"))
        .filter(F.col("_d").between(F.lit(lower).cast("date"), F.lit(last).cast("date")))
        .distinct()
    )
    by_key = Window.partitionBy(key).orderBy("_d")
    runs = (
        dates.withColumn("_prev", F.lag("_d").over(by_key))
        .withColumn("_starts", F.when(
            F.col("_prev").isNull() | (F.datediff("_d", "_prev") > window_days), 1
        ).otherwise(0))
        .withColumn("_run", F.sum("_starts").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(key, "_run")
        .agg(F.min("_d").alias("_from"), F.date_add(F.max("_d"), span).alias("_to"))
    )
    deltas = (
        runs.select(F.col("_from").alias("_day"), F.lit(1).alias("_delta"))
        .unionByName(runs.select(F.date_add("_to", 1).alias("_day"), F.lit(-1).alias("_delta")))
        .groupBy("_day")
        .agg(F.sum("_delta").alias("_delta"))
    )
    last_delta = (dt.date.fromisoformat(last) + dt.timedelta(days=1)).isoformat()
    days = calendar(spark, lower, last_delta, "_day")
    running = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        days.join(F.broadcast(deltas), "_day", "left")
        .withColumn(name, F.sum(F.coalesce("_delta", F.lit(0))).over(running).cast("long"))
        .filter(F.col("_day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
        .select(F.col("_day").alias(day), name)
    )
