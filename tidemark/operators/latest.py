"""Keep the newest change per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.events import parse_event_time


def latest_per_key(
    rows: DataFrame,
    key: str | Sequence[str] = "id",
    order: Sequence[str] = ("updated_at", "seq"),
) -> DataFrame:
    """One row per key value (NULL keys form one group): the greatest by ``order``.

    Ties on every ``order`` column are broken arbitrarily; with the event offset as
    the last order column only identical copies can tie. Spark plans this as a
    top-1 window: a partial group limit runs before the shuffle, so even a key
    holding a large share of the rows sends at most one row per input partition
    across the network.
    """
    keys = [key] if isinstance(key, str) else list(key)
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return rows.withColumn("_rank", F.row_number().over(window)).filter(F.col("_rank") == 1).drop("_rank")


def latest_event_per_key(events: DataFrame) -> DataFrame:
    """The newest raw event per consumer: latest event time, ties to the larger offset.

    Only the events that stay then need their payloads parsed.
    """
    timed = events.withColumn("_event_time", parse_event_time("timestamp"))
    return latest_per_key(timed, "id", ("_event_time", "seq")).drop("_event_time")
