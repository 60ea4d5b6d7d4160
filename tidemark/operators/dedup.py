"""Redelivered event records: find them and keep one copy of each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_redeliveries(events: DataFrame, offset: str = "seq") -> DataFrame:
    """One row per event offset. Copies of a record are identical, so any copy serves.

    Different records of the same consumer at the same instant have different
    offsets and are all kept. Spark removes copies within each partition before
    the shuffle on the offset, which is close to unique, so no task is hot.
    """
    return events.dropDuplicates([offset])


def redelivered_events(events: DataFrame, offset: str = "seq") -> DataFrame:
    """Offsets found on more than one row, with the consumer and the number of copies."""
    return (
        events.groupBy(offset)
        .agg(F.first("id", ignorenulls=True).alias("id"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )
