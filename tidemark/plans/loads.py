"""The interval load of the consumers table and its variants.

An interval load reads the events whose event time lies in a closed interval,
flattens them, keeps the newest change per consumer, runs the quality gate and
upserts the changes into the consumers table in one commit.

Every job here takes the SparkSession and the folder holding the input tables, plus
the parameters of the run with the defaults of the scheduled jobs. Jobs that write
keep their tables under the session's shared folder (see :mod:`tidemark.session`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.events import EVENT_TIME_DUCKDB
from tidemark.functions.time import Instant, instant
from tidemark.operators.flatten import transform_events as flatten_events
from tidemark.operators.interval import time_interval_filter as filter_interval
from tidemark.operators.latest import latest_event_per_key as newest_per_consumer
from tidemark.operators.quality import GateReport, QualityGateFailed, change_checks, counted_envelope_check
from tidemark.operators.upsert import (
    CONSUMER_ROUTES,
    PARTIAL_ROUTES,
    MergeRoute,
    merge_changes,
    state_columns,
)
from tidemark.schema import STATUS_BY_REASON
from tidemark.session import run_dir
from tidemark.sources.inputs import read_consumer_events, read_consumer_state, table_path
from tidemark.sources.json_events import read_json_events
from tidemark.sources.load_log import LoadLog, utc_now_text
from tidemark.sources.named_table import NamedTable, consumers_table, new_name

# Intervals of the scheduled jobs, UTC, both ends included.
FULL_HISTORY = ("2020-01-01 00:00:00", "2025-01-01 00:00:00")
YEAR_2024 = ("2024-01-01 00:00:00", "2024-12-31 23:59:59")
FIRST_HALF_2024 = ("2024-01-01 00:00:00", "2024-06-30 23:59:59")


def interval_changes(
    events: DataFrame,
    start: Instant,
    end: Instant,
    status_by_reason: Mapping[str, str] = STATUS_BY_REASON,
) -> DataFrame:
    """The newest flattened change per consumer among the events in ``[start, end]``."""
    return flatten_events(newest_per_consumer(filter_interval(events, start, end)), status_by_reason)


def seeded_table(spark: SparkSession, folder: str, name: str | None = None) -> NamedTable:
    """A new consumers table that holds the stored ``consumer_state``."""
    table = consumers_table(spark, name or new_name("consumers"))
    table.create_over(table_path(folder, "consumer_state"))
    return table


def merged_state(
    state: DataFrame,
    changes: DataFrame,
    routes: Sequence[MergeRoute] = CONSUMER_ROUTES,
    newer_than: str | None = None,
) -> DataFrame:
    """The table's next state. Columns that changes don't carry keep their values, and are NULL in new rows."""
    missing = {c: F.lit(None).cast(state.schema[c].dataType) for c in state.columns if c not in changes.columns}
    widened = changes.withColumns(missing) if missing else changes
    return state_columns(merge_changes(state, widened, routes, columns=state.columns, newer_than=newer_than), state.columns)


def upsert_changes(
    table: NamedTable,
    changes: DataFrame,
    routes: Sequence[MergeRoute] = CONSUMER_ROUTES,
    newer_than: str | None = None,
    **notes: str,
) -> None:
    """Merge ``changes`` into the table's current state and replace it by the result, all at once."""
    state, changes, buckets = table.for_merge(changes)
    table.write(merged_state(state, changes, routes, newer_than), buckets, **notes)


# ---------------------------------------------------------------------------
# Stages of the load
# ---------------------------------------------------------------------------


def transform_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every event flattened into the offset plus the 22 columns of the consumers table."""
    return flatten_events(read_consumer_events(spark, folder))


def time_interval_filter(
    spark: SparkSession, folder: str, start: Instant = "2023-11-01 00:00:00", end: Instant = "2024-08-01 00:00:00"
) -> DataFrame:
    """The raw events whose event time lies in ``[start, end]``, unchanged."""
    return filter_interval(read_consumer_events(spark, folder), start, end)


def latest_event_per_key(
    spark: SparkSession, folder: str, start: Instant = FULL_HISTORY[0], end: Instant = FULL_HISTORY[1]
) -> DataFrame:
    """The newest change per consumer (NULL ids as one group) among events in the interval."""
    return interval_changes(read_consumer_events(spark, folder), start, end)


def dropped_unmapped_keys(
    spark: SparkSession, folder: str, start: Instant = YEAR_2024[0], end: Instant = YEAR_2024[1]
) -> DataFrame:
    """Consumers whose newest event in the interval has an unmapped reason.

    Such a consumer's earlier, valid events are hidden from the load; hidden_events
    counts them (repeats included). One aggregation per consumer finds both the
    newest event and the count.
    """
    rows = flatten_events(
        filter_interval(read_consumer_events(spark, folder), start, end), keep=("seq", "reason")
    ).filter(F.col("id").isNotNull())
    per_id = rows.groupBy("id").agg(
        F.max_by(F.struct("status", "reason"), F.struct("updated_at", "seq")).alias("newest"),
        F.count_if(F.col("status").isNotNull()).alias("hidden_events"),
    )
    return per_id.filter(F.col("newest.status").isNull() & (F.col("hidden_events") > 0)).select(
        "id", F.col("newest.reason").alias("latest_reason"), "hidden_events"
    )


def state_preview(spark: SparkSession, folder: str, rows: int = 20) -> DataFrame:
    """The first rows of the consumers table by id (code-point order), all columns."""
    return read_consumer_state(spark, folder).orderBy("id").limit(rows)


def truncate_state(spark: SparkSession, folder: str) -> DataFrame:
    """Empty the consumers table, keeping its schema and partitioning, and read it back."""
    table = seeded_table(spark, folder)
    table.truncate()
    return table.read()


# ---------------------------------------------------------------------------
# Upserts
# ---------------------------------------------------------------------------


def _year_changes(spark: SparkSession, folder: str, start: Instant, end: Instant) -> DataFrame:
    return interval_changes(read_consumer_events(spark, folder), start, end)


def _upsert_job(
    spark: SparkSession,
    folder: str,
    start: Instant,
    end: Instant,
    routes: Sequence[MergeRoute] = CONSUMER_ROUTES,
    newer_than: str | None = None,
) -> DataFrame:
    table = seeded_table(spark, folder)
    upsert_changes(table, _year_changes(spark, folder, start, end), routes, newer_than)
    return table.read()


def conditional_upsert(
    spark: SparkSession, folder: str, start: Instant = YEAR_2024[0], end: Instant = YEAR_2024[1]
) -> DataFrame:
    """Upsert the interval's newest changes into the stored consumers table, in one commit.

    Closing changes overwrite the profile, enabling or disabling changes only the
    status fields, unseen consumers are inserted.
    """
    return _upsert_job(spark, folder, start, end)


def guarded_incremental_load(
    spark: SparkSession, folder: str, start: Instant = YEAR_2024[0], end: Instant = YEAR_2024[1]
) -> DataFrame:
    """As :func:`conditional_upsert`, but a change not newer than the stored row is ignored."""
    return _upsert_job(spark, folder, start, end, newer_than="updated_at")


def partial_update_load(
    spark: SparkSession, folder: str, start: Instant = YEAR_2024[0], end: Instant = YEAR_2024[1]
) -> DataFrame:
    """As :func:`conditional_upsert`, but a closing change keeps stored values where it has none."""
    return _upsert_job(spark, folder, start, end, routes=PARTIAL_ROUTES)


def rebuild_state_from_events(
    spark: SparkSession, folder: str, start: Instant = FULL_HISTORY[0], end: Instant = FULL_HISTORY[1]
) -> DataFrame:
    """Build the consumers table from scratch: an empty table plus one load of the whole history."""
    events = read_consumer_events(spark, folder)
    table = consumers_table(spark, new_name("consumers"), sized_by=events)
    table.create_if_absent()
    upsert_changes(table, interval_changes(events, start, end))
    return table.read()


def _merged_2024(spark: SparkSession, folder: str) -> DataFrame:
    """The 2024 upsert of the stored table, with its change flags and the old status."""
    state = read_consumer_state(spark, folder)
    changes = _year_changes(spark, folder, *YEAR_2024)
    return merge_changes(state, changes, keep_old=("status",))


def load_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per consumer, what the 2024 upsert did to its row and its status before and after."""
    merged = _merged_2024(spark, folder)
    return merged.select("id", "change_kind", "old_status", F.col("status").alias("new_status"))


CHANGE_KINDS = ("inserted", "updated_closed", "updated_status", "untouched")


def load_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Consumers per change kind of the 2024 upsert, plus ids dropped for an unmapped newest event."""
    merged = _merged_2024(spark, folder)
    counts = merged.agg(*[F.count_if(F.col("change_kind") == k).alias(k) for k in CHANGE_KINDS])
    changes = _year_changes(spark, folder, *YEAR_2024)
    dropped = changes.agg(
        F.count_if(F.col("id").isNotNull() & F.col("status").isNull()).alias("dropped_unmapped")
    )
    kinds = counts.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("change_kind"), F.col(k).alias("consumers")) for k in CHANGE_KINDS
    ])))
    return kinds.unionByName(
        dropped.select(F.lit("dropped_unmapped").alias("change_kind"), F.col("dropped_unmapped").alias("consumers"))
    )


def touched_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """The created_at_year partitions the 2024 upsert changes, with row counts before and after.

    An updated row keeps its stored year, so an event of 2024 can touch any year.
    """
    merged = _merged_2024(spark, folder)
    return (
        merged.groupBy("created_at_year")
        .agg(
            F.count_if("was_stored").alias("rows_before"),
            F.count(F.lit(1)).alias("rows_after"),
            F.count_if("row_changed").alias("changed_rows"),
        )
        .filter(F.col("changed_rows") > 0)
    )


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows at each stage of the 2024 upsert: table before, events read, changes, table after."""
    state = read_consumer_state(spark, folder)
    batch = filter_interval(read_consumer_events(spark, folder), *YEAR_2024)
    merged = _merged_2024(spark, folder)
    return (
        state.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("table_before").alias("stage"), "rows")
        .unionByName(batch.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("events_in_interval").alias("stage"), "rows"))
        .unionByName(
            batch.groupBy("id").agg(F.lit(1).alias("_one")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit("changes").alias("stage"), "rows")
        )
        .unionByName(merged.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("table_after").alias("stage"), "rows"))
    )


def changed_since_export(
    spark: SparkSession, folder: str, watermark: Instant = "2024-07-01 00:00:00"
) -> DataFrame:
    """Export the rows of the upserted table whose updated_at is after the watermark.

    The export is written as a new folder of Parquet files and read back.
    """
    merged = _merged_2024(spark, folder)
    export = state_columns(merged).filter(F.col("updated_at") > instant(watermark))
    target = run_dir(spark, "export")
    export.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------------------
# The full interval load with its quality gate
# ---------------------------------------------------------------------------


@dataclass
class LoadResult:
    """Outcome of one interval load."""

    state: DataFrame
    gate: GateReport | None
    stages: dict[str, int] = field(default_factory=dict)
    committed: bool = False


def run_interval_load(
    table: NamedTable,
    events: DataFrame,
    start: Instant,
    end: Instant,
    status_by_reason: Mapping[str, str] = STATUS_BY_REASON,
    raise_on_failure: bool = False,
    log: LoadLog | None = None,
    counted: Mapping[str, int] | None = None,
) -> LoadResult:
    """Load one interval into ``table``: check, flatten, keep the newest change, gate, upsert.

    The table is created (empty, partitioned by year) if absent. The completeness
    of the envelope is checked before flattening and the whole gate passes before
    anything is written; a failing check leaves the table exactly as it was. The
    interval's batch and its changes are persisted, so the source is scanned once.
    With a ``log``, the attempt is recorded with its outcome (succeeded, gate_failed or
    crashed), its row counts per stage and its check results. ``counted`` are counts of the
    reading step, reported with those of the other stages.
    """
    started_at = utc_now_text()
    run_id = log.next_run_id() if log is not None else None
    stages: dict[str, int] = dict(counted or {})
    report = None
    batch = None
    changes = None
    try:
        table.create_if_absent()
        stages["table_before"] = table.read().count()
        batch = filter_interval(events, start, end).persist(StorageLevel.MEMORY_AND_DISK)
        stages["events_in_interval"], envelope = counted_envelope_check(batch)
        checks = (envelope,)
        if checks[0].passed:
            changes = flatten_events(newest_per_consumer(batch), status_by_reason)
            changes = changes.persist(StorageLevel.MEMORY_AND_DISK)
            stages["changes"] = changes.count()
            checks += change_checks(changes)
        report = GateReport(checks)
        if not report.passed:
            if log is not None:
                log.record(run_id, start, end, started_at, "gate_failed", 0, stages, report.checks)
            if raise_on_failure:
                raise QualityGateFailed(report, stages)
            return LoadResult(table.read(), report, stages)
        upsert_changes(table, changes)
        state = table.read()
        stages["table_after"] = state.count()
        if log is not None:
            log.record(run_id, start, end, started_at, "succeeded", 1, stages, report.checks)
        return LoadResult(state, report, stages, committed=True)
    except QualityGateFailed:
        raise
    except Exception:
        if log is not None:
            log.record(run_id, start, end, started_at, "crashed", 0, stages, report.checks if report else None)
        raise
    finally:
        if batch is not None:
            batch.unpersist()
        if changes is not None:
            changes.unpersist()


def incremental_load(
    spark: SparkSession, folder: str, start: Instant = FIRST_HALF_2024[0], end: Instant = FIRST_HALF_2024[1]
) -> DataFrame:
    """Run the gated interval load onto the stored consumers table and return the table after it.

    When a check fails nothing is written, so the table read back is the stored one.
    """
    log = LoadLog(spark, run_dir(spark, "load-log"))
    return run_interval_load(seeded_table(spark, folder), read_consumer_events(spark, folder), start, end, log=log).state


def load_interval(
    spark: SparkSession, folder: str, start: Instant = FIRST_HALF_2024[0], end: Instant = FIRST_HALF_2024[1]
) -> DataFrame:
    """The same load as a job of its own: it fails, naming the first failed check, if the gate does."""
    log = LoadLog(spark, run_dir(spark, "load-log"))
    events = read_consumer_events(spark, folder)
    return run_interval_load(seeded_table(spark, folder), events, start, end, raise_on_failure=True, log=log).state


def load_json_feed(
    spark: SparkSession, feed: str, start: Instant, end: Instant, table: str = "consumers", log: str | None = None
) -> LoadResult:
    """Load one interval of a landed JSON Lines feed into the consumers table of the given name.

    The first load creates the table; later ones continue from what the last one left, and
    everyone reads it by its name. If a quality check fails, the load raises
    :class:`~tidemark.operators.quality.QualityGateFailed` with that check's name and the table keeps
    its rows. Malformed lines are skipped, and counted in the ``stages`` of the result or the error.
    With ``log``, a folder, the attempt is also recorded there.
    """
    scan = read_json_events(spark, feed)
    target = consumers_table(spark, table, sized_by=None if spark.catalog.tableExists(table) else scan.raw)
    return run_interval_load(
        target,
        scan.events,
        start,
        end,
        raise_on_failure=True,
        log=LoadLog(spark, log) if log else None,
        counted={"malformed_lines": scan.malformed_lines()},
    )


STATE_PREVIEW_SQL = "SELECT * FROM consumer_state ORDER BY id LIMIT 20"

TIME_INTERVAL_FILTER_SQL = f"""
SELECT * FROM consumer_events
WHERE {EVENT_TIME_DUCKDB} BETWEEN TIMESTAMP '2023-11-01 00:00:00' AND TIMESTAMP '2024-08-01 00:00:00'
"""


def backward_moves(
    spark: SparkSession, folder: str, start: Instant = YEAR_2024[0], end: Instant = YEAR_2024[1]
) -> DataFrame:
    """Stored consumers whose updated_at the interval upsert would move backwards.

    A late event can be the newest of its interval and still be older than the stored
    row; the plain upsert applies it anyway. One row per such consumer, with the
    stored and the new updated_at and the route that applied the change.
    """
    state = read_consumer_state(spark, folder)
    merged = merge_changes(state, _year_changes(spark, folder, start, end), keep_old=("updated_at",))
    return merged.filter(
        F.col("was_stored") & (F.col("updated_at") < F.col("old_updated_at"))
    ).select(
        "id",
        F.col("old_updated_at").alias("stored_updated_at"),
        F.col("updated_at").alias("new_updated_at"),
        "change_kind",
    )
