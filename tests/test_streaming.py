"""Streaming jobs: equal to their batch counterparts, independent of arrival order, restartable."""

from __future__ import annotations

import collections
import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

import plain_rules
from helpers import canonical
from tidemark.operators.dedup import dedup_redeliveries
from tidemark.plans import monitoring
from tidemark.session import run_dir
from tidemark.sources.inputs import read_consumer_events, read_consumer_state
from tidemark.sources.named_table import NamedTable, new_name
from tidemark.streaming import jobs, waits


@pytest.fixture(scope="module")
def events(spark, tiny):
    return read_consumer_events(spark, tiny)


def _landing_files(spark, events, pieces, reverse):
    """A folder of consumer_events-NN.parquet files that arrive one per micro-batch."""
    landing = run_dir(spark, "landing")
    sliced = events.withColumn("_piece", F.pmod(F.hash("seq", "received_at"), F.lit(pieces)))
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    order = list(range(pieces - 1, -1, -1)) if reverse else list(range(pieces))
    for n, piece in enumerate(order):
        staging = f"{landing}/_staging-{n}"
        sliced.filter(F.col("_piece") == piece).drop("_piece").coalesce(1).write.parquet(staging)
        written = [f for f in spark.read.parquet(staging).inputFiles()][0]
        src = jvm.org.apache.hadoop.fs.Path(written)
        fs = src.getFileSystem(conf)
        fs.rename(src, jvm.org.apache.hadoop.fs.Path(f"{landing}/consumer_events-{n:03d}.parquet"))
    return landing


def test_streaming_dedup_equals_batch_and_survives_restart(spark, events):
    landing = _landing_files(spark, events, 4, reverse=False)
    base = run_dir(spark, "dedup-restart")
    first = jobs.streaming_dedup(spark, landing, base=base, max_files_per_trigger=1).count()
    again = jobs.streaming_dedup(spark, landing, base=base, max_files_per_trigger=1)
    assert again.count() == first
    assert canonical(again.toPandas()) == canonical(dedup_redeliveries(events).toPandas())


@pytest.mark.parametrize("reverse", [False, True])
def test_latest_status_does_not_depend_on_arrival_order(spark, events, reverse):
    landing = _landing_files(spark, events, 5, reverse=reverse)
    got = jobs.streaming_latest_status(spark, landing, max_files_per_trigger=1).toPandas()
    batch = jobs.latest_statuses(jobs.newest_statuses(events)).toPandas()
    assert canonical(got) == canonical(batch)


def test_event_counts_equal_batch_counts(spark, events):
    landing = _landing_files(spark, events, 3, reverse=True)
    got = jobs.streaming_event_counts(spark, landing, max_files_per_trigger=1).toPandas()
    batch = jobs.hourly_status_counts(dedup_redeliveries(events)).toPandas()
    assert canonical(got) == canonical(batch)


def test_streams_read_a_folder_of_part_files(spark, events):
    folder = run_dir(spark, "landing-parts")
    events.repartition(4).write.parquet(f"{folder}/consumer_events.parquet")
    got = jobs.streaming_dedup(spark, folder, max_files_per_trigger=1).toPandas()
    assert canonical(got) == canonical(dedup_redeliveries(events).toPandas())


def test_streams_leave_other_tables_alone(spark, events):
    folder = run_dir(spark, "neighbours")
    events.limit(5).write.parquet(f"{folder}/consumer_events.parquet")
    events.write.parquet(f"{folder}/consumer_events_old.parquet")
    assert jobs.event_stream(spark, folder).isStreaming
    assert jobs.streaming_latest_status(spark, folder).count() <= 5


def test_upserting_stream_resumes_on_its_table(spark, events, tiny):
    landing = _landing_files(spark, events, 3, reverse=False)
    read_consumer_state(spark, tiny).write.parquet(f"{landing}/consumer_state.parquet")
    base, table = run_dir(spark, "resumed"), new_name("consumers")
    first = jobs.streaming_upsert_load(spark, landing, table, base, max_files_per_trigger=1).toPandas()
    noted = NamedTable(spark, table).properties()
    assert noted["stream_batch"] == "2"
    again = jobs.streaming_upsert_load(spark, landing, table, base, max_files_per_trigger=1)
    assert canonical(again.toPandas()) == canonical(first)
    assert NamedTable(spark, table).properties() == noted


def _counted(events):
    """Made from the collected events: per consumer (event time, seq, status) of those that count, copies once."""
    by_id = collections.defaultdict(set)
    for e in events.collect():
        t, status = plain_rules.event_time(e.timestamp), plain_rules.STATUS.get(e.reason)
        if e.id is not None and t and status and dt.timedelta() <= e.received_at - t <= dt.timedelta(days=21):
            by_id[e.id].add((t, e.seq, status))
    return {id_: sorted(rows) for id_, rows in by_id.items()}


def _landing_in_order(spark, events, pieces):
    """Files in order of arrival, one per micro-batch."""
    landing = run_dir(spark, "landing-in-order")
    rows = sorted(events.collect(), key=lambda row: row.received_at)
    bounds = [len(rows) * n // pieces for n in range(pieces + 1)]
    for n, (low, high) in enumerate(zip(bounds, bounds[1:])):
        part = spark.createDataFrame(rows[low:high], events.schema)
        part.coalesce(1).write.parquet(f"{landing}/consumer_events-{n:03d}.parquet")
    return landing


@pytest.mark.parametrize("pieces", [1, 4])
def test_quick_reopenings(spark, events, pieces):
    expected = []
    for id_, rows in _counted(events).items():
        for t, seq, status in rows:
            after = [u for u, _, s in rows if s == "enabled" and dt.timedelta() < u - t <= dt.timedelta(days=7)]
            if status == "disabled" and after:
                expected.append((seq, id_, t, min(after)))
    landing, base = _landing_in_order(spark, events, pieces), run_dir(spark, "reopenings")
    got = waits.streaming_quick_reopenings(spark, landing, base, max_files_per_trigger=1).toPandas()
    assert expected and canonical(got) == canonical(pd.DataFrame(expected, columns=got.columns))
    again = waits.streaming_quick_reopenings(spark, landing, base, max_files_per_trigger=1)
    assert canonical(again.toPandas()) == canonical(got)


@pytest.mark.parametrize("pieces", [1, 4])
def test_long_disabled(spark, events, pieces):
    counted, expected = _counted(events), []
    latest = max(rows[-1][0] for rows in counted.values()) - dt.timedelta(days=21)
    for id_, rows in counted.items():
        for i, (t, _, status) in enumerate(rows):
            if status == "disabled" and (i == 0 or rows[i - 1][2] != "disabled"):
                due = t + dt.timedelta(days=30)
                end = next((u for u, _, s in rows[i:] if s != "disabled"), None)
                if due <= latest and (end is None or end >= due):
                    expected.append((id_, t, due))
    landing, base = _landing_in_order(spark, events, pieces), run_dir(spark, "long-disabled")
    got = waits.streaming_long_disabled(spark, landing, base, max_files_per_trigger=1).toPandas()
    assert expected and canonical(got) == canonical(pd.DataFrame(expected, columns=got.columns))
    assert waits.streaming_long_disabled(spark, landing, base, max_files_per_trigger=1).count() == len(got)


def _one_account(spark, gap_days, events):
    """A feed made up for the test: one account, disabled and enabled in turn, once every ``gap_days``."""
    landing, first = run_dir(spark, "one-account"), dt.datetime(2020, 1, 1)
    times = [first + dt.timedelta(days=gap_days * n) for n in range(events)]
    rows = [
        (n, "busy", f"{t.isoformat()}Z", ("Disabled", "Enabled")[n % 2], None, t + dt.timedelta(minutes=1))
        for n, t in enumerate(times)
    ]
    frame = spark.createDataFrame(rows, "seq long, id string, timestamp string, reason string, event string, received_at timestamp")
    frame.coalesce(1).write.parquet(f"{landing}/consumer_events.parquet")
    return landing


@pytest.fixture
def spread_like_a_large_feed(spark):
    """Small partitions are neither merged nor broadcast, so that each task with rows writes a file."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def _tasks_that_reported(spark, base):
    return spark.read.parquet(f"{base}/out").select(F.input_file_name()).distinct().count()


def test_reopenings_of_one_account_are_found_by_many_tasks(spark, spread_like_a_large_feed):
    base = run_dir(spark, "busy-reopenings")
    assert waits.streaming_quick_reopenings(spark, _one_account(spark, 3, 200), base).count() == 100
    assert _tasks_that_reported(spark, base) > 1


def test_long_waits_of_one_account_are_found_by_many_tasks(spark, spread_like_a_large_feed):
    base = run_dir(spark, "busy-disabled")
    assert waits.streaming_long_disabled(spark, _one_account(spark, 35, 40), base).count() == 19
    assert _tasks_that_reported(spark, base) > 1


@pytest.mark.parametrize("job", [waits.streaming_quick_reopenings, waits.streaming_long_disabled])
def test_waits_go_on_with_events_that_land_after_a_stop(spark, events, job):
    ordered, landing, base = _landing_in_order(spark, events, 5), run_dir(spark, "landing-later"), run_dir(spark, "stopped")
    for pieces in ([0], [1, 2, 3, 4]):
        for n in pieces:
            spark.read.parquet(f"{ordered}/consumer_events-{n:03d}.parquet").write.parquet(f"{landing}/consumer_events-{n:03d}.parquet")
        got = job(spark, landing, base, max_files_per_trigger=1)
    assert canonical(got.toPandas()) == canonical(job(spark, ordered).toPandas())


def test_streamed_sessions_equal_those_of_the_batch(spark, events, tiny):
    landing = _landing_files(spark, events, 3, reverse=True)
    got = jobs.streaming_activity_sessions(spark, landing, max_files_per_trigger=1)
    assert canonical(got.toPandas()) == canonical(monitoring.consumer_activity_sessions(spark, tiny).toPandas())
