"""The versioned state table, the gated interval load and the written outputs."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import envelope, payload
from tidemark.operators.upsert import merge_changes
from tidemark.plans import loads, stages
from tidemark.schema import CONSUMER_COLUMNS, CONSUMERS_SCHEMA
from tidemark.session import run_dir
from tidemark.sources.inputs import read_consumer_events, read_consumer_state
from tidemark.sources import named_table
from tidemark.sources.named_table import NamedTable, consumers_table, new_name


def test_table_create_twice_write_reload_truncate(spark):
    table = NamedTable(spark, new_name("consumers"))
    assert not table.exists()
    assert table.create_if_absent() is True
    assert table.create_if_absent() is False
    assert table.read().count() == 0
    assert table.read().schema == CONSUMERS_SCHEMA
    rows = spark.createDataFrame(
        [("x", "enabled", "x@y", "1", None, None, None, None, None, None, None, None, None, None, None, None,
          dt.datetime(2023, 5, 1), dt.datetime(2023, 5, 1), dt.datetime(2023, 5, 1), None, None, 2023)],
        CONSUMERS_SCHEMA,
    )
    table.write(rows, note="first")
    written = table.read()
    again = NamedTable(spark, table.name)
    assert again.properties()["note"] == "first"
    assert [r["id"] for r in spark.table(table.name).collect()] == ["x"]
    again.truncate()
    assert again.read().count() == 0 and again.read().schema == CONSUMERS_SCHEMA
    assert [r["id"] for r in written.collect()] == ["x"]  # what was read before stays readable


def test_written_table_is_partitioned_by_year(spark, tiny):
    state = loads.conditional_upsert(spark, tiny)
    files = state.inputFiles()
    assert files and all("created_at_year=" in f for f in files)


@pytest.mark.parametrize("job", [stages.create_table_if_absent, stages.state_table_scan])
def test_named_table_holds_the_stored_state(spark, sf001, odd, job):
    for folder in (sf001, odd):
        before = {table.name for table in spark.catalog.listTables()}
        table, state = job(spark, folder), read_consumer_state(spark, folder)
        (name,) = {table.name for table in spark.catalog.listTables()} - before
        assert table.schema == CONSUMERS_SCHEMA
        assert table.count() == spark.table(name).count() == state.count() > 0
        assert table.exceptAll(state).count() == 0
        assert not set(table.inputFiles()) & set(state.inputFiles())


def test_create_leaves_a_table_of_that_name_alone(spark, tiny):
    stages.create_named_table(spark, "consumers_created_twice", run_dir(spark, "created"))
    assert spark.table("consumers_created_twice").count() == 0
    state = read_consumer_state(spark, tiny)
    state.write.insertInto("consumers_created_twice")
    stages.create_named_table(spark, "consumers_created_twice", run_dir(spark, "created"))
    assert spark.table("consumers_created_twice").count() == state.count() > 0


def test_truncate_state_keeps_schema(spark, tiny):
    out = loads.truncate_state(spark, tiny)
    assert out.count() == 0
    assert out.columns == list(CONSUMER_COLUMNS)


def _clean_events(spark):
    # Made-up events that pass every check.
    rows = [
        (1, "k1", "2024-02-01T10:00:00Z", "Enabled", payload(email="a@x.example", phone="1")),
        (2, "k1", "2024-02-02T10:00:00Z", "Updated", payload(email="b@x.example", phone="2")),
        (3, "k2", "2024-02-03 08:00:00", "Disabled", payload(email="c@x.example", phone="3")),
        (4, "k3", "2024-02-03T09:00:00+09:00", "Created", payload(email="d@x.example", phone="4")),
    ]
    return envelope(spark, rows)


def test_passing_load_commits_once_and_rerun_changes_nothing(spark):
    table = consumers_table(spark, new_name("consumers"))
    events = _clean_events(spark)
    first = loads.run_interval_load(table, events, "2024-01-01 00:00:00", "2024-12-31 23:59:59")
    assert first.committed and first.gate.passed
    assert first.stages == {"table_before": 0, "events_in_interval": 4, "changes": 3, "table_after": 2}
    state = {r["id"]: r["status"] for r in first.state.collect()}
    assert state == {"k1": "closed", "k2": "disabled"}
    again = loads.run_interval_load(table, events, "2024-01-01 00:00:00", "2024-12-31 23:59:59")
    assert sorted(map(tuple, again.state.collect())) == sorted(map(tuple, first.state.collect()))


def test_interval_bounds_are_inclusive_and_reversed_interval_is_empty(spark):
    events = _clean_events(spark)
    from tidemark.operators.interval import time_interval_filter

    kept = time_interval_filter(events, "2024-02-01 10:00:00", "2024-02-03 00:00:00").select("seq").collect()
    assert sorted(r["seq"] for r in kept) == [1, 2, 4]
    assert time_interval_filter(events, "2024-03-01 00:00:00", "2024-02-01 00:00:00").count() == 0


def test_merge_shuffles_only_the_changes(spark, sf001):
    state = read_consumer_state(spark, sf001)
    table = consumers_table(spark, new_name("consumers"), sized_by=state)
    table.write(state)
    assert table.buckets != int(spark.conf.get("spark.sql.shuffle.partitions"))
    changes = loads.interval_changes(read_consumer_events(spark, sf001), *loads.FIRST_HALF_2024)
    stored, aligned, buckets = table.for_merge(changes)
    assert buckets == table.buckets
    plan = merge_changes(stored, aligned)._jdf.queryExecution().executedPlan().toString()
    stored_side = plan.split("SortMergeJoin")[1].split("\n")[1:3]
    assert not any("Exchange" in line for line in stored_side), plan


def test_a_table_that_outgrew_its_buckets_gets_more(spark, sf001, monkeypatch):
    state = read_consumer_state(spark, sf001)
    table = consumers_table(spark, new_name("consumers"))
    table.write(state)
    monkeypatch.setattr(named_table, "BUCKET_BYTES", 10_000)
    stored, changes, buckets = table.for_merge(state.limit(0))
    assert buckets > 2 * table.buckets
    assert stored.rdd.getNumPartitions() == changes.rdd.getNumPartitions() == buckets
    table.write(stored, buckets)
    assert table.buckets == buckets
    assert table.read().exceptAll(state).count() == 0 and table.read().count() == state.count()
