"""The upsert rules on small hand-made batches, applied one batch after another."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import envelope, payload
from tidemark.operators.flatten import transform_events
from tidemark.operators.latest import latest_event_per_key
from tidemark.operators.upsert import CONSUMER_ROUTES, PARTIAL_ROUTES, merge_changes, state_columns
from tidemark.sources.named_table import NamedTable, new_name

# (batch, id, day, reason, email, name1); every event also carries a phone.
EVENTS = [
    (1, "a", "2023-06-01", "Enabled", "old@x", "Old"),
    (2, "a", "2024-02-01", "Disabled", "new@x", "New"),
    (1, "b", "2023-06-01", "Enabled", "old@x", "Old"),
    (2, "b", "2024-02-01", "Updated", "new@x", None),
    (1, "c", "2023-06-01", "Updated", "old@x", "Old"),
    (2, "c", "2024-02-01", "Enabled", "new@x", "New"),
    (2, "d", "2024-02-01", "Updated", "new@x", "New"),
    (1, "e", "2023-06-01", "Enabled", "old@x", "Old"),
    (2, "e", "2024-02-01", "Updated", "new@x", "New"),
    (2, "e", "2024-03-01", "Enabled", "new@x", "New"),
    (1, "f", "2023-06-01", "Enabled", "old@x", "Old"),
    (2, "f", "2024-02-01", "Disabled", "new@x", "New"),
    (2, "f", "2024-03-01", "Created", "new@x", "New"),
    (2, "g", "2024-02-01", "Created", "new@x", "New"),
    (1, "h", "2023-06-01", "Disabled", "old@x", "Old"),
    (2, "h", "2023-03-01", "Enabled", "new@x", "New"),
    (1, "i", "2023-06-01", "Disabled", "old@x", "Old"),
    (2, "j", "2024-02-01", "Enabled", "new@x", "New"),
]

COLUMNS = ["id", "status", "email", "name1", "created_at", "updated_at", "enabled_at", "disabled_at", "closed_at", "created_at_year"]


def d(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def row(id_, status, email, name1, created, updated, enabled, disabled, closed, year):
    return (id_, status, email, name1, d(created), d(updated), d(enabled), d(disabled), d(closed), year)


EXPECTED = {
    row("a", "disabled", "old@x", "Old", "2023-06-01", "2024-02-01", None, "2024-02-01", None, 2023),
    row("b", "closed", "new@x", None, "2023-06-01", "2024-02-01", "2023-06-01", None, "2024-02-01", 2023),
    row("c", "enabled", "old@x", "Old", "2023-06-01", "2024-02-01", "2024-02-01", None, "2023-06-01", 2023),
    row("d", "closed", "new@x", "New", "2024-02-01", "2024-02-01", None, None, "2024-02-01", 2024),
    row("e", "enabled", "old@x", "Old", "2023-06-01", "2024-03-01", "2024-03-01", None, None, 2023),
    row("f", "enabled", "old@x", "Old", "2023-06-01", "2023-06-01", "2023-06-01", None, None, 2023),
    row("h", "enabled", "old@x", "Old", "2023-06-01", "2023-03-01", "2023-03-01", None, None, 2023),
    row("i", "disabled", "old@x", "Old", "2023-06-01", "2023-06-01", None, "2023-06-01", None, 2023),
    row("j", "enabled", "new@x", "New", "2024-02-01", "2024-02-01", "2024-02-01", None, None, 2024),
}


def _batch(spark, number):
    rows = []
    for seq, (batch, id_, day, reason, email, name1) in enumerate(EVENTS):
        if batch != number:
            continue
        fields = {"email": email, "phone": "0800"}
        if name1 is not None:
            fields["name1"] = name1
        rows.append((seq, id_, f"{day}T00:00:00Z", reason, payload(**fields)))
    return transform_events(latest_event_per_key(envelope(spark, rows)))


def _load_two_batches(spark, routes=CONSUMER_ROUTES, newer_than=None):
    table = NamedTable(spark, new_name("consumers"))
    table.create_if_absent()
    for number in (1, 2):
        merged = merge_changes(table.read(), _batch(spark, number), routes, newer_than=newer_than)
        table.write(state_columns(merged))
    return {tuple(r) for r in table.read().select(*COLUMNS).collect()}


def test_two_batches_follow_the_merge_rules(spark):
    assert _load_two_batches(spark) == EXPECTED


def test_guard_ignores_changes_older_than_the_stored_row(spark):
    state = {r[0]: r for r in _load_two_batches(spark, newer_than="updated_at")}
    assert state["h"] == row("h", "disabled", "old@x", "Old", "2023-06-01", "2023-06-01", None, "2023-06-01", None, 2023)
    assert state["a"] == row("a", "disabled", "old@x", "Old", "2023-06-01", "2024-02-01", None, "2024-02-01", None, 2023)


def test_partial_update_keeps_stored_values_a_closing_change_lacks(spark):
    state = {r[0]: r for r in _load_two_batches(spark, routes=PARTIAL_ROUTES)}
    assert state["b"] == row("b", "closed", "new@x", "Old", "2023-06-01", "2024-02-01", "2023-06-01", None, "2024-02-01", 2023)


def test_reapplying_a_batch_changes_nothing(spark):
    table = NamedTable(spark, new_name("consumers"))
    table.create_if_absent()
    for number in (1, 2, 2):
        table.write(state_columns(merge_changes(table.read(), _batch(spark, number))))
    assert {tuple(r) for r in table.read().select(*COLUMNS).collect()} == EXPECTED


def test_change_kinds_and_flags(spark):
    table = NamedTable(spark, new_name("consumers"))
    table.create_if_absent()
    table.write(state_columns(merge_changes(table.read(), _batch(spark, 1))))
    merged = merge_changes(table.read(), _batch(spark, 2), keep_old=("status",))
    kinds = {r["id"]: (r["change_kind"], r["old_status"], r["row_changed"]) for r in merged.collect()}
    assert kinds["a"] == ("updated_status", "enabled", True)
    assert kinds["b"] == ("updated_closed", "enabled", True)
    assert kinds["d"] == ("inserted", None, True)
    assert kinds["f"] == ("untouched", "enabled", False)
    assert kinds["i"] == ("untouched", "disabled", False)
    assert "g" not in kinds


@pytest.mark.parametrize("routes", [CONSUMER_ROUTES, PARTIAL_ROUTES])
def test_stored_rows_never_change_key_creation_time_or_year(spark, routes):
    table = NamedTable(spark, new_name("consumers"))
    table.create_if_absent()
    table.write(state_columns(merge_changes(table.read(), _batch(spark, 1), routes)))
    before = {r["id"]: (r["created_at"], r["created_at_year"]) for r in table.read().collect()}
    table.write(state_columns(merge_changes(table.read(), _batch(spark, 2), routes)))
    after = {r["id"]: (r["created_at"], r["created_at_year"]) for r in table.read().collect()}
    assert all(after[k] == v for k, v in before.items())
