"""Properties of the interval load's newest-change-and-upsert path on generated batches."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import plain_rules as ref
from helpers import canonical, envelope
from tidemark.operators.upsert import merge_changes, state_columns
from tidemark.plans.loads import interval_changes
from tidemark.schema import CONSUMERS_SCHEMA

START, END = "2020-01-01 00:00:00", "2025-01-01 00:00:00"

# Generated envelopes: few ids and few instants, so ties, repeats and NULLs are common.
IDS = st.sampled_from(["a", "b", "c", "d", None])
TIMES = st.sampled_from([
    "2024-01-01T00:00:00Z", "2024-01-01 00:00:00", "2023-12-31T19:00:00-05:00",
    "2024-02-01T12:30:00.250Z", "2024-03-01T00:00:00Z", "junk", None,
])
REASONS = st.sampled_from(["Enabled", "Disabled", "Updated", "Closed", "enabled", None])
PAYLOADS = st.one_of(
    st.none(),
    st.just("{'email':'quoted@example.test'}"),
    st.just('{"email":"cut@exam'),
    st.builds(
        lambda email, name, verified: json.dumps({
            k: v for k, v in {
                "email": email,
                "name1": name,
                "emailVerificationInfo": ["Set", {"status": "verified", **({"verifiedAt": verified} if verified else {})}],
            }.items() if v is not None
        }),
        st.sampled_from(["x@example.test", "Y@EXAMPLE.TEST", " pad@example.test ", None]),
        st.sampled_from(["Ann", "Bo", None]),
        st.sampled_from(["2023-01-01T00:00:00Z", None]),
    ),
)
ROWS = st.lists(st.tuples(IDS, TIMES, REASONS, PAYLOADS), min_size=1, max_size=12)


def _deliveries(rows):
    """Made-up envelope rows; every third record is delivered twice under the same offset."""
    out = []
    for seq, row in enumerate(rows):
        out.append((seq, *row))
        if seq % 3 == 0:
            out.append((seq, *row))
    return out


def _apply(spark, state_df, rows):
    changes = interval_changes(envelope(spark, rows), START, END)
    merged = state_columns(merge_changes(state_df, changes))
    return spark.createDataFrame(merged.collect(), CONSUMERS_SCHEMA)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(first=ROWS, second=ROWS)
def test_upsert_follows_the_rules_keeps_keys_unique_and_is_idempotent(spark, first, second):
    lo, hi = dt.datetime.fromisoformat(START), dt.datetime.fromisoformat(END)
    state_df = spark.createDataFrame([], CONSUMERS_SCHEMA)
    state = {}
    for rows in (first, second):
        batch = _deliveries(rows)
        state_df = _apply(spark, state_df, batch)
        changes = [ref.flatten(seq, *row) for seq, *row in batch]
        state = ref.apply_changes(state, ref.latest_per_id(changes, lo, hi))
    got = state_df.toPandas()
    assert got["id"].is_unique
    expected = pd.DataFrame([[r[c] for c in ref.COLUMNS] for r in state.values()], columns=list(ref.COLUMNS))
    assert canonical(got[list(ref.COLUMNS)]) == canonical(expected)

    again = _apply(spark, state_df, _deliveries(second)).toPandas()
    assert canonical(again) == canonical(got)

    reordered = _apply(spark, spark.createDataFrame([], CONSUMERS_SCHEMA), list(reversed(_deliveries(first))))
    once = _apply(spark, spark.createDataFrame([], CONSUMERS_SCHEMA), _deliveries(first))
    assert canonical(reordered.toPandas()) == canonical(once.toPandas())
