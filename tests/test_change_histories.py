"""Table versions, late events, profiles, campaign counts, sessions and payload shapes against plain Python."""

from __future__ import annotations

import collections
import datetime as dt

import pandas as pd
import pytest

import plain_rules as ref
from helpers import canonical, envelope
from test_brute_force import Feed, T
from tidemark.plans import consumers, monitoring


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, data_dir):
    return Feed(f"{data_dir}/{request.param}")


def _months():
    starts = [dt.datetime(2023 + i // 12, i % 12 + 1, 1) for i in range(25)]
    return list(zip(starts, starts[1:]))


def test_status_counts_at_campaign_start(spark, feed):
    campaigns = pd.read_parquet(f"{feed.folder}/campaigns.parquet")
    expected = []
    for campaign, at in zip(campaigns["campaign_id"], campaigns["created_at"]):
        at = at.tz_localize(None).to_pydatetime() if at.tzinfo else at.to_pydatetime()
        mapped = [c for c in feed.changes if c["status"]]
        latest = ref.latest_per_id(mapped, dt.datetime.min, at)
        counts = collections.Counter(c["status"] for id_, c in latest.items() if id_ is not None)
        expected += [(campaign, at, status, counts[status]) for status in ("enabled", "disabled", "closed")]
    got = consumers.status_counts_at_campaign_start(spark, feed.folder).toPandas()
    assert canonical(got) == canonical(pd.DataFrame(expected, columns=got.columns))


def test_campaign_mailing_list_reaches_each_person_once(spark, feed):
    from tidemark.plans.loads import conditional_upsert

    state = {r["id"]: r for r in (row.asDict() for row in conditional_upsert(spark, feed.folder).collect())}
    loaded = spark.createDataFrame(list(state.values()), conditional_upsert(spark, feed.folder).schema)
    person = {r.id: r.cluster_id for r in consumers.persons(loaded).collect()}
    rules = consumers._campaign_rules(spark, feed.folder)
    accounts = collections.defaultdict(list)
    for r in consumers.audience(loaded, rules).collect():
        accounts[r.campaign_id, person[r.id]].append((-state[r.id]["updated_at"].timestamp(), r.id, r.email))
    expected = [(*key, *min(found)[1:], len(found)) for key, found in accounts.items()]
    got = consumers.campaign_mailing_list(spark, feed.folder).toPandas()
    assert canonical(got) == canonical(pd.DataFrame(expected, columns=got.columns))
    assert not got.duplicated(["campaign_id", "email"]).any()


def _sessions(changes, gap=dt.timedelta(hours=6)):
    by_id = collections.defaultdict(list)
    for c in changes:
        if c["id"] is not None and c["updated_at"]:
            by_id[c["id"]].append(c["updated_at"])
    rows = []
    for id_, times in by_id.items():
        for t in sorted(times):
            if rows and rows[-1][0] == id_ and t - rows[-1][2] <= gap:
                rows[-1] = (id_, rows[-1][1], t, rows[-1][3] + 1)
            else:
                rows.append((id_, t, t, 1))
    return rows


def test_consumer_activity_sessions(spark, feed):
    got = monitoring.consumer_activity_sessions(spark, feed.folder).toPandas()
    assert canonical(got) == canonical(pd.DataFrame(_sessions(feed.distinct_changes), columns=got.columns))


def test_rolling_sketches_estimate_the_active_consumers(spark, feed):
    active = collections.defaultdict(set)
    for c in feed.changes:
        if c["id"] is not None and c["updated_at"]:
            active[c["updated_at"].date()].add(c["id"])
    got = monitoring.rolling_active_consumers_sketch(spark, feed.folder).collect()
    assert len(got) == 731 * 4
    errors = []
    for r in got:
        exact = len(set().union(*[active.get(r.day - dt.timedelta(days=n), set()) for n in range(r.span_days)]))
        errors.append(abs(r.active_estimate - exact) / exact if exact else r.active_estimate)
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_inferred_payload_schema(spark, feed):
    counts = {r.field: r.present + r.null_valued for r in monitoring.payload_field_presence(spark, feed.folder).collect()}
    found = {r.path: r for r in monitoring.inferred_payload_schema(spark, feed.folder).collect()}
    assert {key: found[key].events if key in found else 0 for key in counts} == counts


def test_payload_shapes_of_odd_objects(spark):
    # Made-up payloads: repeated keys, single quotes, mixed arrays, a cut-off object.
    texts = [
        '{"a":null,"a":1,"b":[1,{"c":"x"},{"c":null}],"d":"{\\"e\\":1}"}',
        "{'a':'x','b':{'c':true}}", '{"a":null,"b":[]}', '{"a":', "[1]", '{" A ":{"":1.5}}',
    ]
    folder = monitoring.run_dir(spark, "payloads")
    envelope(spark, [(i, "k", "2024-01-01", "Updated", text) for i, text in enumerate(texts)]).write.parquet(
        f"{folder}/consumer_events.parquet"
    )
    found = {r.path: (r.types, r.events) for r in monitoring.inferred_payload_schema(spark, folder).collect()}
    assert found == {
        "a": (["null", "number", "string"], 3), "b": (["array", "object"], 3), "b[]": (["number", "object"], 1),
        "b[].c": (["null", "string"], 1), "b.c": (["boolean"], 1), "d": (["string"], 1),
        " A ": (["object"], 1), " A .": (["number"], 1),
    }
