"""Queries without a SQL restatement, checked against plain-Python brute force on small tables."""

from __future__ import annotations

import collections
import datetime as dt

import pandas as pd
import pytest

import plain_rules as ref
from helpers import canonical
from tidemark.plans import consumers, loads, monitoring


def _rows(folder, table):
    df = pd.read_parquet(f"{folder}/{table}.parquet")
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64") and getattr(df[c].dt, "tz", None) is not None:
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
    df = df.astype(object).where(df.notna(), None)
    return [{k: (v.to_pydatetime() if isinstance(v, pd.Timestamp) else v) for k, v in r.items()}
            for r in df.to_dict("records")]


class Feed:
    def __init__(self, folder):
        self.folder = folder
        self.events = _rows(folder, "consumer_events")
        self.state = {r["id"]: {c: r[c] for c in ref.COLUMNS} for r in _rows(folder, "consumer_state")}
        for r in self.state.values():
            if isinstance(r["date_of_birth"], dt.datetime):
                r["date_of_birth"] = r["date_of_birth"].date()
        self.runs = _rows(folder, "load_runs")
        self.changes = [ref.flatten(e["seq"], e["id"], e["timestamp"], e["reason"], e["event"]) for e in self.events]
        seen = set()
        self.distinct_changes = []
        for c in self.changes:
            if c["seq"] not in seen:
                seen.add(c["seq"])
                self.distinct_changes.append(c)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, data_dir):
    return Feed(f"{data_dir}/{request.param}")


@pytest.fixture(scope="module")
def tiny_feed(data_dir):
    return Feed(f"{data_dir}/sf0.001")


def T(text):
    return dt.datetime.fromisoformat(text)


def _state_frame(state):
    return pd.DataFrame([[r[c] for c in ref.COLUMNS] for r in state.values()], columns=list(ref.COLUMNS))


def _same_state(got_df, state):
    assert canonical(got_df.toPandas()[list(ref.COLUMNS)]) == canonical(_state_frame(state))


def test_transform_events(spark, feed):
    got = loads.transform_events(spark, feed.folder).toPandas()
    expected = pd.DataFrame(feed.changes)[list(got.columns)]
    assert canonical(got) == canonical(expected)


def test_latest_event_per_key(spark, feed):
    latest = ref.latest_per_id(feed.changes, T("2020-01-01"), T("2025-01-01"))
    got = loads.latest_event_per_key(spark, feed.folder).toPandas()
    assert canonical(got) == canonical(pd.DataFrame(list(latest.values()))[list(got.columns)])


@pytest.mark.parametrize("job, options", [
    (loads.conditional_upsert, {}),
    (loads.guarded_incremental_load, {"guard": True}),
    (loads.partial_update_load, {"partial": True}),
])
def test_upserts_of_2024(spark, feed, job, options):
    latest = ref.latest_per_id(feed.changes, T("2024-01-01"), T("2024-12-31 23:59:59"))
    _same_state(job(spark, feed.folder), ref.apply_changes(feed.state, latest, **options))


def test_rebuild_state_from_events(spark, feed):
    latest = ref.latest_per_id(feed.changes, T("2020-01-01"), T("2025-01-01"))
    _same_state(loads.rebuild_state_from_events(spark, feed.folder), ref.apply_changes({}, latest))


def _pending(runs):
    by_run = {r["run_id"]: r for r in runs}.values()
    groups = collections.defaultdict(list)
    for r in by_run:
        groups[(r["interval_start"], r["interval_end"])].append(r)
    failed = {k: v for k, v in groups.items() if not any(r["outcome"] == "succeeded" for r in v)}
    succeeded = [r for r in by_run if r["outcome"] == "succeeded"]
    return failed, succeeded


def test_rolling_30d_active_consumers(spark, feed):
    days = collections.defaultdict(set)
    for c in feed.changes:
        if c["id"] is not None and c["updated_at"] is not None:
            days[c["updated_at"].date()].add(c["id"])
    expected = []
    day = dt.date(2023, 1, 1)
    while day <= dt.date(2024, 12, 31):
        active = set().union(*[days.get(day - dt.timedelta(days=k), set()) for k in range(30)])
        expected.append((day, len(active)))
        day += dt.timedelta(days=1)
    got = monitoring.rolling_30d_active_consumers(spark, feed.folder).toPandas()
    assert canonical(got) == canonical(pd.DataFrame(expected, columns=got.columns))


def test_daily_volume_anomalies(spark, feed):
    counts = collections.Counter(c["updated_at"].date() for c in feed.distinct_changes if c["updated_at"])
    series = pd.Series({d: counts.get(d, 0) for d in pd.date_range("2023-01-01", "2024-12-31").date})
    expected = []
    values = list(series.items())
    for i in range(28, len(values)):
        window = [v for _, v in values[i - 28:i]]
        mean = sum(window) / 28
        std = (sum((v - mean) ** 2 for v in window) / 28) ** 0.5
        if std > 0 and abs((values[i][1] - mean) / std) > 3:
            expected.append((values[i][0], values[i][1], mean, std, (values[i][1] - mean) / std))
    got = monitoring.daily_volume_anomalies(spark, feed.folder).toPandas()
    assert canonical(got) == canonical(pd.DataFrame(expected, columns=got.columns))


def _runs_of(rows, value):
    """Per id, runs of equal non-NULL ``value`` ordered by (time, seq)."""
    per_id = collections.defaultdict(list)
    for c in rows:
        per_id[c["id"]].append(c)
    out = []
    for id_, cs in per_id.items():
        cs.sort(key=lambda c: (c["updated_at"], c["seq"]))
        previous = None
        for c in cs:
            if c[value] != previous:
                out.append((id_, c, previous))
                previous = c[value]
    return out


def _status_rows(feed):
    return [c for c in feed.distinct_changes if c["id"] and c["status"] and c["updated_at"]]


def test_dropped_unmapped_keys(spark, feed):
    rows = [c for c, e in zip(feed.changes, feed.events)
            if c["id"] and c["updated_at"] and T("2024-01-01") <= c["updated_at"] <= T("2024-12-31 23:59:59")]
    reasons = {e["seq"]: e["reason"] for e in feed.events}
    latest = ref.latest_per_id(rows, T("2024-01-01"), T("2024-12-31 23:59:59"))
    expected = []
    for k, c in latest.items():
        hidden = sum(1 for r in rows if r["id"] == k and r["status"] is not None)
        if c["status"] is None and hidden:
            expected.append((k, reasons[c["seq"]], hidden))
    got = loads.dropped_unmapped_keys(spark, feed.folder).toPandas()
    assert canonical(got) == canonical(pd.DataFrame(expected, columns=got.columns))


def test_identity_clusters(spark, feed):
    parent = {k: k for k in feed.state}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for k, r in feed.state.items():
        email = (r["email"] or "").strip().lower()
        digits = "".join(ch for ch in (r["phone"] or "") if ch.isdigit())
        for link in ([f"e:{email}"] if email else []) + ([f"p:{digits}"] if digits else []):
            if link in owners:
                a, b = find(k), find(owners[link])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owners[link] = k
    members = collections.defaultdict(list)
    for k in feed.state:
        members[find(k)].append(k)
    expected = [(k, min(m), len(m)) for m in members.values() for k in m]
    got = consumers.identity_clusters(spark, feed.folder).toPandas()
    assert canonical(got) == canonical(pd.DataFrame(expected, columns=got.columns))


def test_payload_field_presence_and_unknown_keys(spark, feed):
    keys = ("email", "phone", "name1", "name2", "dateOfBirth", "address", "source", "emailVerificationInfo", "agent", "reason")
    counts = {k: [0, 0, 0] for k in keys}
    unknown, complete = collections.defaultdict(list), collections.Counter()
    seen = set()
    for e in feed.events:
        if e["seq"] in seen:
            continue
        seen.add(e["seq"])
        body = ref.parse_object(e["event"])
        if body is None:
            continue
        complete[e["received_at"].date()] += 1
        for k in keys:
            counts[k][0 if body.get(k) is not None else 1 if k in body else 2] += 1
        for k in body:
            if k not in keys:
                unknown[k].append(e["received_at"])
    got = monitoring.payload_field_presence(spark, feed.folder).toPandas()
    assert canonical(got) == canonical(pd.DataFrame([(k, *v) for k, v in counts.items()], columns=got.columns))
    got = monitoring.unknown_payload_keys(spark, feed.folder).toPandas()
    expected = [(k, len(v), min(v)) for k, v in unknown.items()]
    assert canonical(got) == canonical(pd.DataFrame(expected, columns=got.columns))
    got = monitoring.payload_drift_daily(spark, feed.folder).toPandas()
    per_day = collections.Counter((t.date(), k) for k, times in unknown.items() for t in times)
    expected = [(day, k, n, complete[day]) for (day, k), n in per_day.items()]
    assert canonical(got) == canonical(pd.DataFrame(expected, columns=got.columns))


def test_approximate_quantiles_and_distinct_counts(spark, feed):
    lengths = sorted(len(e["event"]) for e in {e["seq"]: e for e in feed.events}.values() if e["event"] is not None)
    got = monitoring.approx_payload_length_quantiles(spark, feed.folder).toPandas()
    for q, value in zip(got["quantile"], got["length_chars"]):
        if q == 1.0:
            assert value == lengths[-1]
            continue
        rank_low = sum(1 for v in lengths if v < value)
        rank_high = sum(1 for v in lengths if v <= value)
        target = q * len(lengths)
        assert rank_low - 0.01 * len(lengths) <= target <= rank_high + 0.01 * len(lengths)
    exact = collections.defaultdict(set)
    for c in feed.changes:
        if c["id"] and c["updated_at"]:
            exact[c["updated_at"].date()].add(c["id"])
    got = monitoring.approx_distinct_consumers_daily(spark, feed.folder).toPandas()
    errors = [abs(r.consumers_estimate - len(exact[r.event_date])) / len(exact[r.event_date]) for r in got.itertuples()]
    assert len(got) == len(exact)
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


YEAR_2024 = (T("2024-01-01"), T("2024-12-31 23:59:59"))
EMAIL = __import__("re").compile(r"[A-Za-z0-9+_.-]+@(.+)")


def _invalid_email(email):
    return email is not None and not EMAIL.fullmatch(email)


def _unverified(c):
    return c["email_verification_status"] == "verified" and c["email_verified_at"] is None


def test_daily_event_volume_and_source_agent_counts(spark, feed):
    per_day = collections.defaultdict(list)
    per_pair = collections.defaultdict(list)
    for c in feed.distinct_changes:
        per_pair[(c["source"], c["agent"])].append(c)
        if c["updated_at"]:
            per_day[c["updated_at"].date()].append(c)

    def statuses(cs):
        return [sum(1 for c in cs if c["status"] == s) for s in ("enabled", "disabled", "closed")] + [
            sum(1 for c in cs if c["status"] is None)
        ]

    expected = [(d, len(cs), len({c["id"] for c in cs if c["id"]}), *statuses(cs)) for d, cs in per_day.items()]
    got = monitoring.daily_event_volume(spark, feed.folder).toPandas()
    assert canonical(got) == canonical(pd.DataFrame(expected, columns=got.columns))
    expected = [(s, a, len(cs), len({c["id"] for c in cs if c["id"]})) for (s, a), cs in per_pair.items()]
    got = monitoring.events_by_source_agent(spark, feed.folder).toPandas()
    assert canonical(got) == canonical(pd.DataFrame(expected, columns=got.columns))


def test_verification_lag_quantiles(spark, feed):
    lags = sorted(
        (c["updated_at"] - c["email_verified_at"]).total_seconds()
        for c in feed.distinct_changes if c["updated_at"] and c["email_verified_at"]
    )
    got = monitoring.approx_verification_lag_quantiles(spark, feed.folder).toPandas()
    assert list(got["quantile"]) == [0.5, 0.9, 0.99]
    n = len(lags)
    for q, value in zip(got["quantile"], got["lag_seconds"]):
        low = sum(1 for v in lags if v < value)
        high = sum(1 for v in lags if v <= value)
        assert low - 0.01 * n <= q * n <= high + 0.01 * n


def _upsert_outcome(feed):
    latest = ref.latest_per_id(feed.changes, *YEAR_2024)
    after = ref.apply_changes(feed.state, latest)
    kinds = {}
    for k in after:
        c = latest.get(k)
        if k not in feed.state:
            kinds[k] = "inserted"
        elif c is not None and c["status"] is not None:
            kinds[k] = "updated_closed" if c["status"] == "closed" else "updated_status"
        else:
            kinds[k] = "untouched"
    return latest, after, kinds


def test_load_change_log_and_summary(spark, feed):
    latest, after, kinds = _upsert_outcome(feed)
    expected = [(k, kinds[k], (feed.state.get(k) or {}).get("status"), after[k]["status"]) for k in after]
    got = loads.load_change_log(spark, feed.folder).toPandas()
    assert canonical(got) == canonical(pd.DataFrame(expected, columns=got.columns))
    counts = collections.Counter(kinds.values())
    dropped = sum(1 for k, c in latest.items() if k is not None and c["status"] is None)
    expected = [(k, counts.get(k, 0)) for k in ("inserted", "updated_closed", "updated_status", "untouched")]
    expected.append(("dropped_unmapped", dropped))
    got = loads.load_change_summary(spark, feed.folder).toPandas()
    assert canonical(got) == canonical(pd.DataFrame(expected, columns=got.columns))


def test_touched_partitions_and_stage_counts(spark, feed):
    _, after, _ = _upsert_outcome(feed)
    per_year = collections.defaultdict(lambda: [0, 0, 0])
    for k, row in feed.state.items():
        per_year[row["created_at_year"]][0] += 1
    for k, row in after.items():
        per_year[row["created_at_year"]][1] += 1
        if feed.state.get(k) != row:
            per_year[row["created_at_year"]][2] += 1
    expected = [(y, *v) for y, v in per_year.items() if v[2] > 0]
    got = loads.touched_partitions(spark, feed.folder).toPandas()
    assert canonical(got) == canonical(pd.DataFrame(expected, columns=got.columns))
    in_interval = [c for c in feed.changes if c["updated_at"] and YEAR_2024[0] <= c["updated_at"] <= YEAR_2024[1]]
    expected = [
        ("table_before", len(feed.state)),
        ("events_in_interval", len(in_interval)),
        ("changes", len({c["id"] for c in in_interval})),
        ("table_after", len(after)),
    ]
    got = loads.stage_row_counts(spark, feed.folder).toPandas()
    assert canonical(got) == canonical(pd.DataFrame(expected, columns=got.columns))


def test_changed_since_export(spark, feed):
    _, after, _ = _upsert_outcome(feed)
    exported = {k: r for k, r in after.items() if r["updated_at"] > T("2024-07-01")}
    _same_state(loads.changed_since_export(spark, feed.folder), exported)


def test_streaming_upsert_load_single_batch(spark, tiny_feed):
    from tidemark.streaming import jobs

    latest = ref.latest_per_id(tiny_feed.changes, dt.datetime.min, dt.datetime.max)
    _same_state(jobs.streaming_upsert_load(spark, tiny_feed.folder), ref.apply_changes(tiny_feed.state, latest))


def test_backward_moves(spark, feed):
    latest, after, kinds = _upsert_outcome(feed)
    expected = [
        (k, feed.state[k]["updated_at"], after[k]["updated_at"], kinds[k])
        for k in feed.state
        if after[k]["updated_at"] < feed.state[k]["updated_at"]
    ]
    got = loads.backward_moves(spark, feed.folder).toPandas()
    assert canonical(got) == canonical(pd.DataFrame(expected, columns=got.columns))


def test_step_jobs_match_the_flattening(spark, feed):
    from tidemark.plans import stages

    by_seq = {c["seq"]: c for c in feed.changes}
    address = stages.json_extract_address(spark, feed.folder).toPandas()
    expected = [(c["seq"], c["address_line1"], c["address_line2"], c["address_city"], c["address_state"], c["address_zip"])
                for c in feed.changes]
    assert canonical(address) == canonical(pd.DataFrame(expected, columns=address.columns))
    dates = stages.parse_birth_date(spark, feed.folder).toPandas()
    assert canonical(dates[["seq", "date_of_birth"]]) == canonical(
        pd.DataFrame([(c["seq"], c["date_of_birth"]) for c in feed.changes], columns=["seq", "date_of_birth"])
    )
    times = stages.parse_timestamps(spark, feed.folder).toPandas()
    assert canonical(times[["seq", "created_at", "updated_at", "email_verified_at"]]) == canonical(pd.DataFrame(
        [(c["seq"], c["created_at"], c["updated_at"], c["email_verified_at"]) for c in feed.changes],
        columns=["seq", "created_at", "updated_at", "email_verified_at"],
    ))
    lifecycle = stages.lifecycle_timestamps(spark, feed.folder).toPandas()
    assert canonical(lifecycle) == canonical(pd.DataFrame(
        [(s, by_seq[s]["status"], by_seq[s]["created_at"], by_seq[s]["enabled_at"], by_seq[s]["disabled_at"],
          by_seq[s]["closed_at"]) for s in lifecycle["seq"]],
        columns=lifecycle.columns,
    ))
    fields = stages.json_extract_fields(spark, feed.folder).toPandas()
    for column in ("email", "phone", "name1", "source", "agent"):
        assert canonical(fields[["seq", column]]) == canonical(
            pd.DataFrame([(c["seq"], c[column]) for c in feed.changes], columns=["seq", column])
        )


@pytest.mark.parametrize("job, statuses", [
    ("merge_closed", ("closed",)),
    ("merge_status_change", ("enabled", "disabled")),
])
def test_single_route_merges(spark, feed, job, statuses):
    from tidemark.plans import stages

    latest = ref.latest_per_id(feed.changes, *YEAR_2024)
    routed = {k: c for k, c in latest.items() if c["status"] in statuses}
    _same_state(getattr(stages, job)(spark, feed.folder), ref.apply_changes(feed.state, routed))


def test_inserted_rows(spark, feed):
    from tidemark.plans import stages

    _, after, kinds = _upsert_outcome(feed)
    _same_state(stages.merge_insert_new(spark, feed.folder), {k: after[k] for k, v in kinds.items() if v == "inserted"})
