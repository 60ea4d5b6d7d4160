"""Marketing consent, feeds without personal data and reactivation scores."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
import pytest

import plain_rules as ref
from helpers import canonical, envelope, payload
from test_brute_force import Feed, T
from tidemark.functions.events import json_fragment
from tidemark.operators.flatten import transform_events
from tidemark.operators.pseudonyms import pseudonymise
from tidemark.plans import loads, privacy, reactivation
from tidemark.sources.named_table import consumers_table, new_name


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, data_dir):
    return Feed(f"{data_dir}/{request.param}")


# ---------------------------------------------------------------------------
# Consent
# ---------------------------------------------------------------------------


def test_consumers_with_consent(spark, feed):
    newest = {}
    for event, change in zip(feed.events, feed.changes, strict=True):
        stated = (ref.parse_object(event["event"]) or {}).get("marketingOptIn")
        at = change["updated_at"]
        if isinstance(stated, bool) and at and T("2020-01-01") <= at <= T("2025-01-01"):
            newest[event["id"]] = max(newest.get(event["id"], (dt.datetime.min, 0, None)), (at, event["seq"], stated))
    expected = [
        [row[c] for c in ref.COLUMNS] + ([newest[id_][2], newest[id_][0]] if id_ in newest else [None, None])
        for id_, row in feed.state.items()
    ]
    got = privacy.consumers_with_consent(spark, feed.folder).toPandas()
    assert got["marketing_opt_in"].notna().any()
    assert canonical(got) == canonical(pd.DataFrame(expected, columns=got.columns))


def test_only_json_booleans_state_consent(spark):
    # Payloads made up for the test.
    texts = {
        '{"marketingOptIn": true}': "true", "{'marketingOptIn': false}": "false", '{"marketingOptIn": "true"}': '"true"',
        '{"marketingOptIn": null, "marketingOptIn": true}': "true", '{"marketingOptIn": true': None,
        '{"marketingOptIn": [true]}': "[true]", '{"address": {"marketingOptIn": true}}': None, "": None,
    }
    rows = spark.createDataFrame([(text,) for text in texts], "event string")
    assert {r.event: r.f for r in rows.select("event", json_fragment("event", "marketingOptIn").alias("f")).collect()} == texts


def test_loads_keep_the_consent_of_a_widened_table(spark):
    def event(seq, id_, day, reason, **fields):
        return seq, id_, f"2024-01-{day:02}T00:00:00Z", reason, payload(**fields)

    name = new_name("consumers")
    table = consumers_table(spark, name)
    table.create_if_absent()
    first = envelope(spark, [event(1, "a", 1, "Enabled", marketingOptIn=True), event(2, "b", 1, "Enabled")])
    loads.upsert_changes(table, loads.interval_changes(first, "2024-01-01", "2024-01-31"))
    privacy.update_consent(table, first)
    # A later load finds the table by its name and knows nothing about consent.
    later = envelope(spark, [event(3, "a", 2, "Updated", email="a@example.com"), event(4, "c", 2, "Enabled")])
    loads.upsert_changes(consumers_table(spark, name), loads.interval_changes(later, "2024-01-02", "2024-01-31"))

    def held():
        return {r.id: (r.status, r.marketing_opt_in, r.opt_in_at) for r in spark.table(name).collect()}

    opted_in = (True, T("2024-01-01"))
    assert held() == {"a": ("closed", *opted_in), "b": ("enabled", None, None), "c": ("enabled", None, None)}
    # Older consent doesn't replace newer consent, and newer consent does.
    news = [event(5, "a", 1, "Other"), event(6, "b", 3, "Other", marketingOptIn=False), event(7, "c", 3, "Other", marketingOptIn="true")]
    privacy.update_consent(consumers_table(spark, name), envelope(spark, news))
    assert held() == {"a": ("closed", *opted_in), "b": ("enabled", False, T("2024-01-03")), "c": ("enabled", None, None)}


# ---------------------------------------------------------------------------
# Feeds without personal data
# ---------------------------------------------------------------------------

REPLACED = ["id", "email", "phone", "name1", "name2", "date_of_birth", "address_line1", "address_line2", "address_city", "address_zip"]


def _shape(changes):
    """Flattened rows with each replaced value as NULL, empty or present, and whether the email is valid."""
    out = changes.copy()
    out["valid"] = [email is not None and ref.valid_email(email) for email in changes["email"]]
    for column in REPLACED:
        out[column] = ["null" if pd.isna(value) else "empty" if value == "" else "present" for value in changes[column]]
    return canonical(out)


def test_pseudonymised_feed_loads_like_the_original(spark, feed):
    copy = privacy.pseudonymised_feed(spark, feed.folder, secret="made up for the test").toPandas()
    original = pd.DataFrame(feed.events)[list(copy.columns)]
    kept = ["seq", "timestamp", "reason", "received_at"]
    assert canonical(copy[kept]) == canonical(original[kept])
    flattened = transform_events(spark.createDataFrame(copy, "seq long, id string, timestamp string, reason string, event string, received_at timestamp")).toPandas()
    before = pd.DataFrame(feed.changes)[list(flattened.columns)]
    assert _shape(flattened) == _shape(before)

    pairs = before.drop_duplicates("seq").merge(flattened.drop_duplicates("seq"), on="seq", suffixes=("", "_new"))
    for column in REPLACED:
        values = pairs[[column, f"{column}_new"]].dropna().drop_duplicates()
        values = values[values[column] != ""]
        assert len(values) and (values[column] != values[f"{column}_new"]).all(), column
        if column != "date_of_birth":  # equal to equal, different to different
            assert values[column].is_unique and values[f"{column}_new"].is_unique, column


def test_pseudonyms_of_odd_payloads(spark):
    # Payloads made up for the test.
    payloads = [
        None, "", '{"email": "ann@example.org"', '{"email": null, "phone": "", "requestId": "r", "reason": "Ann called"}',
        '{"phone": 5, "dateOfBirth": "1990-02-30", "address": ["Set"]}', '{"name1": "Ann \\"A\\"", "address": null}',
        '{"address": "[\\"Set\\",{\\"line1\\":\\"Elm 1\\",\\"line2\\":null,\\"state\\":\\"NY\\",\\"note\\":\\"Ann\\"}]", "source": "a\\"b"}',
    ]
    rows = envelope(spark, [(i, None if i else "", None, None, text) for i, text in enumerate(payloads)])
    got = [row.event for row in pseudonymise(rows, "s").orderBy("seq").collect()]
    assert got[:3] == [None, "{", "{"]
    assert json.loads(got[3]) == {"email": None, "phone": ""}
    numbers = json.loads(got[4])
    assert numbers["phone"] != "5" and ref.ISO_DATE.fullmatch(numbers["dateOfBirth"]) is None and numbers["address"] == ["Set", {}]
    assert json.loads(got[5])["address"] is None and "Ann" not in "".join(got[3:])
    record = json.loads(got[6])
    assert record["source"] == 'a"b' and record["address"][1] | {"line1": ""} == {"line1": "", "line2": None, "state": "NY"}
    assert [row.id for row in pseudonymise(rows, "s").orderBy("seq").collect()][:2] == ["", None]
    other = [row.event for row in pseudonymise(rows, "t").orderBy("seq").collect()]
    assert other[5] != got[5]


# ---------------------------------------------------------------------------
# Reactivation scores
# ---------------------------------------------------------------------------


def _disabled(events, at, days=90):
    """(quiet cell, activity cell, returned) of each consumer disabled at ``at``, from (seq, id, status, time, landed)."""
    found = {}
    for id_ in {e[1] for e in events}:
        mine = [e for e in events if e[1] == id_]
        known = sorted((e[3], e[0], e[2]) for e in mine if e[3] < at and e[4] < at)
        if known and known[-1][2] == "disabled":
            back = any(e[2] == "enabled" and at <= e[3] < at + dt.timedelta(days=days) for e in mine)
            cells = min(((at - known[-1][0]).days + 1).bit_length() - 1, 10), min(len(known).bit_length() - 1, 6)
            found[id_] = (*cells, back)
    return found


def test_reactivation_scores(spark, feed):
    at = T("2024-10-01")
    landed = {}
    for event in feed.events:
        landed[event["seq"]] = min(landed.get(event["seq"], event["received_at"]), event["received_at"])
    events = [
        (c["seq"], c["id"], c["status"], c["updated_at"], landed[c["seq"]])
        for c in feed.distinct_changes if c["id"] is not None and c["status"] and c["updated_at"]
    ]
    known = [e for e in events if e[3] < at and e[4] < at]
    past = list(_disabled(known, at - dt.timedelta(days=90)).values())

    def leaning(rows, towards):
        return (sum(row[2] for row in rows) + 20 * towards) / (len(rows) + 20)

    overall = (sum(row[2] for row in past) + 1) / (len(past) + 2)
    expected = {
        id_: leaning([p for p in past if p[:2] == (quiet, activity)], leaning([p for p in past if p[0] == quiet], overall))
        for id_, (quiet, activity, _) in _disabled(known, at).items()
    }
    got = {row.id: row.score for row in reactivation.reactivation_scores(spark, feed.folder).collect()}
    assert got == pytest.approx(expected) and got


def test_reactivation_ranking_beats_chance(spark, data_dir):
    report = reactivation.reactivation_backtest(spark, f"{data_dir}/sf0.1").first()
    assert report.consumers > 1_000 and report.ranking > 0.55
    assert abs(report.mean_score - report.returned_share) < 0.1


def test_reactivation_without_events(spark):
    empty = reactivation.status_events(envelope(spark, []))
    rates = reactivation.return_rates(reactivation.disabled_consumers(empty, "2024-01-01"))
    assert {row.rate for row in rates.collect()} == {0.5}
