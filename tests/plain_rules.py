"""Plain-Python statements of the load's rules, used as brute-force references in tests.

They run on collected rows of small test tables and are written for clarity, not speed.
"""

from __future__ import annotations

import datetime as dt
import json
import re

ISO_TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?")
ISO_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
STATUS = {"Enabled": "enabled", "Disabled": "disabled", "Updated": "closed"}
PROFILE = (
    "email", "phone", "name1", "name2", "date_of_birth",
    "address_line1", "address_line2", "address_city", "address_state", "address_zip",
    "source", "agent", "email_verification_status", "email_verified_at",
)
CLOSED_OVERWRITES = ("status", *PROFILE, "updated_at", "closed_at")
STATUS_OVERWRITES = ("status", "source", "agent", "updated_at", "enabled_at", "disabled_at")
COLUMNS = (
    "id", "status", "email", "phone", "name1", "name2", "date_of_birth",
    "address_line1", "address_line2", "address_city", "address_state", "address_zip",
    "source", "agent", "email_verification_status", "email_verified_at",
    "created_at", "updated_at", "enabled_at", "disabled_at", "closed_at", "created_at_year",
)


def event_time(text):
    if text is None or not ISO_TIME.fullmatch(text):
        return None
    try:
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def valid_email(text):
    return re.match(r"[A-Za-z0-9+_.-]+@(.+)$", text) is not None


def _first_wins(pairs):
    """A repeated key keeps its first value that is not null."""
    out = {}
    for k, v in pairs:
        if out.get(k) is None:
            out[k] = v
    return out


def parse_object(text):
    """The payload as a dict (the first non-null value of a repeated key wins), also with single quotes; None if incomplete."""
    if text is None:
        return None
    for candidate in (text, text.replace("'", '"')):
        try:
            value = json.loads(candidate, object_pairs_hook=_first_wins)
        except ValueError:
            continue
        return value if isinstance(value, dict) else None
    return None


def as_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return json.dumps(value)
    return json.dumps(value, separators=(",", ":"))


def wrapped_record(value):
    if isinstance(value, str):
        try:
            value = json.loads(value)
        except ValueError:
            return {}
    if isinstance(value, list) and len(value) > 1 and isinstance(value[1], dict):
        return value[1]
    return {}


def flatten(seq, id_, timestamp, reason, event):
    """One change row (seq plus the 22 columns) from one envelope row."""
    t = event_time(timestamp)
    status = STATUS.get(reason)
    body = parse_object(event) or {}
    address = wrapped_record(body.get("address"))
    verification = wrapped_record(body.get("emailVerificationInfo"))
    dob = as_text(body.get("dateOfBirth"))
    try:
        date_of_birth = dt.date.fromisoformat(dob) if dob and ISO_DATE.fullmatch(dob) else None
    except ValueError:
        date_of_birth = None
    return {
        "seq": seq, "id": id_, "status": status,
        "email": as_text(body.get("email")), "phone": as_text(body.get("phone")),
        "name1": as_text(body.get("name1")), "name2": as_text(body.get("name2")),
        "date_of_birth": date_of_birth,
        "address_line1": as_text(address.get("line1")), "address_line2": as_text(address.get("line2")),
        "address_city": as_text(address.get("city")), "address_state": as_text(address.get("state")),
        "address_zip": as_text(address.get("zip")),
        "source": as_text(body.get("source")), "agent": as_text(body.get("agent")),
        "email_verification_status": as_text(verification.get("status")),
        "email_verified_at": event_time(as_text(verification.get("verifiedAt"))),
        "created_at": t, "updated_at": t,
        "enabled_at": t if status == "enabled" else None,
        "disabled_at": t if status == "disabled" else None,
        "closed_at": t if status == "closed" else None,
        "created_at_year": t.year if t else None,
    }


def latest_per_id(changes, start, end):
    """Newest change per id (None ids as one group) among changes with a time in [start, end]."""
    best = {}
    for c in changes:
        t = c["updated_at"]
        if t is None or not (start <= t <= end):
            continue
        k = c["id"]
        if k not in best or (t, c["seq"]) > (best[k]["updated_at"], best[k]["seq"]):
            best[k] = c
    return best


def apply_changes(state, latest, guard=False, partial=False):
    """state: id -> row dict. Applies one batch of newest changes with the upsert rules."""
    new = {k: dict(v) for k, v in state.items()}
    for k, c in latest.items():
        if k is None or c["status"] is None:
            continue
        if k not in new:
            new[k] = {col: c[col] for col in COLUMNS}
            continue
        stored = new[k]
        if guard and not c["updated_at"] > stored["updated_at"]:
            continue
        columns = CLOSED_OVERWRITES if c["status"] == "closed" else STATUS_OVERWRITES
        for col in columns:
            if partial and c["status"] == "closed" and col in PROFILE and c[col] is None:
                continue
            stored[col] = c[col]
    return new
