"""Conditional upsert of one batch of changes into a current-state table.

Each key has at most one change per batch (see :mod:`tidemark.operators.latest`), so
the routes of a batch never touch the same row and the whole merge is a single
full outer join on the key followed by one projection that picks every column:

1. no stored row: the change is inserted with all its columns;
2. a change whose route overwrites the column: the change's value, NULL included
   (or the stored value where the route keeps it when the change has none);
3. otherwise the stored value.

Both sides are hash-partitioned on the key once; with one row per key on each side
no key can be hot. Adaptive execution may turn the join into a broadcast or
shuffled hash join at run time when the batch is small.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.schema import CONSUMER_COLUMNS, PROFILE_COLUMNS


@dataclass(frozen=True)
class MergeRoute:
    """Matched rows whose change has one of ``statuses`` take the ``overwrite`` columns.

    ``keep_when_null`` lists overwrite columns that keep the stored value when the
    change's value is NULL (a partial update).
    """

    kind: str
    statuses: tuple[str, ...]
    overwrite: tuple[str, ...]
    keep_when_null: tuple[str, ...] = ()


# A closing change rewrites the whole profile, NULLs included.
CLOSED_ROUTE = MergeRoute(
    "updated_closed",
    ("closed",),
    ("status", *PROFILE_COLUMNS, "updated_at", "closed_at"),
)
# Enabling or disabling touches only the status fields and leaves the profile alone.
STATUS_ROUTE = MergeRoute(
    "updated_status",
    ("enabled", "disabled"),
    ("status", "source", "agent", "updated_at", "enabled_at", "disabled_at"),
)
CONSUMER_ROUTES = (CLOSED_ROUTE, STATUS_ROUTE)
# Partial updates: a closing change keeps stored profile values where it has none.
PARTIAL_CLOSED_ROUTE = MergeRoute(
    CLOSED_ROUTE.kind, CLOSED_ROUTE.statuses, CLOSED_ROUTE.overwrite, keep_when_null=PROFILE_COLUMNS
)
PARTIAL_ROUTES = (PARTIAL_CLOSED_ROUTE, STATUS_ROUTE)

INSERTED = "inserted"
UNTOUCHED = "untouched"

_STORED = "_stored"
_CHANGED = "_has_change"


def _c(name: str) -> str:
    return f"_chg_{name}"


def merge_changes(
    target: DataFrame,
    changes: DataFrame,
    routes: Sequence[MergeRoute] = CONSUMER_ROUTES,
    key: str = "id",
    columns: Sequence[str] = CONSUMER_COLUMNS,
    status_column: str = "status",
    newer_than: str | None = None,
    keep_old: Sequence[str] = (),
) -> DataFrame:
    """The new state, one row per key of ``target`` or ``changes``.

    Changes with a NULL key or status are dropped. With ``newer_than`` set (a time
    column), a change applies to a stored row only when its value is strictly later
    than the stored one. Alongside ``columns`` the result carries:

    - ``change_kind``: ``inserted``, a route's kind, or ``untouched``;
    - ``was_stored``: the key had a stored row;
    - ``row_changed``: the row is new or any column differs from the stored row;
    - ``old_<column>`` for each of ``keep_old``: the stored value, NULL for a new row.
    """
    columns = list(columns)
    stored = target.select(*columns).withColumn(_STORED, F.lit(True))
    incoming = changes.filter(F.col(key).isNotNull() & F.col(status_column).isNotNull()).select(
        *[F.col(c).alias(_c(c)) for c in columns], F.lit(True).alias(_CHANGED)
    )
    joined = stored.join(incoming, stored[key] == incoming[_c(key)], "full_outer")

    # The projection is written as SQL expressions and parsed in one call: building
    # the same trees column by column from Python costs hundreds of round trips.
    def q(name: str) -> str:
        return f"`{name}`"

    is_new = f"{q(_STORED)} IS NULL"
    has_change = f"{q(_CHANGED)} IS NOT NULL AND {q(_STORED)} IS NOT NULL"
    if newer_than is not None:
        has_change += f" AND {q(_c(newer_than))} > {q(newer_than)}"
    route_applies = {
        r.kind: f"({has_change} AND {q(_c(status_column))} IN ({', '.join(repr(s) for s in r.statuses)}))"
        for r in routes
    }

    def pick(column: str) -> str:
        if column == key:
            return f"coalesce({q(key)}, {q(_c(key))}) AS {q(column)}"
        branches = [f"WHEN {is_new} THEN {q(_c(column))}"]
        for r in routes:
            if column in r.overwrite:
                value = q(_c(column))
                if column in r.keep_when_null:
                    value = f"coalesce({value}, {q(column)})"
                branches.append(f"WHEN {route_applies[r.kind]} THEN {value}")
        return f"CASE {' '.join(branches)} ELSE {q(column)} END AS {q(column)}"

    kind = " ".join(
        [f"WHEN {is_new} THEN '{INSERTED}'"] + [f"WHEN {route_applies[r.kind]} THEN '{r.kind}'" for r in routes]
    )
    merged = joined.selectExpr(
        *[pick(c) for c in columns],
        *[f"{q(c)} AS {q('_old_' + c)}" for c in columns if c != key],
        f"CASE {kind} ELSE '{UNTOUCHED}' END AS change_kind",
        f"NOT ({is_new}) AS was_stored",
    )
    differs = " OR ".join(f"NOT ({q(c)} <=> {q('_old_' + c)})" for c in columns if c != key) or "false"
    return merged.selectExpr(
        *[q(c) for c in columns],
        "change_kind",
        "was_stored",
        f"NOT was_stored OR ({differs}) AS row_changed",
        *[f"{q('_old_' + c)} AS {q('old_' + c)}" for c in keep_old],
    )


def state_columns(merged: DataFrame, columns: Sequence[str] = CONSUMER_COLUMNS) -> DataFrame:
    """Only the table columns of a merge result."""
    return merged.select(*columns)
