"""Reconcile two builds of one keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_tables(
    left: DataFrame,
    right: DataFrame,
    key: str,
    columns: Sequence[str],
    only_left: str = "only_left",
    only_right: str = "only_right",
) -> DataFrame:
    """Keys present in one table only, or in both with differing columns.

    Returns ``key``, ``presence`` (``only_left``, ``only_right`` or ``both``) and
    ``differing_columns``: the names of the differing columns in ``columns`` order
    (two NULLs are equal), empty for keys present on one side only. One full outer
    join on the key; each side has one row per key.
    """
    compared = [c for c in columns if c != key]
    l = left.select(key, *[F.col(c).alias(f"_l_{c}") for c in compared], F.lit(True).alias("_in_l"))
    r = right.select(
        F.col(key).alias("_r_key"), *[F.col(c).alias(f"_r_{c}") for c in compared], F.lit(True).alias("_in_r")
    )
    joined = l.join(r, l[key] == r["_r_key"], "full_outer")
    presence = (
        F.when(F.col("_in_r").isNull(), F.lit(only_left))
        .when(F.col("_in_l").isNull(), F.lit(only_right))
        .otherwise(F.lit("both"))
    )
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"_l_{c}").eqNullSafe(F.col(f"_r_{c}")), F.lit(c)) for c in compared
    ]))
    result = joined.select(
        F.coalesce(F.col(key), F.col("_r_key")).alias(key),
        presence.alias("presence"),
        F.when(presence == "both", differing).otherwise(F.array().cast("array<string>")).alias("differing_columns"),
    )
    return result.filter((F.col("presence") != "both") | (F.size("differing_columns") > 0))
