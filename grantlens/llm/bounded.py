"""Joins that broadcast only what was counted first, and samples of a bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most ids sent to every executor; beyond it the same join shuffles.
BROADCAST_IDS = 2_000_000


def keep_ids(rows: DataFrame, ids: DataFrame, key: str, drop: bool = False) -> DataFrame:
    """The ``rows`` whose ``key`` is among ``ids`` (``drop``: is not). ``ids`` is a
    checkpointed frame of one column named ``key``; counting it is cheap."""
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return rows.join(ids, key, "left_anti" if drop else "left_semi")


def draw(column: str) -> Column:
    """A number from 0 to below 1, the same for equal values. Its 53 bits pick the right
    share of a table of any size."""
    return F.shiftrightunsigned(F.xxhash64(column), 11) / F.lit(2.0**53)
