"""Shares of a total and running sums over bounded result frames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def share_of_total(value: Column) -> Column:
    """value / sum(value) * 100 over the whole frame, unrounded. The frame must
    be bounded (a top-k or a small aggregate): the window has no partition key."""
    return value / F.sum(value).over(Window.partitionBy()) * F.lit(100.0)


def running_sum(value: Column, order: Sequence[Column]) -> Column:
    """Sum of ``value`` over all rows up to this one in ``order`` (bounded frames)."""
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value).over(w)
