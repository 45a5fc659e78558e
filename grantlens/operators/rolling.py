"""Centred rolling mean over an ordered series of rows."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def centred_mean(value: str, order: str, width: int = 5) -> Column:
    """Mean of ``value`` over ``width`` rows centred on this one, counting rows
    (not calendar steps); null unless the whole window exists. For bounded
    series such as one row per year."""
    half = width // 2
    w = Window.orderBy(order).rowsBetween(-half, half)
    return F.when(F.count(F.col(value)).over(w) == width, F.avg(F.col(value)).over(w))
