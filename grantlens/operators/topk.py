"""Top-k selections with deterministic tie-breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a distributed take-ordered)."""
    return df.orderBy(*order).limit(k)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add 1..n in ``order``. For bounded frames only (after a limit): the
    window has no partition key."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """The first ``k`` rows of each group. The filter on ``row_number`` lets
    Spark keep only k rows per group on the map side before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def keep_top_groups(
    df: DataFrame,
    group: str,
    k: int,
    weight: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Rows of the ``k`` groups with the largest total ``weight`` (row count by
    default), ties by group ascending. Returns (rows, chosen groups with their
    totals). The chosen list has at most k rows, so it is broadcast."""
    total = F.count(F.lit(1)) if weight is None else F.sum(weight)
    chosen = (
        df.groupBy(group)
        .agg(total.alias("_group_total"))
        .orderBy(F.desc("_group_total"), F.asc(group))
        .limit(k)
    )
    return df.join(F.broadcast(chosen.select(group)), group, "left_semi"), chosen


def sort_bounded(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort a frame known to be small (a top-k, a per-year or per-category
    result) in one task, skipping the sampling pass of a global sort. The
    frame is moved to one partition by a shuffle, so the stages before it keep
    their parallelism."""
    return df.repartition(1).sortWithinPartitions(*order)
