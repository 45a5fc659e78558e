"""Keep the first row per key, in extract order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.schemas import ORDER_COL


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] | None = None,
    order_col: str = ORDER_COL,
) -> DataFrame:
    """One row per distinct ``keys``: the row with the smallest ``order_col``.

    Each column is its own ``min_by`` over the order column (unique per row,
    so all of them pick the same row); columns a query does not use are pruned
    from the aggregate by the optimizer. The aggregate has a map-side partial
    step, so a key that holds a large share of all rows is reduced to one row
    per input task before the shuffle instead of landing whole in one task.
    ``order_col`` is kept.
    """
    keys = list(keys)
    if columns is None:
        columns = [c for c in df.columns if c not in keys and c != order_col]
    order = F.col(order_col)
    firsts = [F.min_by(F.col(c), order).alias(c) for c in columns]
    return df.groupBy(*keys).agg(F.min(order).alias(order_col), *firsts)
