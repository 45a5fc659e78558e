"""Pairs and margins from the values that rows of one key share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pairs_within(values: Column, names: tuple[str, str]) -> Column:
    """All pairs of elements of a sorted array of different values, as structs."""
    a, b = names
    following = lambda i: F.slice(values, i + 2, F.size(values))
    return F.flatten(F.transform(values, lambda x, i: F.transform(following(i), lambda y: F.struct(x.alias(a), y.alias(b)))))


def value_pairs(rows: DataFrame, keys: Sequence[str], value: str, names: tuple[str, str]) -> DataFrame:
    """(*keys, *names): each unordered pair of different values that rows of equal
    ``keys`` have, the smaller one first; null values are ignored.

    The values of a key are gathered as a set, which tasks reduce before the shuffle, and
    paired inside its row, so no table is joined with itself. Meant for values from a
    limited vocabulary, such as countries or classes, however many rows a key has."""
    sets = rows.groupBy(*keys).agg(F.sort_array(F.collect_set(value)).alias("_set")).where(F.size("_set") > 1)
    return sets.select(*keys, F.inline(pairs_within(F.col("_set"), names)))


def with_margins(cells: DataFrame, row: str, column: str, value: str) -> DataFrame:
    """``cells``, a table of counts by ``row`` and ``column``, with the sums over each row,
    each column and all cells as ``_row``, ``_column`` and ``_all``. The windows run over
    cells, not over the rows that were counted."""
    total = F.sum(value)
    return cells.withColumns(
        {
            "_row": total.over(Window.partitionBy(row)),
            "_column": total.over(Window.partitionBy(column)),
            "_all": total.over(Window.partitionBy()),
        }
    )
