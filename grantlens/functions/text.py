"""Text helpers built from JVM-side Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantlens.schemas import NULL_TOKENS, WHITESPACE_CHARS

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_tokens_to_null(c: ColumnOrName, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null when the value equals one of ``tokens`` exactly, else the value."""
    if isinstance(c, str):
        # One SQL expression instead of a literal per token keeps plan
        # construction cheap for wide extracts.
        listed = ", ".join(_sql_string(t) for t in tokens)
        return F.expr(f"CASE WHEN `{c}` IN ({listed}) THEN NULL ELSE `{c}` END")
    return F.when(~c.isin(list(tokens)), c)


def strip_text(c: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs and U+3000 included)."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Stripped first and last name joined by one space, stripped again.

    Null parts count as empty, so the result is never null but may be ''.
    """
    def part(c: ColumnOrName) -> Column:
        return F.coalesce(strip_text(c), F.lit(""))

    return strip_text(F.concat(part(first), F.lit(" "), part(last)))


def title_case(c: ColumnOrName) -> Column:
    """Upper-case the first letter of every space-separated word, lower the rest."""
    return F.initcap(_col(c))


def shorten_label(c: ColumnOrName, width: int = 18, ellipsis: str = "…") -> Column:
    """The text itself when at most ``width`` characters, else its first
    ``width`` characters followed by an ellipsis."""
    c = _col(c)
    return F.when(F.length(c) <= width, c).otherwise(
        F.concat(F.substring(c, 1, width), F.lit(ellipsis))
    )
