"""Regular-expression matches with their offsets, in built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start: int, end: int, value: string, before: string>"
#: Characters kept of the text before a match.
BEFORE = 48
#: Matches whose offsets are summed together.
CHUNK = 200


def matches(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches as an array of strings."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _located(parts: Column) -> Column:
    """Spans from the texts between matches and the matches, in turns. Offsets are
    summed over chunks first and then within each, because an array that grows match
    by match is copied each time."""
    none = F.array().cast(f"array<{SPAN}>")
    last = F.floor((F.size(parts) - 1) / CHUNK).cast("int")
    chunks = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(parts, i * CHUNK + 1, F.lit(CHUNK)))

    def size(part: Column) -> Column:
        return F.length(part["gap"]) + F.coalesce(F.length(part["value"]), F.lit(0))

    def place(state: Column, chunk: Column) -> Column:
        end = F.aggregate(chunk, state["at"], lambda total, part: total + size(part))
        return F.struct(end.alias("at"), F.concat(state["starts"], F.array(state["at"])).alias("starts"))

    def add(state: Column, part: Column) -> Column:
        start, end = state["at"] + F.length(part["gap"]), state["at"] + size(part)
        before = F.right(part["gap"], F.lit(BEFORE))
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"), before.alias("before"))
        more = F.when(part["value"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span)))
        return F.struct(end.alias("at"), more.alias("spans"))

    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    starts = F.aggregate(chunks, zero, place, lambda state: state["starts"])
    found = F.zip_with(
        chunks,
        starts,
        lambda chunk, at: F.aggregate(chunk, F.struct(at.alias("at"), none.alias("spans")), add, lambda state: state["spans"]),
    )
    return F.when(parts.isNull(), none).otherwise(F.flatten(found))


def with_spans(rows: DataFrame, text: Column, patterns: dict[str, str], prefix: str) -> DataFrame:
    """``rows`` with a column ``prefix`` + name for each pattern: its leftmost
    non-overlapping matches in ``text`` as an array of start, end (code points, end
    exclusive), value and the characters before it. Texts without a match are not split."""
    name = lambda kind: F.col(prefix + kind)
    rows = rows.withColumns({prefix + kind: matches(text, pattern) for kind, pattern in patterns.items()})
    zipped = lambda kind: F.arrays_zip(F.split(text, patterns[kind], -1).alias("gap"), name(kind).alias("value"))
    rows = rows.withColumns({prefix + kind: F.when(F.size(name(kind)) > 0, zipped(kind)) for kind in patterns})
    return rows.withColumns({prefix + kind: _located(name(kind)) for kind in patterns})


def labelled(spans: Column, kind: str, number: int) -> Column:
    """Spans as (start, number, end, kind), which sort by start, then kind."""
    return F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("number"), s["end"].alias("end"), F.lit(kind).alias("kind"))
    )


def as_text(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def masked(text: Column, spans: Column, label: str) -> Column:
    """``text`` with each run of sorted, possibly overlapping spans replaced by ``label``."""

    def add(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        new = span["start"] >= state["at"]
        out = F.when(new, F.concat(state["out"], gap, F.lit(label))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, add, rest)).otherwise(text)
