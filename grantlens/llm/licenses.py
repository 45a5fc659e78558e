"""Licences that texts state, by notice phrases and by licence expressions.

One Aho-Corasick automaton finds the phrases and the tags that announce an expression
such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``. A shunting-yard parser
then works out how far the expression restricts the use of the text."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Notice phrases that every scan reports, and their labels.
BASE_NOTICES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Further phrases and their labels.
NOTICES = {
    "affero general public license": "agpl",
    "apache license": "apache",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
}
#: Tags before a licence expression.
TAGS = ("license expression", "spdx license identifier")
#: How far licences restrict the use of a text, by the start of their label: 0 not at
#: all, 1 no use without asking. The longest start that fits counts.
RESTRICTIONS = {
    "0bsd": 0.1,
    "agpl": 0.7,
    "apache": 0.3,
    "bsd": 0.3,
    "cc-by": 0.3,
    "cc-by-nc": 0.8,
    "cc-by-nd": 0.8,
    "cc-by-sa": 0.5,
    "cc0": 0.1,
    "gpl": 0.7,
    "isc": 0.3,
    "lgpl": 0.5,
    "mit": 0.3,
    "mpl": 0.5,
    "public-domain": 0.1,
    "reserved": 1.0,
    "unlicense": 0.1,
}
#: Restriction of licences not listed above.
UNLISTED = 0.6
_BINDS = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9.+:-]+)")

#: Keeps 0-9, a-z and all bytes from 128 on, lowers A-Z and blanks the rest.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def restriction(label: str) -> float:
    """Restriction of a licence by its label or identifier."""
    known = [start for start in RESTRICTIONS if label.startswith(start)]
    return RESTRICTIONS[max(known, key=len)] if known else UNLISTED


def _apply(operator: str, values: list[tuple[float, list[str]]]) -> None:
    """``and``: all terms hold, so the strictest counts. ``or``: the reader may choose the
    mildest. ``with``: an exception takes a third off its licence's restriction."""
    (right, more), (left, labels) = values.pop(), values.pop()
    if operator == "with":
        values.append((left * 2 / 3, labels))
    else:
        values.append(((max if operator == "and" else min)(left, right), labels + more))


def read_expression(text: bytes, at: int = 0) -> tuple[float, list[str]] | None:
    """Restriction and licences of the expression at ``at``, ``None`` without one.

    It ends with its line, or before the first token that doesn't fit. Operators without
    a right side and parentheses without a partner are passed over."""
    values: list[tuple[float, list[str]]] = []
    operators: list[str] = []
    wants_value = True
    while found := _TOKEN.match(text, at):
        token = found[1].decode().lower().rstrip(".:")
        if token == "(" and wants_value:
            operators.append(token)
        elif wants_value and token and token != ")" and token not in _BINDS:
            values.append((restriction(token), [token]))
            wants_value = False
        elif token == ")" and not wants_value and "(" in operators:
            while (operator := operators.pop()) != "(":
                _apply(operator, values)
        elif token in _BINDS and not wants_value:
            while operators and _BINDS.get(operators[-1], 0) >= _BINDS[token]:
                _apply(operators.pop(), values)
            operators.append(token)
            wants_value = True
        else:
            break
        at = found.end()
    while wants_value and operators:
        wants_value = operators.pop() == "("
    while operators:
        if (operator := operators.pop()) != "(":
            _apply(operator, values)
    return values[0] if values else None


def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    phrases = {p: (label, True) for p, label in BASE_NOTICES.items()} | {p: (label, False) for p, label in NOTICES.items()}
    for phrase, (label, base) in (phrases | dict.fromkeys(TAGS, (None, False))).items():
        automaton.add_word(f" {phrase} ", (len(phrase.split()), label, base))
    automaton.make_automaton()
    return automaton


def _scan(text: bytes | None, automaton: ahocorasick.Automaton) -> dict:
    normal = (text or b"").translate(_WORDS)
    words = normal.split()
    line = b" %b " % b" ".join(words)
    hits = list(automaton.iter(line.decode("latin-1")))
    if not hits:
        return {"n_words": len(words), "notices": [], "restriction": 0.0}
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    inside = np.concatenate(([False], np.frombuffer(normal, np.uint8) != 32, [False]))
    starts, ends = np.flatnonzero(np.diff(inside.astype(np.int8)) == 1), np.flatnonzero(np.diff(inside.astype(np.int8)) == -1)
    points = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
    notices, strictest = [], 0.0
    for end, (_, (length, label, base)) in zip(np.searchsorted(gaps, [at for at, _ in hits]).tolist(), hits, strict=True):
        first = end - length
        found = (restriction(label), [label]) if label else None
        if not label and (colon := re.compile(rb"[ \t]*:").match(text, ends[end - 1])):
            found = read_expression(text, colon.end())
        if found:
            strictest = max(strictest, found[0])
            place = {"word": first, "start": int(points[starts[first]]), "end": int(points[ends[end - 1]]), "base": base}
            notices += [{"label": name, **place} for name in found[1]]
    return {"n_words": len(words), "notices": notices, "restriction": strictest}


def with_licenses(documents: DataFrame, name: str = "licenses", text_column: str = "text") -> DataFrame:
    """``documents`` with a struct column ``name``: n_words, notices (label, word, start
    and end of the phrase or tag in code points, and whether it is a base notice) and
    restriction, that of the strictest notice or expression, 0 where none is found.

    Null and empty texts have no words and no notices. ``name`` must be new; all other
    columns stay as they are."""
    notice = "struct<label: string, word: long, start: long, end: long, base: boolean>"
    arrow_notice = pa.struct([("label", pa.string()), *[(n, pa.int64()) for n in ("word", "start", "end")], ("base", pa.bool_())])
    arrow_type = pa.struct([("n_words", pa.int64()), ("notices", pa.list_(arrow_notice)), ("restriction", pa.float64())])

    @F.arrow_udf(f"struct<n_words: long, notices: array<{notice}>, restriction: double>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _automaton()
        for texts in batches:
            yield pa.array([_scan(t.as_py(), automaton) for t in texts], arrow_type)

    return documents.withColumn(name, scan.asNondeterministic()(F.col(text_column).cast("binary")))


def _labels(notices: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")


def run_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices of every document, with where the base notices stand."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = with_licenses(documents).select("doc_id", "licenses.*")
    base = F.filter("notices", lambda n: n["base"])
    places = F.transform(base, lambda n: n["word"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        _labels(base).alias("base_labels"),
        _labels(F.col("notices")).alias("labels"),
        F.col("restriction").alias("score"),
    )
