"""Records of tab-separated text, found in parallel although quoted fields may hold line breaks.

A file is read in pieces. Whether a piece starts inside a quoted field depends on all text
before it, so a first pass over the lines with quotes finds how each piece ends in both
cases. A second one joins the lines of each record; only records that lie across pieces are
put together by a shuffle."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A line whose last field is quoted and not closed in it. Text between a closing quote and
#: the next tab belongs to the field.
_OPEN = re.compile(rb'(?:(?:"(?:[^"]++|"")*+"[^\t]*+|[^"\t][^\t]*+|)\t)*+"(?:[^"]++|"")*+\Z')
#: The pieces of a file are numbered upwards from its rank times this.
FILE_BITS = 40


def stays_open(line: bytes, inside: bool) -> bool:
    """Whether a quoted field is open after ``line``, which starts inside of one or not."""
    if b'"' not in line:
        return inside
    return _OPEN.match(b'"' + line if inside else line) is not None


class OpenRecords:
    """The pieces after which a record goes on, each with the piece where that one starts."""

    def __init__(self, ends: list):
        self.pieces, self.origins = [], []
        for r in sorted(ends, key=lambda r: r.piece):
            origin = self.before(r.piece)
            if origin is None or r.closes:
                origin = r.piece if (r.open_inside if origin is not None else r.open_outside) else None
            self.pieces.append(r.piece)
            self.origins.append(origin)

    def before(self, piece: int) -> int | None:
        """Where the record starts that ``piece`` starts inside of, if any."""
        at = bisect_left(self.pieces, piece) - 1
        same_file = at >= 0 and self.pieces[at] >> FILE_BITS == piece >> FILE_BITS
        return self.origins[at] if same_file else None


def _piece_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ends: dict[int, list[bool]] = {}
    for batch in batches:
        for piece, line in zip(batch["piece"].to_pylist(), batch["line"].to_pylist(), strict=True):
            end = ends.setdefault(piece, [False, True, False])
            end[0], end[1] = stays_open(line, end[0]), stays_open(line, end[1])
            end[2] |= not end[1]
    rows = [(piece, *end) for piece, end in ends.items()]
    names = ["piece", "open_outside", "open_inside", "closes"]
    kinds = [pa.int64(), pa.bool_(), pa.bool_(), pa.bool_()]
    yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)


def join_lines(lines: DataFrame) -> DataFrame:
    """(position, record) from the lines of files: ``piece``, the number of the part of the
    file that a task reads at once, and ``line``, bytes without the line feed, in file order.
    Positions rise in file order from the piece's number. Blank lines between records are
    left out, as is the first record of each file, its header."""
    quoted = lines.where(F.contains("line", F.lit(b'"')))
    state = OpenRecords(quoted.mapInArrow(_piece_ends, "piece long, open_outside boolean, open_inside boolean, closes boolean").collect())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, row, start, inside, origin, held, header = None, 0, 0, False, None, [], False
        for batch in batches:
            found = []
            for piece, line in zip(batch["piece"].to_pylist(), batch["line"].to_pylist(), strict=True):
                if piece != now:
                    if held:
                        found.append((start, now if origin is None else origin, b"\n".join(held)))
                    now, row, start, held = piece, 0, piece, []
                    origin = state.before(piece)
                    inside, header = origin is not None, piece % (1 << FILE_BITS) == 0
                if not held:
                    start = piece + row
                row += 1
                inside = stays_open(line, inside)
                if inside or held or origin is not None or line.strip(b"\r"):
                    held.append(line)
                if held and not inside:
                    if header:
                        header = False
                    else:
                        found.append((start, origin, b"\n".join(held)))
                    held, origin = [], None
            yield _rows(found)
        if held:
            yield _rows([(start, now if origin is None else origin, b"\n".join(held))])

    parts = lines.mapInArrow(run, "position long, origin long, record binary")
    whole = parts.where("origin IS NULL").select("position", "record")
    if not any(origin is not None for origin in state.origins):
        return whole
    pieces = F.array_sort(F.collect_list(F.struct("position", "record")))
    across = parts.where("origin IS NOT NULL").groupBy("origin").agg(pieces.alias("p"))
    text = F.array_join(F.transform("p", lambda p: p["record"].cast("string")), "\n")
    return whole.union(across.select(F.col("p")[0]["position"], text.cast("binary")))


def _rows(found: list[tuple]) -> pa.RecordBatch:
    kinds = {"position": pa.int64(), "origin": pa.int64(), "record": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], kind) for i, kind in enumerate(kinds.values())], list(kinds))
