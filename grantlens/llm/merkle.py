"""Document fingerprints: Merkle trees over sections and paragraphs.

Paragraphs (lines) are leaves; a section ends after a paragraph whose hash says so,
so an inserted paragraph changes its own section only. A node hashes its children,
so equal roots mean equal texts, and unequal branches lead to the edits. Under each
paragraph stand short checksums of its clauses, by which similar texts are compared."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A clause: up to six words, ending with a sentence.
CLAUSE = re.compile(r"(?:[^\s.!?]+\s+){0,5}\S+\s*")
#: One paragraph in so many ends a section.
SECTION = 8


@dataclass(frozen=True)
class Tree:
    """``sections`` holds (hash, paragraph hashes, clause marks) in order."""

    root: str
    sections: tuple[tuple[str, tuple[str, ...], tuple[str, ...]], ...]

    def fingerprint(self) -> str:
        """The root, then the clause marks of each section."""
        return f"{self.root}:{'/'.join(''.join(marks) for *_, marks in self.sections)}"


def _hash(data: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


def tree(text: str | None) -> Tree:
    """The tree of a text; null counts as empty."""
    sections, hashes, marks = [], [], []
    paragraphs = (text or "").split("\n")
    for i, paragraph in enumerate(paragraphs):
        own = _hash(paragraph.encode())
        hashes.append(own)
        marks += [f"{zlib.crc32(clause.rstrip().encode()):08x}" for clause in CLAUSE.findall(paragraph)]
        if own[0] % SECTION == 0 or i + 1 == len(paragraphs):
            sections.append((_hash(b"".join(hashes)), tuple(h.hex() for h in hashes), tuple(marks)))
            hashes, marks = [], []
    root = _hash(b"".join(h for h, *_ in sections)).hex()
    return Tree(root, tuple((h.hex(), paragraphs, marks) for h, paragraphs, marks in sections))


def likeness(one: str, other: str) -> float:
    """Share of clauses that two fingerprints have in common; 1 for equal texts only."""
    if one[:32] == other[:32]:
        return 1.0
    a, b = ([m[i : i + 8] for m in f[33:].split("/") for i in range(0, len(m), 8)] for f in (one, other))
    shared = sum((Counter(a) & Counter(b)).values())
    return min(shared / max(len(a), len(b), 1), 0.999999)


def edited_paragraphs(one: Tree, other: Tree) -> tuple[list[int], list[int]]:
    """Numbers of the paragraphs of either text that the other lacks; branches with
    equal hashes are not entered."""

    def only(tree: Tree, against: Tree) -> list[int]:
        same = {h for h, *_ in against.sections}
        known, at, found = {p for _, paragraphs, _ in against.sections for p in paragraphs}, 0, []
        for section, paragraphs, _ in tree.sections:
            if section not in same:
                found += [at + i for i, p in enumerate(paragraphs) if p not in known]
            at += len(paragraphs)
        return found

    return ([], []) if one.root == other.root else (only(one, other), only(other, one))


def fingerprints(documents: DataFrame, text_column: str = "text", name: str = "fingerprint") -> DataFrame:
    """``documents`` with a column ``name``, equal for equal texts; null as for empty."""

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([tree(t).fingerprint() for t in texts.to_pylist()], pa.string())

    return documents.withColumn(name, of(F.col(text_column)))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of consecutive documents; each is compared with the next one of its range."""
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [None, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    before = None
    for batch in batches:
        types[0], out = batch.schema.field("id").type, []
        for row in batch.select(["at", "extra", "id", "text"]).to_pylist():
            text = row["text"] or ""
            mark = tree(text).fingerprint()
            if before and before[0]["at"] == row["at"] and not before[0]["extra"]:
                (old, old_text, old_mark), cut = before, len(before[1]) // 4
                edited = old_text[: len(old_text) - cut] + text[:cut]
                edited_mark = tree(edited).fingerprint()
                digest = hashlib.sha256(edited.encode()).hexdigest()
                near = likeness(old_mark, edited_mark), likeness(old_mark, mark)
                out.append((old["id"], len(old_text), digest, old_mark, edited_mark, *near))
            before = row, text, mark
        columns = zip(*out, strict=True) if out else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def compare_with_next(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of every text, of an edited version whose last quarter is replaced
    by the start of the next document, and their likenesses.

    The next document is the one with the next larger id; after the last comes the
    first. Rows are dealt by ranges of ids, and the first row of a range is sent to
    the range before it too, so no task sees more than its range. Null texts count
    as empty; rows with a null id are left out; ids must be unique."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = F.array(*[F.lit(i / ranges) for i in range(ranges)])
    limits = rows.agg(F.min("id").alias("low"), F.percentile_approx("id", points, 100_000).alias("cuts")).first()
    cuts = F.array(*[F.lit(c) for c in sorted({*(limits.cuts or ()), limits.low} - {None})])
    own = F.size(F.filter(cuts, lambda c: c <= F.col("id")))
    previous = F.when(own > 1, own - 1).otherwise(F.size(cuts))
    place = lambda at, extra: F.struct(at.alias("at"), F.lit(extra).alias("extra"))
    places = F.when(F.array_contains(cuts, F.col("id")), F.array(place(own, False), place(previous, True)))
    dealt = rows.select("id", "text", F.explode(places.otherwise(F.array(place(own, False)))).alias("place"))
    dealt = dealt.select("place.*", "id", "text").repartition("at").sortWithinPartitions("at", "extra", "id")
    kind = rows.schema["id"].dataType.simpleString()
    found = dealt.mapInArrow(
        _compare,
        f"id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
    return found.withColumnRenamed("id", id_column)


def run_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with edited texts and next documents."""
    return compare_with_next(spark.read.parquet(f"{source_dir}/documents.parquet"))
