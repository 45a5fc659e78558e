"""Align the tokens of two tokenizers over the same text.

Both cut a text's bytes into intervals. All intervals are sorted by start; where one
starts at or behind the furthest end so far, a new group begins. Inside a group, tokens
of the two sides whose bytes overlap are linked. How many documents link two ids tells
which tokens of one vocabulary stand for those of the other."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm.tokens import ByteEncoder, TokenizerFile, read_tokenizer
from grantlens.sources.fs import work_dir

#: Most id pairs sent to every executor at once; more take further passes over the links.
BROADCAST_PAIRS = 2_000_000

_ALIGNED = pa.struct(
    [(n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")]
    + [("groups", pa.string()), ("links", pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())])))]
)
_NOTHING = {"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups": "", "links": []}


def coalesce(starts: np.ndarray, ends: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the intervals by start, then side, and the group of each in that order."""
    order = np.lexsort((side, starts))
    reach = np.maximum.accumulate(ends[order])
    return order, np.concatenate(([0], np.cumsum(starts[order][1:] >= reach[:-1])))


def overlapping(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all overlapping pairs, from the ends of two gapless cuts of one text."""
    first = np.searchsorted(b, np.concatenate(([0], a[:-1])), "right")
    last = np.searchsorted(b, a, "left")
    sizes = last - first + 1
    left = np.repeat(np.arange(len(a)), sizes)
    return left, np.arange(len(left)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(first, sizes)


class Aligner:
    """``tokenizer``: a byte-level BPE (side A); ``pieces``: a sentencepiece model (side B),
    which puts a space before the text. A gets that space, too."""

    def __init__(self, tokenizer: TokenizerFile, pieces: bytes):
        self.a = ByteEncoder(tokenizer, special=False)
        self.a_tokens = {i: token for token, i in tokenizer.ids.items()}
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.size_b = self.b.get_piece_size()
        names = [self.b.id_to_piece(i) for i in range(self.size_b)]
        self.b_tokens = [
            bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)
        ]
        self.a_sizes = np.zeros(max(self.a_tokens) + 1, np.int64)
        self.a_sizes[list(self.a_tokens)] = [len(t) for t in self.a_tokens.values()]
        self.b_sizes = np.array([len(t) for t in self.b_tokens])
        self.digits = np.array([str(i) for i in range(max(len(self.a_sizes), self.size_b))], object)

    def align(self, text: str | None) -> dict:
        if not text:
            return _NOTHING
        whole = b" " + text.encode()
        a, b = self.a.encode(" " + text), self.b.encode(text)
        if b"".join(map(self.a_tokens.__getitem__, a)) != whole or b"".join(map(self.b_tokens.__getitem__, b)) != whole:
            return _NOTHING
        a, b = np.array(a), np.array(b)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ids, ends = np.concatenate((a, b)), np.concatenate((a_ends, b_ends))
        starts = np.concatenate(([0], a_ends[:-1], [0], b_ends[:-1]))
        side = np.repeat([0, 1], [len(a), len(b)])
        order, group = coalesce(starts, ends, side)
        left, right = overlapping(a_ends, b_ends)
        pairs, times = np.unique(a[left] * self.size_b + b[right], return_counts=True)
        return {
            "n_a": len(a),
            "n_b": len(b),
            "n_groups": int(group[-1]) + 1,
            "n_links": len(left),
            "groups": self._written(ids[order], side[order], group),
            "links": (pairs, times),
        }

    def _written(self, ids: np.ndarray, side: np.ndarray, group: np.ndarray) -> str:
        """Groups as ``a1,a2|b1;a3|b2,b3``."""
        by_side = np.lexsort((side, group))
        ids, side, group = ids[by_side], side[by_side], group[by_side]
        text = np.empty(2 * len(ids) - 1, object)
        text[::2] = self.digits[ids]
        text[1::2] = np.where(np.diff(group) > 0, ";", np.where(np.diff(side) > 0, "|", ","))
        return "".join(text.tolist())


def _column(rows: list[dict]) -> pa.Array:
    """Alignments as an Arrow array, their links without a Python object each."""
    links = [r["links"] or (np.zeros(0, np.int64),) * 2 for r in rows]
    offsets = np.concatenate(([0], np.cumsum([len(p) for p, _ in links])))
    flat = [np.concatenate([side[i] for side in links]) for i in (0, 1)]
    listed = pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in flat], ["pair", "times"])
    )
    plain = [pa.array([r[f.name] for r in rows], f.type) for f in list(_ALIGNED)[:-1]]
    return pa.StructArray.from_arrays([*plain, listed], [f.name for f in _ALIGNED])


def with_alignment(
    documents: DataFrame, tokenizer: TokenizerFile, pieces: bytes, name: str = "aligned", text_column: str = "text"
) -> DataFrame:
    """``documents`` with a struct column ``name``: n_a, n_b (tokens), n_groups, n_links
    (overlapping token pairs), groups (ids as ``a1,a2|b1;a3|b2,b3``) and links (distinct
    id pairs, as A's id times B's vocabulary size plus B's id, and how often each occurs).

    Null and empty texts have no tokens, and neither have those that a tokenizer doesn't
    give back byte for byte. ``name`` must be new; all other columns stay as they are."""
    sent = documents.sparkSession.sparkContext.broadcast((tokenizer, pieces))

    @F.arrow_udf(
        "struct<n_a: long, n_b: long, n_groups: long, n_links: long, groups: string, links: array<struct<pair: long, times: long>>>"
    )
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = Aligner(*sent.value)
        for texts in batches:
            parts = [texts.slice(at, 200).to_pylist() for at in range(0, len(texts), 200)]
            yield pa.concat_arrays([_column([aligner.align(t) for t in part]) for part in parts] or [_column([])])

    return documents.withColumn(name, align.asNondeterministic()(F.col(text_column)))


def pair_counts(links: DataFrame, size_b: int) -> DataFrame:
    """(pair, documents, best): how many rows of ``links`` hold each id pair, and whether
    no other pair of its A id is held by more."""
    counts = links.groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    a = F.floor(F.col("pair") / size_b)
    most = counts.groupBy(a.alias("a")).agg(F.max("documents").alias("most"))
    return counts.join(most, a == F.col("a")).select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def score_alignment(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    pieces: bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_pairs: int = BROADCAST_PAIRS,
) -> DataFrame:
    """(id_column, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every row.

    A pair of ids counts the documents that link it; count_sum adds this up over a row's
    links, and n_best counts the links whose pair has the highest count of its A id.
    groups_sha256 is the digest of the written groups, '' without tokens. Repeated rows
    are documents of their own; null ids stay null. Other columns are not read.

    Alignments are written once under the shared work folder and read again for the
    counts. These are sent to the executors in blocks of ``broadcast_pairs``, each met by
    all links, so no id pair, however common, is gathered in one task."""
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    path = f"{work_dir(spark)}/alignment-{uuid.uuid4().hex}"
    found = with_alignment(rows, tokenizer, pieces).select("id", "aligned.*")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    found.select(
        F.monotonically_increasing_id().alias("row"), "id", "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256"), "links"
    ).write.parquet(path)
    kept = spark.read.parquet(path)
    links = kept.select("row", F.inline("links"))
    size_b = sentencepiece.SentencePieceProcessor(model_proto=pieces).get_piece_size()
    counts = pair_counts(links, size_b).checkpoint()
    blocks = max(1, -(-counts.count() // broadcast_pairs))
    block = F.pmod(F.xxhash64("pair"), F.lit(blocks))
    met = [links.join(F.broadcast(counts.where(block == i)), "pair") for i in range(blocks)]
    sums = reduce(DataFrame.unionByName, met).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    )
    none = F.lit(0).cast("long")
    return kept.drop("links").join(sums, "row", "left").select(
        F.col("id").alias(id_column),
        *("n_a", "n_b", "n_groups", "n_links"),
        F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"),
        "groups_sha256",
    )


def run_alignment(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and of a sentencepiece model align in all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    tokenizer = read_tokenizer(os.path.join(folder, "byte_bpe_50k.json"))
    return score_alignment(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer, pieces)
