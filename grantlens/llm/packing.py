"""Pack tokenised documents into fixed windows by sum-of-squares placement.

Each task keeps a level array: how many partially filled windows stand at each
fill level. A document goes to the level, or into a new window, that leaves the
sum of the squared counts smallest, which keeps all levels rare and so a fitting
gap likely. Documents longer than a window first fill whole windows. When too many
windows stand open, and at the end of a task, the gaps of the fullest are filled with
documents of the emptiest, which alone are cut, so a task pads one window at most."""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm.tokens import ByteEncoder, TokenizerFile, read_tokenizer

WINDOW = 2048
#: Open windows of a task; their token ids are held in memory.
MOST_OPEN = 4096
END_ID = 1

Piece = tuple[int, int, np.ndarray]  # document's number in the batch store, first token, ids


class WindowPacker:
    """Places pieces online; ``closed`` holds finished windows, each a list of pieces."""

    def __init__(self, window: int = WINDOW, most_open: int = MOST_OPEN):
        self.window, self.most_open = window, most_open
        self.counts = np.zeros(window + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(window)]
        self.closed: list[list[Piece]] = []

    def add(self, doc, ids: np.ndarray) -> None:
        whole = len(ids) // self.window * self.window
        self.closed += [[(doc, at, ids[at : at + self.window])] for at in range(0, whole, self.window)]
        if whole < len(ids):
            self._place((doc, whole, ids[whole:].copy()))  # a view would keep all of a long document
        if self.counts.sum() > self.most_open:
            self.level()

    def _place(self, piece: Piece) -> None:
        size = len(piece[2])
        leaves = self.counts[: self.window - size + 1]
        cost = np.where(leaves > 0, 1 - 2 * leaves, self.window**2)
        cost[0] = 0
        cost[:-1] += 2 * self.counts[size : self.window] + 1
        level = len(cost) - 1 - int(np.argmin(cost[::-1]))
        pieces = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        pieces.append(piece)
        self._stand(pieces, level + size)

    def _stand(self, pieces: list[Piece], level: int) -> None:
        if level == self.window:
            self.closed.append(pieces)
        else:
            self.open[level].append(pieces)
            self.counts[level] += 1

    def level(self) -> None:
        """Fill the fullest open windows from the emptiest; one window stays open."""
        left = deque((filled, pieces) for filled in range(self.window - 1, 0, -1) for pieces in self.open[filled])
        self.counts[:] = 0
        self.open = [[] for _ in range(self.window)]
        spare: list[Piece] = []
        while left:
            filled, pieces = left.popleft()
            while filled < self.window and (spare or left):
                spare = spare or left.pop()[1]
                doc, start, ids = spare.pop()
                part, rest = ids[: self.window - filled], ids[self.window - filled :]
                pieces.append((doc, start, part))
                filled += len(part)
                if len(rest):
                    spare.append((doc, start + len(part), rest))
            self._stand(pieces, filled)
        if spare:
            self._stand(spare, sum(len(ids) for *_, ids in spare))

    def finish(self) -> None:
        self.level()
        self.closed += [pieces for level in self.open for pieces in level]


def pack_documents(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    window: int = WINDOW,
    end_id: int = END_ID,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row for each piece: id_column, start (the document's tokens before it),
    length, doc_tokens, sequence_id, offset (in the sequence) and token_ids
    (unsigned 32-bit little-endian).

    A document is its tokens by ``tokenizer``, a byte-level BPE, then ``end_id``; null and empty texts
    are ``end_id`` alone. Special tokens spelled out in a text count as one token each,
    as tokenizers read them by default. Repeated rows are documents of their own. Other columns
    are not read."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sent = rows.sparkSession.sparkContext.broadcast(tokenizer)
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(sent.value)
        packer, sequence = WindowPacker(window), TaskContext.get().partitionId() << 40
        id_arrow = None

        def closed() -> pa.RecordBatch:
            nonlocal sequence
            columns = [[] for _ in range(7)]
            for pieces in packer.closed:
                offset = 0
                for (doc, tokens), start, ids in pieces:
                    for column, value in zip(columns, (doc, start, len(ids), tokens, sequence, offset, ids.tobytes()), strict=True):
                        column.append(value)
                    offset += len(ids)
                sequence += 1
            packer.closed = []
            types = [id_arrow, *[pa.int64()] * 5, pa.binary()]
            names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            id_arrow = batch.schema.field(0).type
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                for doc, text in zip(part[0].to_pylist(), part[1], strict=True):
                    ids = np.array([*encoder.encode(text.as_py() or ""), end_id], "<u4")
                    packer.add((doc, len(ids)), ids)
                yield closed()
        packer.finish()
        if packer.closed:
            yield closed()

    schema = f"id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def run_packing(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents in windows of 2048 tokens, with a checksum of their ids."""
    tokenizer = read_tokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer)
    return packed.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
