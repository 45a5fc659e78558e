"""Near-duplicate documents: similarity sketches, banding, exact verification.

Each document becomes its set of word shingles. A fast similarity sketch fills a
fixed number of coordinates from that set: in every round each shingle falls into
a hashed bin with a hashed value, a bin keeps the smallest value of the first
round that reaches it, and after as many rounds as bins the shingles visit the
remaining bins in turn, so that all coordinates fill. Two sketches agree in a
coordinate with a probability equal to the Jaccard similarity. Documents that
agree in all rows of a band are candidates, and every link is confirmed on the
full shingle sets.

Documents with equal sets are one class. Within a band's bucket each class is
compared with the bucket's most central class, and only classes that this leaves
in another component are compared with the rest, in blocks of bounded size, so a
large group of copies never turns into a row for each pair."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm.bounded import keep_ids
from grantlens.llm.words import WordHashes, mix, shingles, split_words
from grantlens.operators.graph import connected_components
from grantlens.sources.fs import work_dir

#: 34 bands of 5 coordinates miss a pair of similarity 0.8 once in a million.
BANDS, ROWS = 34, 5
#: Shingles on either side of a block of comparisons.
BLOCK_ITEMS = 1_000_000


def similarity_sketch(items: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` coordinates of a non-empty set of 64-bit hashes."""
    out, filled = np.zeros(size, np.uint64), np.zeros(size, bool)
    edges = (np.arange(size, dtype=np.float64) * (2.0**64 / size)).astype(np.uint64)
    for turn in range(2 * size):
        values = mix(items + np.uint64((turn + 1) * 0xA0761D6478BD642F % 2**64))
        if turn >= size:
            if not filled[turn - size]:
                out[turn - size] = values.min()
            continue
        values.sort()
        first = np.searchsorted(values, edges)
        new = (np.append(first[1:], len(values)) > first) & ~filled
        out[new] = values[first[new]]
        filled |= new
        if filled.all():
            break
    return out


def band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of the sketch."""
    total = np.arange(1, bands + 1, dtype=np.uint64)
    for column in sketch.reshape(bands, -1).T:
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + column)
    return total


def _sketches(shingle: int, bands: int, rows: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            counts, keys, found = [], [], []
            for text in batch[1]:
                items = shingles(hashes.of(split_words(text.as_py())), shingle)
                counts.append(len(items))
                keys.append(xxhash.xxh3_128_digest(items.tobytes()) if len(items) else None)
                found.append(band_keys(similarity_sketch(items, bands * rows), bands).view(np.int64) if len(items) else None)
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(found, pa.list_(pa.int64()))],
                ["id", "n_shingles", "set_key", "bands"],
            )

    return run


def _shingle_sets(shingle: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [shingles(hashes.of(split_words(t)), shingle).view(np.int64) for t in part[1].to_pylist()]
                yield pa.RecordBatch.from_arrays([part[0], pa.array(sets, pa.list_(pa.int64()))], ["id", "items"])

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs (src, dst) whose similarity is ``threshold`` hundredths or more."""
    both = pairs.join(sets.select(F.col("id").alias("src"), F.col("items").alias("a")), "src").join(
        sets.select(F.col("id").alias("dst"), F.col("items").alias("b")), "dst"
    )
    shared = F.size(F.array_intersect("a", "b")).cast("long")
    return both.where(100 * shared >= threshold * (F.size("a") + F.size("b") - shared)).select("src", "dst")


def _block_links(threshold: int) -> Callable[[pa.Table], pa.Table]:
    """Links of a block's ``apart`` rows with its other rows, one for each other
    component, which is enough to join them."""

    def run(block: pa.Table) -> pa.Table:
        apart = block["apart"].to_numpy()
        items = block["items"].combine_chunks()
        starts = items.offsets.to_numpy()[:-1] - items.offsets[0].as_py()
        sizes = np.diff(items.offsets.to_numpy())
        values, codes = np.unique(items.flatten().to_numpy(), return_inverse=True)
        component, links = np.unique(block["component"].to_numpy(zero_copy_only=False), return_inverse=True)[1], []
        for i in np.flatnonzero(apart):
            own = np.zeros(len(values), bool)
            own[codes[starts[i] : starts[i] + sizes[i]]] = True
            shared = np.add.reduceat(own[codes], starts, dtype=np.int64)
            near = 100 * shared >= threshold * (sizes + sizes[i] - shared)
            others = np.flatnonzero(near & ~apart & (component != component[i]))
            links += [(i, j) for j in others[np.unique(component[others], return_index=True)[1]]]
        ids, pairs = block["id"], np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"src": ids.take(pairs[:, 0]), "dst": ids.take(pairs[:, 1])})

    return run


def _links_apart(stars: DataFrame, groups: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Links between classes that share a leader but not yet a component.

    Classes outside their leader's component are compared with all classes of that
    leader, in blocks of bounded size, each a task's group of its own."""
    placed = stars.join(groups, "id").join(
        groups.select(F.col("id").alias("leader"), F.col("component").alias("main")), "leader"
    )
    placed = placed.withColumn("apart", F.col("component") != F.col("main"))
    placed = placed.join(sets.select("id", F.size("items").alias("n")), "id")
    blocks = placed.groupBy("leader").agg(
        F.ceil(F.sum(F.when(F.col("apart"), F.col("n"))) / BLOCK_ITEMS).alias("a_blocks"),
        F.ceil(F.sum("n") / BLOCK_ITEMS).alias("b_blocks"),
    )
    dealt = placed.join(blocks.where("a_blocks IS NOT NULL"), "leader").select("leader", "id", "component", "apart", "a_blocks", "b_blocks")
    all_of = lambda blocks: F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)
    one_of = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks))
    tested = dealt.where("apart").withColumn("a", one_of("a_blocks")).withColumn("b", F.explode(all_of("b_blocks")))
    others = dealt.withColumn("apart", F.lit(False)).withColumn("b", one_of("b_blocks"))
    others = others.withColumn("a", F.explode(all_of("a_blocks"))).select(tested.columns)
    rows = tested.unionByName(others).join(sets, "id").select("leader", "a", "b", "id", "component", "apart", "items")
    kind = sets.schema["id"].dataType.simpleString()
    return rows.groupBy("leader", "a", "b").applyInArrow(_block_links(threshold), f"src {kind}, dst {kind}").distinct()


def near_duplicates(
    documents: DataFrame,
    shingle: int = 5,
    threshold: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """(id_column, n_shingles, component_id, kept) for every row of ``documents``.

    Rows are linked when the Jaccard similarity of their shingle sets is at least
    ``threshold`` hundredths; ``component_id`` is the smallest id reachable over
    links and ``kept`` marks the row that bears it. Null, empty and blank texts
    have no shingles and are linked with nothing. Rows with a null id are kept and
    have a null component. Rows that repeat an id are kept or dropped together.
    Other columns are not read."""
    work_dir(documents.sparkSession)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    known = texts.mapInArrow(
        _sketches(shingle, bands, rows), f"id {id_type}, n_shingles long, set_key binary, bands array<long>"
    ).checkpoint()
    classes = (
        known.where("set_key IS NOT NULL AND id IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min(F.struct("id", "bands")).alias("first"))
        .select("set_key", "first.id", "first.bands")
    )
    members = classes.select("id", F.explode("bands").alias("bucket")).repartition("bucket")
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = members.join(sizes, "bucket").checkpoint()
    near = shared.select("id").distinct().checkpoint()
    sets = keep_ids(texts, near, "id").mapInArrow(_shingle_sets(shingle), f"id {id_type}, items array<long>")
    sets = sets.dropDuplicates(["id"]).checkpoint()
    central = shared.groupBy("id").agg(F.sum("size").alias("weight"))
    shared = shared.select("id", "bucket").join(central, "id")
    leaders = shared.groupBy("bucket").agg(F.max_by("id", F.struct("weight", "id")).alias("leader"))
    stars = shared.join(leaders, "bucket").select("id", "leader").distinct().checkpoint()
    compared = stars.where("id != leader").select(F.col("id").alias("src"), F.col("leader").alias("dst"))
    groups = connected_components(near, _confirmed(compared, sets, threshold)).checkpoint()
    late = _links_apart(stars, groups, sets, threshold)
    ends = [groups.select(F.col("id").alias(end), F.col("component").alias(f"{end}_group")) for end in ("src", "dst")]
    links = reduce(lambda a, b: a.join(b, b.columns[0]), ends, late)
    joined = connected_components(
        groups.select(F.col("component").alias("id")),
        links.select(F.col("src_group").alias("src"), F.col("dst_group").alias("dst")),
    )
    final = groups.join(joined.select(F.col("id").alias("component"), F.col("component").alias("final")), "component")
    labels = classes.select("set_key", "id").join(final.select("id", "final"), "id", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("final", "first_id", "id"))
    return (
        known.select("id", "n_shingles", "set_key")
        .join(labels.select("set_key", F.col("id").alias("first_id"), "final"), "set_key", "left")
        .select("id", "n_shingles", component.alias("component_id"))
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            "component_id",
            F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """``documents`` with one row left of each group of near duplicates, all
    columns as they were."""
    found = near_duplicates(documents, id_column=id_column, **options)
    dropped = found.where("NOT kept").select(id_column).checkpoint()
    return keep_ids(documents, dropped, id_column, drop=True)


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity 0.85."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"), shingle=3, threshold=85)
