"""Phrases whose words stand together more often than apart, from a word graph.

The graph is a weighted de Bruijn graph: an edge is a run of ``longest`` words and joins
its first ``longest - 1`` words to its last. Each task builds the graph of its texts and
writes it as paths: edges that always follow each other are one path, so a passage that
repeats is written once with its count. The paths then answer in three scans. The first two
count runs of words by short hashes and mark the frequent ones, first words and pairs, then
longer runs of such pairs; the graph is cut where a pair is too rare to stand in a phrase. The last
adds up what flows through each node that is left: a shorter phrase occurs as often as the
edges that leave it, plus the runs that end with it."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlens.llm.words import hash_words, mix
from grantlens.sources.fs import work_dir

#: Words in a graph; a task with more text builds further graphs.
GRAPH_WORDS = 1_500_000
#: Bytes of paths that are counted together before the counts are shuffled.
BLOCK_BYTES = 12_000_000
#: Bits of the map of frequent runs, whatever the size of the text. When it fills up,
#: more rare runs pass, which costs time but changes no result.
MAP_BITS = 1 << 26
#: Bits of a run's hash when runs are counted, few so that the counts are small.
KEY_BITS = 40
#: Bits that tell which keys are added up together: 1,024 shares, whatever the number of tasks.
SHARE_BITS = 10
#: Bits of a count beside its key.
FLOW_BITS = 64 - KEY_BITS
MOST_FLOW = (1 << FLOW_BITS) - 1
_A = np.uint64(0x9E3779B97F4A7C15)
#: Phrases whose counts a task adds up before it sends them.
HELD_PHRASES = 1_000_000
#: Most phrases sent to every executor for a join.
BROADCAST_PHRASES = 1_000_000

#: A-Z in lower case, tabs as spaces, and each mark that ends a piece as a stop.
_MARKS = bytes(46 if c in b".,;:!?\n\v\f\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))


def _numbered(values: np.ndarray) -> np.ndarray:
    """Equal values get equal numbers, from 0 on."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


class Graph:
    """Texts as word numbers, 0 standing between pieces."""

    def __init__(self):
        self.texts: list[bytes] = []

    def add(self, text: bytes) -> int:
        """Returns about how many words the text has."""
        self.texts.append(text.translate(_MARKS))
        return self.texts[-1].count(b" ") + self.texts[-1].count(b".") + 1

    def _words(self) -> tuple[pa.Array, np.ndarray]:
        """The different words, a stop being the first, and the number of each word in a row."""
        line = b".".join([b"", *self.texts, b""]).replace(b".", b" . ")
        words = pc.split_pattern(pa.array([line], pa.large_binary()), b" ").flatten()
        words = words.filter(pc.greater(pc.binary_length(words), 0)).dictionary_encode()
        return words.dictionary.cast(pa.binary()), words.indices.to_numpy().astype(np.int64)

    def paths(self, longest: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Text, number of edges and count of each path. An edge begins at each word;
        one near the end of a piece has the words that are left."""
        texts, words = self._words()
        words = np.concatenate([words, np.zeros(longest, np.int64)])
        at = np.flatnonzero(words)
        if not len(at):
            return pa.array([], pa.string()), at, at
        edge, inside = words[at], np.ones(len(at), bool)
        ends = at + 1
        for i in range(1, longest):
            following = words[at + i]
            inside &= following > 0
            ends += inside
            edge = _numbered(edge * len(texts) + np.where(inside, following, 0))
        counts = np.bincount(edge)
        first = np.zeros(len(counts), np.int64)
        first[edge[::-1]] = np.arange(len(at))[::-1]
        joined = np.diff(at) == 1
        after = np.append(np.where(joined, edge[1:], -1), -1)
        before = np.append(-1, np.where(joined, edge[:-1], -1))
        one_after, one_before = (self._always(edge, side, first) for side in (after, before))
        goes_on = (after >= 0) & one_after[edge]
        goes_on[:-1] &= one_before[edge[1:]]
        known = np.sort(first)  # each edge where it first occurs
        starts = np.append(True, ~goes_on[known[1:] - 1])
        lasts = np.append(np.flatnonzero(starts)[1:], len(known)) - 1
        heads, tails = known[starts], known[lasts]
        sizes = ends[tails] - at[heads]
        offsets = np.append(0, np.cumsum(sizes))
        places = np.arange(offsets[-1]) + np.repeat(at[heads] - offsets[:-1], sizes)
        held = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), texts.take(pa.array(words[places])))
        return pc.binary_join(held, b" ").cast(pa.string()), tails - heads + 1, counts[edge[heads]]

    @staticmethod
    def _always(edge: np.ndarray, neighbour: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Whether all occurrences of an edge have the same neighbour."""
        same = np.ones(len(first), bool)
        same[edge[neighbour != neighbour[first][edge]]] = False
        return same


def _graphs(longest: int, graph_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graphs: dict[str, Graph] = defaultdict(Graph)
        size = 0

        def written(lang: str) -> pa.RecordBatch:
            texts, edges, counts = graphs.pop(lang).paths(longest)
            langs = pa.array([lang] * len(texts), pa.string())
            return pa.RecordBatch.from_arrays([langs, texts, pa.array(edges), pa.array(counts)], ["lang", "words", "edges", "times"])

        for batch in batches:
            for text, lang in zip(batch[0], batch[1], strict=True):
                size += graphs[lang.as_py()].add(text.as_py() or b"")
                if size >= graph_words:
                    yield from [written(lang) for lang in list(graphs)]
                    size = 0
        yield from [written(lang) for lang in list(graphs)]

    return run


def word_paths(
    documents: DataFrame, longest: int = 4, text_column: str = "text", lang_column: str = "lang", graph_words: int = GRAPH_WORDS
) -> DataFrame:
    """(lang, words, edges, times): paths of the word graphs of ``documents``.

    The first ``edges`` words of a path each begin an edge, ``times`` times; an edge is
    that word and those behind it, up to ``longest``. Null languages are ``und``."""
    rows = documents.select(
        F.col(text_column).cast("binary").alias("text"), F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang")
    )
    return rows.mapInArrow(_graphs(longest, graph_words), "lang string, words string, edges long, times long")


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """The paths of each language, many batches at a time: all words in a row, the number
    of words and of edges of each path, and its count."""
    held, size = [], 0
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            size += batch.nbytes
        if held and (batch is None or size >= BLOCK_BYTES):
            table, held, size = pa.Table.from_batches(held).combine_chunks(), [], 0
            for lang in pc.unique(table["lang"]).to_pylist():
                own = table.filter(pc.equal(table["lang"], lang)).combine_chunks()
                words = pc.split_pattern(own["words"].combine_chunks(), " ")
                yield lang, words.flatten(), pc.list_value_length(words).to_numpy(), own["edges"].to_numpy(), own["times"].to_numpy()


def _begins_edge(sizes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Whether each word of the paths begins an edge."""
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return place < np.repeat(edges, sizes)


class Walk:
    """Runs of words along paths, longer by a word with each step. They don't go on over
    a pair of words that is missing in ``known``, a map of frequent runs."""

    def __init__(self, lang: str, words: pa.DictionaryArray, sizes, edges, times, known: np.ndarray | None):
        self.own = hash_words(words.dictionary)[words.indices.to_numpy()]
        self.known = known
        seed = hash_words(pa.array([lang]))[0]
        self.at = np.flatnonzero(_begins_edge(sizes, edges))
        self.flow = np.repeat(times, sizes)[self.at]
        self.keys = self.own[self.at] + seed
        self.goes_on = np.ones(len(self.own), bool)
        if known is not None:
            self.goes_on = self.frequent(self._longer(self.own + seed, np.roll(self.own, -1)))
        self.goes_on[np.cumsum(sizes) - 1] = False
        self.length = 1

    @staticmethod
    def _longer(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
        return mix(keys * _A + words) >> np.uint64(64 - KEY_BITS)

    def short_keys(self) -> np.ndarray:
        """``KEY_BITS`` of the key of each run, single words included."""
        return self.keys >> np.uint64(64 - KEY_BITS) if self.length == 1 else self.keys

    def frequent(self, keys: np.ndarray) -> np.ndarray:
        bits = keys % np.uint64(64 * len(self.known))
        return (self.known[bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1) > 0

    def step(self) -> np.ndarray:
        """Add a word; returns which runs went on."""
        on = self.goes_on[self.at + self.length - 1]
        self.at, self.flow = self.at[on], self.flow[on]
        self.keys = self._longer(self.keys[on], self.own[self.at + self.length])
        self.length += 1
        return on


def _sums(keys: np.ndarray, flow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different keys and the sum of what flows through each. Sorting both in one
    number is far faster than sorting places."""
    both = (keys << np.uint64(FLOW_BITS)) | flow.astype(np.uint64)
    both.sort()
    keys = both >> np.uint64(FLOW_BITS)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    if not len(starts):
        return keys, keys
    return keys[starts], np.add.reduceat(both & np.uint64(MOST_FLOW), starts)


def _count_runs(lengths: range, least: int, known: Broadcast | None):
    """Counts of runs, those of a share of the keys in one row: the low bits of the keys
    and the counts, as 32-bit numbers. A count of ``least`` says as much as a larger one."""
    low_bits = np.uint64(KEY_BITS - SHARE_BITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, *paths in _lines(batches):
            walk = Walk(lang, words.dictionary_encode(), *paths, known and known.value)
            walk.flow = np.minimum(walk.flow, least)
            for length in range(1, lengths[-1] + 1):
                if length > 1:
                    walk.step()
                if length in lengths:
                    keys, sums = _sums(walk.short_keys(), walk.flow)
                    shares, starts = np.unique(keys >> low_bits, return_index=True)
                    ends = pa.py_buffer((4 * np.append(starts, len(keys))).astype(np.int32))
                    numbers = (keys & ((np.uint64(1) << low_bits) - np.uint64(1)), np.minimum(sums, np.uint64(least)))
                    packed = [pa.Array.from_buffers(pa.binary(), len(shares), [None, ends, pa.py_buffer(n.astype(np.uint32))]) for n in numbers]
                    yield pa.RecordBatch.from_arrays([pa.array(shares.astype(np.int32)), *packed], ["share", "keys", "sums"])

    return run


def _add_up(least: int):
    """The keys of a share whose counts come to ``least`` or more."""

    def run(share: pa.Table) -> pa.Table:
        numbers = lambda column: np.frombuffer(b"".join(share[column].to_pylist()), np.uint32).astype(np.uint64)
        keys, sums = _sums(numbers("keys"), numbers("sums"))
        return pa.table({"key": keys[sums >= least].astype(np.int64) + (share["share"][0].as_py() << (KEY_BITS - SHARE_BITS))})

    return run


def _frequent_runs(paths: DataFrame, lengths: range, least: int, bits: int, known: Broadcast | None = None) -> Broadcast:
    """``known`` with the places of all frequent runs of these ``lengths`` set: a map of
    ``bits`` bits in 64-bit numbers."""
    least = min(least, MOST_FLOW)
    counts = paths.mapInArrow(_count_runs(lengths, least, known), "share int, keys binary, sums binary")
    frequent = counts.groupBy("share").applyInArrow(_add_up(least), "key long")
    place = F.col("key") % bits
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    marked = frequent.groupBy(F.floor(place / 64).alias("at")).agg(F.bit_or(bit).alias("marks"))
    found = marked.toArrow()  # bits / 64 rows at most
    packed = np.zeros(bits // 64, np.uint64) if known is None else known.value.copy()
    packed[found["at"].to_numpy()] |= found["marks"].to_numpy().view(np.uint64)
    return paths.sparkSession.sparkContext.broadcast(packed)


def _merged(tables: list[pa.Table]) -> pa.Table:
    """(share, phrase, f) of each different phrase, in this order."""
    sums = pa.concat_tables(tables).group_by(["share", "phrase"]).aggregate([("f", "sum")]).rename_columns({"f_sum": "f"})
    return sums.sort_by([("share", "ascending"), ("phrase", "ascending")]).combine_chunks()


def _packed(lang: str, sums: pa.Table) -> pa.RecordBatch:
    """One compressed row for each share: the bytes of its counts, lowest first, then its
    phrases in lines. No phrase holds a line break."""
    shares, starts = np.unique(sums["share"].to_numpy(), return_index=True)
    ends = np.append(starts, len(sums))
    lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), sums["phrase"].combine_chunks().cast(pa.string())), "\n")
    counts = sums["f"].to_numpy().astype(np.int64).view(np.uint8).reshape(-1, 8)
    rows = [counts[a:b].T.tobytes() + text.as_py().encode() for a, b, text in zip(ends, ends[1:], lines)]
    columns = [pa.array([lang] * len(rows), pa.string()), pa.array(shares, pa.int32()), pa.array(np.diff(ends), pa.int64())]
    columns += [pa.array([len(row) for row in rows], pa.int64()), pa.array([pa.compress(row, "zstd", asbytes=True) for row in rows], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["lang", "share", "n", "size", "packed"])


def _add_up_phrases(least: int):
    """(lang, phrase, f) of a share's phrases that occur ``least`` times or more, and ''."""

    def run(share: pa.Table) -> pa.Table:
        tables = []
        for n, size, packed in zip(*(share[c].to_pylist() for c in ("n", "size", "packed"))):
            row = pa.decompress(packed, size, "zstd", asbytes=True)
            counts = np.frombuffer(row, np.uint8, 8 * n).reshape(8, n).T.copy().view(np.int64).ravel()
            phrases = pc.split_pattern(pa.array([row[8 * n :]], pa.string()), "\n").flatten()
            tables.append(pa.table({"phrase": phrases, "f": counts}))
        sums = pa.concat_tables(tables).group_by("phrase").aggregate([("f", "sum")])
        sums = sums.filter(pc.or_(pc.greater_equal(sums["f_sum"], least), pc.equal(sums["phrase"], "")))
        return pa.table({"lang": pa.array([share["lang"][0].as_py()] * len(sums), pa.string()), "phrase": sums["phrase"], "f": sums["f_sum"]})

    return run


def _count_phrases(longest: int, known: Broadcast):
    """Counts of frequent phrases as packed rows. A task adds up its own counts first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[pa.Table]] = defaultdict(list)
        size = 0
        for lang, words, *paths in _lines(batches):
            for keys, phrases, n in flows(lang, words.dictionary_encode(), *paths):
                share = (keys >> np.uint64(KEY_BITS - SHARE_BITS)).astype(np.int32)
                held[lang].append(pa.table({"share": share, "phrase": phrases.cast(pa.string()), "f": n}))
                size += len(n)
            if size >= HELD_PHRASES:
                held = defaultdict(list, {lang: [_merged(tables)] for lang, tables in held.items()})
                size = sum(len(tables[0]) for tables in held.values())
                if size >= HELD_PHRASES // 2:
                    yield from [_packed(lang, tables[0]) for lang, tables in held.items()]
                    held, size = defaultdict(list), 0
        yield from [_packed(lang, _merged(tables)) for lang, tables in held.items()]

    def flows(lang: str, words: pa.DictionaryArray, *paths) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
        walk = Walk(lang, words, *paths, known.value)
        numbers, texts = words.indices.to_numpy(), words.dictionary
        yield np.zeros(1, np.uint64), pa.array([""]), walk.flow.sum(keepdims=True)
        # What flows through a node is the sum over the edges that leave it and the runs
        # that end there, whatever the length of its phrase.
        node, phrases = np.zeros(len(walk.at), np.int64), pa.array([""])
        while True:
            last = numbers[walk.at + walk.length - 1].astype(np.int64)
            following = _numbered(node * len(texts) + last)
            first = np.zeros(following.max(initial=-1) + 1, np.int64)
            first[following[::-1]] = np.arange(len(last))[::-1]
            word = texts.take(pa.array(last[first]))
            phrases = word if walk.length == 1 else pc.binary_join_element_wise(phrases.take(pa.array(node[first])), word, " ")
            keys = walk.short_keys()[first]
            shown = walk.frequent(keys)
            yield keys[shown], phrases.filter(pa.array(shown)), np.bincount(following, walk.flow, len(first)).astype(np.int64)[shown]
            if walk.length == longest:
                return
            node = following[walk.step()]

    return run


def phrase_counts(paths: DataFrame, least: int = 30, longest: int = 4, map_bits: int = MAP_BITS) -> DataFrame:
    """(lang, phrase, f): phrases of up to ``longest`` words that occur ``least`` times or
    more, and '' with the number of all words of a language."""
    known = _frequent_runs(paths, range(1, 3), least, map_bits)
    if longest > 2:
        known = _frequent_runs(paths, range(3, longest + 1), least, map_bits, known)
    flows = paths.mapInArrow(_count_phrases(longest, known), "lang string, share int, n long, size long, packed binary")
    return flows.groupBy("lang", "share").applyInArrow(_add_up_phrases(least), "lang string, phrase string, f long")


def _part(words: Column, start, length) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def score_phrases(counts: DataFrame, longest: int = 4, held_share: int = 80) -> DataFrame:
    """(lang, phrase, a, l, r, score) of the phrases of two words or more that stand for
    themselves, from a checkpointed frame of ``phrase_counts``.

    A cut divides a phrase into parts that occur l and r times; its score is the whole part
    of 2,000,000 a / (l + r), a million where the parts never occur apart. The cut of the
    lowest score counts, the first of equal ones. Phrases that occur inside a longer one in
    ``held_share`` percent of cases or more are left out."""
    small = counts.count() <= BROADCAST_PHRASES
    sized = lambda df: F.broadcast(df) if small else df
    words = F.split("phrase", " ")
    phrases = counts.where(F.col("phrase").contains(" ")).select("lang", "phrase", F.col("f").alias("a"), words.alias("words"))
    size = F.size("words")
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", _part(F.col("words"), 1, F.col("cut")).alias("left"), _part(F.col("words"), F.col("cut") + 1, size).alias("right")
    )
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(sized(counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(name))), ["lang", part])
    exact = F.expr("CAST(CAST(a AS DECIMAL(19, 0)) * 2000000 div (CAST(l AS DECIMAL(19, 0)) + r) AS LONG)")
    lowest = cuts.withColumn("score", exact).groupBy("lang", "phrase").agg(
        F.first("a").alias("a"), F.min(F.struct("score", "cut", "l", "r")).alias("cut")
    )
    inner = [(start, length) for length in range(2, longest) for start in range(1, longest - length + 2)]
    inside = F.filter(
        F.array(*[F.when(size >= start + length - 1, F.when(size > length, _part(F.col("words"), start, length))) for start, length in inner]),
        lambda part: part.isNotNull(),
    )
    held = phrases.select("lang", F.explode(inside).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    held = held.join(sized(counts), ["lang", "phrase"]).where(
        F.col("longer").cast("decimal(19,0)") * 100 >= F.col("f").cast("decimal(19,0)") * held_share
    )
    kept = lowest.join(held.select("lang", "phrase"), ["lang", "phrase"], "left_anti")
    return kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def top_phrases(documents: DataFrame, limit: int = 2000, least: int = 30, longest: int = 4, **options) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``limit`` best phrases of
    two to ``longest`` words that occur ``least`` times or more.

    A-Z count as a-z. Phrases don't reach over ``. , ; : ! ?`` or line breaks, nor from one
    row into the next. Null and empty texts have no words, null languages are ``und``,
    repeated rows count each time, and columns other than text and language are not read."""
    spark = documents.sparkSession
    path = f"{work_dir(spark)}/phrases-{uuid.uuid4().hex}"
    word_paths(documents, longest, **options).write.option("compression", "zstd").parquet(path)
    counts = phrase_counts(spark.read.parquet(path), least, longest).checkpoint()
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase"))
    ranked = score_phrases(counts, longest).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= limit)
    totals = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def run_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language in all documents."""
    return top_phrases(spark.read.parquet(f"{source_dir}/documents.parquet"))
