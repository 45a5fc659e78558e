"""Language-model scores from a hashed maximum-entropy model.

Every word belongs to a class: the most frequent words are classes of their own, the
others share one by their ending. A word's probability is that of its class given the
two classes before it, times that of the word in its class given the two words before.
The class model is a log-linear one over hashed features, the class before (an n-gram),
the one before that (a skip) and the pair. Its weights are found by gradient steps whose
terms the tasks compute from class counts of the whole training text.

In a class, two log-linear models are mixed: one has a feature for each pair of a word and
the hashed word before it, the other for each pair with the word before that. These features
grow with the text and may outgrow any one machine, so a shuffle brings all tokens of a
class together. Classes with many tokens are split by word, as often as their counts ask."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm.words import WordHashes, mix, split_words
from grantlens.sources.fs import work_dir

OWN, ENDINGS = 64, 64
CLASSES = OWN + ENDINGS
#: Rows of the hashed feature table; each holds a weight for every class.
FEATURES = 4096
STEPS = 10
#: Parts in which the tasks add up the features' sums; the counts they read are bounded.
SUM_PARTS = 4
#: Words that the frequent ones are picked from, at most.
HEAD_WORDS = 1 << 12
#: Training tokens of a class that are modelled together, about.
GROUP_TOKENS = 1 << 21
#: The token that ends each text.
END = 2**63 + 1


class TokenIds(WordHashes):
    """Word -> hash whose remainder by ENDINGS stands for the word's ending."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        ending = xxhash.xxh3_64_intdigest(word[-2:]) % ENDINGS
        value = self[word] = xxhash.xxh3_64_intdigest(word) // ENDINGS * ENDINGS + ending
        return value

    def tokens(self, text: bytes | None) -> np.ndarray:
        return np.append(self.of(split_words(text)), np.uint64(END))


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over the tokens of a column ``text`` of bytes, ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = TokenIds()
        for batch in batches:
            tokens = [ids.tokens(t) for t in batch["text"].to_pylist()]
            words, counts = np.unique(np.concatenate(tokens), return_counts=True) if tokens else (np.zeros(0, np.uint64), np.zeros(0, int))
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """The frequent words with their counts, and the other classes with their totals and
    the number of groups that each is split into."""

    def __init__(self, counts: DataFrame, head_words: int):
        sizes = counts.groupBy(F.floor(F.log2("n")).alias("power")).agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("n")).collect()
        self.total, self.distinct = sum(r.n for r in sizes), sum(r.words for r in sizes)
        held, least = 0, 0
        for r in sorted(sizes, key=lambda r: -r.power):
            held += r.words
            if held > head_words:
                least = 2 ** (r.power + 1)
                break
        head = counts.where(F.col("n") >= least).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
        words, n = head["word"].to_numpy().view(np.uint64)[:OWN], head["n"].to_numpy().astype(np.int64)[:OWN]
        order = np.argsort(words)
        self.own, self.n = words[order], n[order]
        rest = counts.where(~F.col("word").isin(self.own.view(np.int64).tolist())) if len(self.own) else counts
        shares = rest.groupBy(F.pmod("word", F.lit(ENDINGS)).alias("c")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect()
        self.size, self.splits = np.full(ENDINGS, 0.5), np.ones(ENDINGS, np.uint64)
        for r in shares:
            self.splits[r.c] = 1 + r.n // GROUP_TOKENS
            self.size[r.c] = r.n + 0.5 * (r.v + int(self.splits[r.c]))

    def classes(self, tokens: np.ndarray) -> np.ndarray:
        result = OWN + (tokens % np.uint64(ENDINGS)).astype(np.int64)
        if len(self.own):
            at = np.minimum(np.searchsorted(self.own, tokens), len(self.own) - 1)
            result = np.where(self.own[at] == tokens, at, result)
        return result

    def contexts(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Classes, and the code of each with the two before it; texts start after an end."""
        own = self.classes(np.concatenate(([END, END], tokens)).astype(np.uint64))
        return own[2:], (own[:-2] * CLASSES + own[1:-1]) * CLASSES + own[2:]

    def groups(self, tokens: np.ndarray) -> np.ndarray:
        ending = tokens % np.uint64(ENDINGS)
        return (mix(tokens) % self.splits[ending.astype(np.int64)] * np.uint64(ENDINGS) + ending).astype(np.int64)


def _feature_rows(contexts: np.ndarray) -> np.ndarray:
    """Rows of the feature table for each context: any, last class, skip, pair."""
    two, one = contexts // CLASSES, contexts % CLASSES
    pair = 1 + 2 * CLASSES + (mix(contexts.astype(np.uint64)) % np.uint64(FEATURES - 1 - 2 * CLASSES)).astype(np.int64)
    return np.stack([np.zeros_like(one), 1 + one, 1 + CLASSES + two, pair], 1)


def _scores(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Summed weights of each context's features, added up without a copy for each feature."""
    scores = np.zeros((len(rows), weights.shape[1]))
    for column in rows.T:
        scores += weights[column]
    return scores


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(1, keepdims=True)
    scores -= np.log(np.exp(scores).sum(1, keepdims=True))
    return scores


def train_classes(texts: DataFrame, vocabulary: Vocabulary, steps: int = STEPS) -> np.ndarray:
    """log10 P(class | two classes before) for every context."""
    spark = texts.sparkSession
    sent = spark.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, counts = TokenIds(), np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            tokens = [sent.value.contexts(ids.tokens(text))[1] for text in batch["text"].to_pylist()]
            counts += np.bincount(np.concatenate(tokens), minlength=len(counts)) if tokens else 0
        codes = counts.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts[codes])], ["code", "n"])

    counted = texts.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    # However many partitions hold the contexts, their sums reach the driver in a few parts.
    counted = counted.repartition(SUM_PARTS, F.floor(F.col("code") / CLASSES)).checkpoint().coalesce(SUM_PARTS)

    def terms(weights) -> tuple[np.ndarray, np.ndarray]:
        """Observed and expected sums of every weight's feature."""
        now = spark.sparkContext.broadcast(weights)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((2, FEATURES, CLASSES))
            seen = np.zeros(CLASSES**3)
            for batch in batches:
                seen[batch["code"].to_numpy()] = batch["n"].to_numpy()
            seen = seen.reshape(-1, CLASSES)
            contexts = seen.sum(1).nonzero()[0]
            rows = _feature_rows(contexts)
            share = np.exp(_log_softmax(_scores(now.value, rows)))
            for column in rows.T:
                np.add.at(sums[0], column, seen[contexts])
                np.add.at(sums[1], column, share * seen[contexts].sum(1, keepdims=True))
            used = sums[1].sum(1).nonzero()[0]
            part = sums[:, used].astype(np.float32).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([used.tobytes()]), pa.array([part])], ["used", "sums"])

        total = np.zeros((2, FEATURES, CLASSES))
        for r in counted.mapInArrow(run, "used binary, sums binary").collect():
            used = np.frombuffer(r.used, np.int64)
            total[:, used] += np.frombuffer(r.sums, np.float32).reshape(2, len(used), CLASSES)
        now.unpersist()
        return total

    weights = np.zeros((FEATURES, CLASSES))
    for _ in range(steps):
        observed, expected = terms(weights)
        weights += 0.5 * np.log((observed + 0.1) / (expected + 0.1))  # the gradient's sign, scaled for each weight
    return (_log_softmax(_scores(weights, _feature_rows(np.arange(CLASSES**2)))) / np.log(10)).ravel()


def pair_model(before: np.ndarray, words: np.ndarray, trained: np.ndarray, prior: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(word | hashed word before) of every token, and the share that the word before
    leaves to words not seen after it.

    The model is the prior times exp(weight of the pair), normalised for each word before.
    Pairs not seen in training weigh nothing. The weights that give every other pair its
    count less a discount have a closed form, so no steps are needed."""
    pairs, at = np.unique(before.astype(np.uint64) << np.uint64(32) | words.astype(np.uint64), return_inverse=True)
    n = np.bincount(at, trained)
    _, start, of = np.unique(pairs >> np.uint64(32), return_index=True, return_inverse=True)
    seen, prior = n > 0, prior[(pairs & np.uint64(2**32 - 1)).astype(np.int64)]
    once, twice = (n == 1).sum(), (n == 2).sum()
    discount = (once + 1) / (once + 2 * twice + 2)
    total = np.maximum(np.add.reduceat(n, start), 1)
    kinds = np.add.reduceat(seen.astype(float), start)
    left = np.where(kinds > 0, discount * kinds / total, 1)
    scale = left / (1 - np.add.reduceat(prior * seen, start))
    found = np.where(seen, (n - discount) / total[of], prior * scale[of])
    return found[at], left[of][at]


def _pack(*columns: np.ndarray) -> bytes:
    return pa.compress(b"".join(c.tobytes() for c in columns), codec="zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> list[np.ndarray]:
    """Words, the hashed words before them and before those, and twice the text's number
    in its part, plus one in training texts."""
    data, at, columns = pa.decompress(packed, 18 * n, codec="zstd", asbytes=True), 0, []
    for kind in ("u8", "u4", "u4", "u2"):
        columns.append(np.frombuffer(data, kind, n, at))
        at += columns[-1].nbytes
    return columns


SUMS = ["row", "id", "tokens", "known", "base", "score"]


def score_group(table: pa.Table) -> pa.Table:
    """Sums for each text over its words of one group; rows of texts pass through."""
    if table["group"][0].as_py() < 0:
        return table.select(SUMS)
    parts = [_unpack(packed, n) for packed, n in zip(table["packed"].to_pylist(), table["tokens"].to_pylist(), strict=True)]
    words, one, two, texts = map(np.concatenate, zip(*parts, strict=True))
    rows = np.repeat(table["row"].to_numpy(), [len(p[0]) for p in parts]) + (texts >> 1)
    trained = texts & 1
    distinct, words = np.unique(words, return_inverse=True)
    n = np.bincount(words, trained, len(distinct))
    size = n.sum() + 0.5 * ((n > 0).sum() + 1)
    (near, near_left), (far, far_left) = (pair_model(before, words, trained, (n + 0.5) / size) for before in (one, two))
    near_share, far_share = 1.01 - near_left, 1.01 - far_left  # words before that tell more count for more
    score = np.log10((near_share * near + far_share * far) / (near_share + far_share) * size)
    rows, at = np.unique(rows, return_inverse=True)
    sums = [np.bincount(at, values) for values in ((n > 0)[words], np.log10(n + 0.5)[words], score)]
    none = pa.nulls(len(rows), table.schema.field("id").type)
    return pa.table([pa.array(rows), none, pa.array(np.zeros(len(rows), np.int64)), pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:])], SUMS)


def score_texts(documents: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text", head_words: int = HEAD_WORDS) -> DataFrame:
    """Scores of every row under models of the rows where ``training`` holds:
    id_column, n_tokens, n_known, train_tokens, base_score (add-half word frequencies)
    and score (the maximum-entropy model), both as log10 probabilities.

    Null texts count as empty, which have an end only. Repeated rows are scored each.
    Other columns are not read."""
    work_dir(documents.sparkSession)
    training = F.coalesce(training, F.lit(False))
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"), training.alias("training"))
    texts = rows.where("training")
    counts = count_words(texts).checkpoint()
    vocabulary = Vocabulary(counts, head_words)
    model = train_classes(texts, vocabulary)
    sent = documents.sparkSession.sparkContext.broadcast((vocabulary, model))
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, model = sent.value
        ids, row = TokenIds(), TaskContext.get().partitionId() << 40
        logs, sizes = np.log10(known.n + 0.5), np.log10(known.size)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part, columns, tails = batch.slice(start, 1000), [], []
                for i, (text, trained) in enumerate(zip(part["text"].to_pylist(), part["training"].to_pylist(), strict=True)):
                    tokens = ids.tokens(text)
                    own, contexts = known.contexts(tokens)
                    mixed = own >= OWN
                    frequent = own[~mixed]
                    score = model[contexts].sum() - sizes[own[mixed] - OWN].sum()
                    columns.append((row + i, len(tokens), len(frequent), logs[frequent].sum(), score))
                    before = (np.concatenate(([END, END], tokens[:-1])).astype(np.uint64) >> np.uint64(20)).astype("u4")
                    tails.append((tokens[mixed], before[1:][mixed], before[:-1][mixed], np.full(mixed.sum(), 2 * i + trained, "u2")))
                main = np.array(columns, "i8,i8,i8,f8,f8")
                tail = [np.concatenate(c) for c in zip(*tails, strict=True)]
                groups = known.groups(tail[0])
                order = np.lexsort((tail[0], groups))
                tail = [c[order] for c in tail]
                found, first, n = np.unique(groups[order], return_index=True, return_counts=True)
                packed = [_pack(*[c[a : a + k] for c in tail]) for a, k in zip(first, n, strict=True)]
                pad = lambda values, more: pa.array(np.concatenate((values, more)))
                none = np.zeros(len(found))
                yield pa.RecordBatch.from_arrays(
                    [
                        pad(np.full(len(main), -1 - row), found),
                        pad(main["f0"], np.full(len(found), row)),
                        pa.concat_arrays([part["id"], pa.nulls(len(found), part["id"].type)]),
                        pad(main["f1"], n),
                        pad(main["f2"], none.astype(np.int64)),
                        pad(main["f3"], none),
                        pad(main["f4"], none),
                        pa.array([None] * len(main) + packed, pa.binary()),
                    ],
                    ["group", *SUMS, "packed"],
                )
                row += len(main)

    kind = f"row long, id {id_type}, tokens long, known long, base double, score double"
    parts = rows.mapInArrow(run, f"group long, {kind}, packed binary")
    found = parts.groupBy("group").applyInArrow(score_group, kind).groupBy("row").agg(
        F.max("id").alias(id_column), *[F.sum(c).alias(name) for c, name in (("tokens", "n_tokens"), ("known", "n_known"), ("base", "base"), ("score", "score"))]
    )
    all_words = float(np.log10(vocabulary.total + 0.5 * (vocabulary.distinct + 1)))
    return found.select(
        id_column,
        "n_tokens",
        "n_known",
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * all_words).alias("base_score"),
        "score",
    )


def run_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents; a fifth of them, by id, is held out from learning."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = lambda: F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    found = score_texts(documents, ~held_out())
    return found.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
