"""Language identification by interpolated Kneser-Ney character models.

Each language has a model of runs of four letters, kept in sorted arrays of packed
runs. A text takes the language whose model gives it the lowest cross-entropy per
character. Texts set aside from training calibrate the confidence and the limit
beyond which a text is like none of the languages."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm.bounded import draw

ORDER = 4
DISCOUNT = 0.75
#: Characters that an unseen one is taken to be drawn from.
ALPHABET = 1000
#: Labelled texts of a language that its model is learned from (in expectation).
MOST_TEXTS = 2500
#: Texts that a language keeps for its model before others are set aside.
LEAST_TEXTS = 10
UNKNOWN = "und"


def _is_letter(c: str) -> bool:
    """Letters, and the marks that some scripts write vowels with, up to the last plane with letters."""
    return c < "\U00032400" and unicodedata.category(c)[0] in "LM"


# A pattern finds characters of the first plane in a table, but compares others with each
# of its entries in turn. So those of further planes are looked up one by one instead.
_FAR = re.compile("[\U00010000-\U0010ffff]")
_OTHER = re.compile(f"[^{''.join(filter(_is_letter, map(chr, range(0x10000))))}\U00010000-\U0010ffff]+")


def letter_runs(text: str | None) -> np.ndarray:
    """All runs of four characters, packed into 64 bits; none without letters."""
    clean = _FAR.sub(lambda c: c[0] if _is_letter(c[0]) else " ", (text or "").lower())
    clean = _OTHER.sub(" ", clean).strip()
    if not any(map(str.isalpha, clean)):
        return np.zeros(0, np.uint64)
    codes = np.frombuffer(f"   {clean} ".encode("utf-16-le"), "<u2").astype(np.uint64)
    runs = codes[: len(codes) - ORDER + 1]
    for i in range(1, ORDER):
        runs = (runs << np.uint64(16)) | codes[i : len(codes) - ORDER + 1 + i]
    return runs


@dataclass
class Level:
    """Counts of runs of one length, and of their contexts; all arrays are sorted."""

    runs: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray = field(init=False)
    totals: np.ndarray = field(init=False)
    kinds: np.ndarray = field(init=False)

    def __post_init__(self):
        self.contexts, at, self.kinds = np.unique(self.runs >> np.uint64(16), return_index=True, return_counts=True)
        self.totals = np.add.reduceat(self.counts, at)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def levels_of(runs: np.ndarray, counts: np.ndarray) -> list[Level]:
    """From the longest runs' counts down; shorter runs count their distinct left neighbours."""
    levels = [Level(runs, counts)]
    for length in range(ORDER - 1, 0, -1):
        levels.append(Level(*np.unique(levels[-1].runs & np.uint64(2 ** (16 * length) - 1), return_counts=True)))
    return levels


def probability(levels: list[Level], runs: np.ndarray) -> np.ndarray:
    """P(last character | those before it)."""
    result = np.full(len(runs), 1 / ALPHABET)
    for length, level in zip(range(1, ORDER + 1), reversed(levels), strict=True):
        own = runs & np.uint64(2 ** (16 * length) - 1)
        (run, seen), (context, known) = _find(level.runs, own), _find(level.contexts, own >> np.uint64(16))
        count = np.where(seen, level.counts[run] - DISCOUNT, 0)
        mixed = (count + DISCOUNT * level.kinds[context] * result) / level.totals[context]
        result = np.where(known, mixed, result)
    return result


class LanguageModels:
    """Models of several languages; ``runs`` holds every run that any has seen."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(counts)
        self.levels = [levels_of(*counts[language]) for language in self.languages]
        self.runs = np.unique(np.concatenate([levels[0].runs for levels in self.levels])) if counts else np.zeros(0, np.uint64)
        self.bits = self._bits(self.runs)
        self.scale, self.limits = 1.0, np.full(len(self.languages), np.inf)

    def _bits(self, runs: np.ndarray) -> np.ndarray:
        columns = [-np.log2(probability(levels, runs)) for levels in self.levels]
        return np.stack(columns, 1).astype(np.float32) if columns else np.zeros((len(runs), 0), np.float32)

    def entropies(self, text: str | None) -> np.ndarray | None:
        """Bits per character under each language; None without letters or languages."""
        runs = letter_runs(text)
        if not len(runs) or not self.languages:
            return None
        at, seen = _find(self.runs, runs)
        total = self.bits[at[seen]].sum(0, dtype=np.float64) + self._bits(runs[~seen]).sum(0, dtype=np.float64)
        return total / len(runs)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence, and whether the text is like that language at all."""
        bits = self.entropies(text)
        if bits is None:
            return UNKNOWN, 0.0, False
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(self.scale * (bits[best] - bits)).sum()), bool(bits[best] <= self.limits[best])

    def calibrate(self, rows: list[tuple[str, np.ndarray]]) -> None:
        """Fit the scale to labelled cross-entropies; accept 99.5 % of each language."""
        rows = [(self.languages.index(language), bits) for language, bits in rows if language in self.languages]
        if not rows:
            return
        own, bits = np.array([o for o, _ in rows]), np.array([b for _, b in rows])
        ahead = bits[np.arange(len(own)), own][:, None] - bits
        self.scale = min((float(s) for s in 2.0 ** np.arange(-2, 7)), key=lambda s: np.log2(np.exp2(np.minimum(s * ahead, 500)).sum(1)).mean())
        for i in range(len(self.languages)):
            if (own == i).any():
                self.limits[i] = np.quantile(bits[own == i, i], 0.995) * 1.05


def train_languages(labelled: DataFrame, most_texts: int = MOST_TEXTS) -> LanguageModels:
    """Models from rows of id, text and lang, none of them null. A hash of the id
    picks about ``most_texts`` of each language; a tenth of them calibrates, unless
    that leaves fewer than LEAST_TEXTS to learn from."""
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModels({})
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, most_texts / n))])
    sample = labelled.withColumn("place", draw("id") / shares[F.col("lang")]).where("place < 1")
    kept = sample.groupBy("lang").agg(F.count_if(F.col("place") < 0.9).alias("n")).collect()
    aside = (F.col("place") >= 0.9) & F.col("lang").isin([r.lang for r in kept if r.n >= LEAST_TEXTS])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                by.setdefault(lang, []).append(letter_runs(text))
            for lang, runs in by.items():
                found, counts = np.unique(np.concatenate(runs), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(counts)], ["lang", "run", "n"])

    counted = sample.where(~aside).select("lang", "text").mapInArrow(count, "lang string, run long, n long")
    table = counted.groupBy("lang", "run").agg(F.sum("n").alias("n")).toPandas()
    models = {}
    for lang, part in table.groupby("lang"):
        runs = part["run"].to_numpy().view(np.uint64)
        order = np.argsort(runs)
        models[lang] = runs[order], part["n"].to_numpy()[order]
    trained = LanguageModels(models)
    sent = labelled.sparkSession.sparkContext.broadcast(trained)

    @F.arrow_udf("array<double>")
    def entropies(texts: pa.Array) -> pa.Array:
        return pa.array([sent.value.entropies(t) for t in texts.to_pylist()], pa.list_(pa.float64()))

    measured = sample.where(aside).select("lang", entropies("text").alias("bits")).collect()
    trained.calibrate([(r.lang, np.array(r.bits)) for r in measured if r.bits])
    return trained


def predicted_language(models: LanguageModels, text: Column, spark: SparkSession) -> Column:
    """struct<language, confidence, accepted>; null texts and texts without letters
    are ``und``."""
    sent = spark.sparkContext.broadcast(models)
    kind = pa.struct([("language", pa.string()), ("confidence", pa.float64()), ("accepted", pa.bool_())])

    @F.arrow_udf("struct<language: string, confidence: double, accepted: boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array([dict(zip(kind.names, sent.value.predict(t), strict=True)) for t in texts.to_pylist()], kind)

    return predict(text)


def run_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of all documents, learned from three quarters of them by id."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labelled = documents.where(~held_out & F.col("text").isNotNull() & F.col("lang").isNotNull())
    models = train_languages(labelled.select(F.col("doc_id").alias("id"), "text", "lang"))
    found = documents.select("doc_id", held_out.alias("held_out"), predicted_language(models, F.col("text"), spark).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.language").alias("lang_pred"), F.col("p.confidence").alias("score"), "p.accepted")
