"""Quality of documents: text evidence combined with the record of their sites.

For each target, low quality and toxic, a classifier weighs the words and the shape
of a text as a log-likelihood ratio. Grouped sums of its verdicts give each host and
each path of a host a rate. The rates are shrunk, hosts toward the global rate and
paths toward their host, by as much as sites of that level differ beyond chance, so a
site with few documents has little say. A document's posterior joins its own evidence
with the rate of the others of its site."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm.bounded import draw
from grantlens.llm.words import WordHashes, split_words
from grantlens.sources.fs import work_dir

TARGETS = ("low_quality", "toxic")
#: Labelled documents that the classifier is fitted to (in expectation).
MOST_LABELS = 20_000
FEATURES = 1 << 18
#: Standard errors that a word's weight must exceed to count.
LEAST_Z = 3.0
STEPS, PENALTY = 200, 1e-5
#: Documents that a site's prior is worth, at least and at most.
LEAST_STRENGTH, MOST_STRENGTH = 2.0, 1000.0
#: Most sites whose records are sent to every executor; beyond it the join shuffles texts.
BROADCAST_SITES = 200_000
#: Evidence from one text is held within so many nats.
MOST_EVIDENCE = 12.0


def features(text: bytes | None, hashes: WordHashes) -> np.ndarray:
    """Distinct hashed words, and marks for repeated words, symbols and capitals."""
    text = text or b""
    words = split_words(text)
    if not words:
        return np.zeros(1, np.int64)
    codes = np.frombuffer(text, np.uint8)
    plain = hashes.of([w.strip(b".,;:!?\"'()|#$%&*") for w in words])
    letters = ((codes | 32) >= 97) & ((codes | 32) <= 122)
    shares = (
        (plain[1:] == plain[:-1]).mean() if len(words) > 1 else 0.0,
        ((codes > 32) & (codes < 128) & ~letters).sum() / len(codes),
        (letters & (codes < 97)).sum() / max(1, letters.sum()),
        len(np.unique(plain)) / len(words),
    )
    marks = [1 + 16 * i + int(10 * share) for i, share in enumerate(shares)]
    return np.unique(np.concatenate([marks, 100 + (plain % np.uint64(FEATURES - 100)).astype(np.int64)]))


def _fit(rows: np.ndarray, columns: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Logistic regression on present features (pairs of row and column), less the
    prior odds: weights, then the offset."""
    weights, total = np.zeros(FEATURES + 1), bad.sum()
    if not 0 < total < len(bad):
        return weights
    p, q = (np.bincount(columns[bad[rows] == kind], minlength=FEATURES) + 0.5 for kind in (1, 0))
    strong = np.abs(np.log(p / total * (len(bad) - total) / q)) > LEAST_Z * np.sqrt(1 / p + 1 / q)
    used = strong[columns]
    rows, columns = rows[used], np.searchsorted(np.flatnonzero(strong), columns[used])
    w, squares = np.zeros(strong.sum() + 1), np.full(strong.sum() + 1, 1e-8)
    w[-1] = prior = np.log(total / (len(bad) - total))
    for _ in range(STEPS):
        margin = np.bincount(rows, w[columns], len(bad)) + w[-1]
        error = 1 / (1 + np.exp(-np.clip(margin, -50, 50))) - bad
        slope = np.append(np.bincount(columns, error[rows], len(w) - 1), error.sum()) / len(bad) + PENALTY * w
        squares += slope**2
        w -= 0.3 * slope / np.sqrt(squares)
    weights[np.flatnonzero(strong)], weights[-1] = w[:-1], w[-1] - prior
    return weights


def train_weights(labelled: DataFrame) -> np.ndarray:
    """Weights (target x feature), the last column the offset, from rows of text and
    0/1 columns named as TARGETS; nulls count as 0. The features of all rows are
    fitted in one place, so the caller bounds their number."""

    @F.arrow_udf("array<int>")
    def found(texts: pa.Array) -> pa.Array:
        hashes = WordHashes()
        return pa.array([features(t, hashes) for t in texts.to_pylist()], pa.list_(pa.int32()))

    table = labelled.select(found(F.col("text").cast("binary")).alias("f"), *[F.coalesce(t, F.lit(0)).alias(t) for t in TARGETS]).toArrow()
    lists = table["f"].combine_chunks()
    rows = np.repeat(np.arange(len(table)), lists.value_lengths().to_numpy(zero_copy_only=False)) if len(table) else np.zeros(0, int)
    columns = lists.flatten().to_numpy(zero_copy_only=False) if len(table) else np.zeros(0, int)
    return np.stack([_fit(rows, columns, table[t].to_numpy()) for t in TARGETS])


def text_evidence(weights: np.ndarray, text: Column, spark: SparkSession) -> Column:
    """struct of a log-likelihood ratio for each target; null texts count as empty. It is
    marked as nondeterministic so that a filter on it doesn't weigh each text twice."""
    sent = spark.sparkContext.broadcast(weights)
    kind = pa.struct([(t, pa.float64()) for t in TARGETS])

    @F.arrow_udf(f"struct<{', '.join(f'{t}: double' for t in TARGETS)}>")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes, table = WordHashes(), sent.value
        for texts in batches:
            found = [table[:, features(t.as_py(), hashes)].sum(1) + table[:, -1] for t in texts]
            found = np.clip(np.array(found).reshape(-1, len(TARGETS)), -MOST_EVIDENCE, MOST_EVIDENCE)
            yield pa.array([dict(zip(TARGETS, row, strict=True)) for row in found.tolist()], kind)

    return weigh.asNondeterministic()(text.cast("binary")).alias("evidence")


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _sigmoid(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


def _strength(cells: DataFrame, n: str, total: str, squares: str, prior: Column, base: float) -> float:
    """How many documents the prior of a level is worth: the spread of its rates around
    ``prior``, less what chance alone gives, compared with that of single documents."""
    rate = F.col(total) / F.col(n)
    seen = F.sum(F.col(n) * (rate - prior) ** 2)
    within = F.sum(F.col(squares) - F.col(total) * rate)
    row = cells.agg(seen.alias("seen"), within.alias("within"), F.sum(n).alias("n"), F.count(F.lit(1)).alias("cells")).first()
    if not row.n:
        return MOST_STRENGTH
    chance = row.within / max(1, row.n - row.cells)
    between = (row.seen - row.cells * chance) / row.n
    return min(MOST_STRENGTH, max(LEAST_STRENGTH, base * (1 - base) / max(between, 1e-9) - 1))


def site_records(scored: DataFrame, base: dict[str, float]) -> tuple[DataFrame, dict[str, tuple[float, float]]]:
    """Verdicts summed over sites, from rows of host, path and evidence: (host, path, n,
    host_n and sums for each target), and each target's strengths of hosts and paths."""
    found = {t: _verdict(F.col("evidence")[t], base[t]) for t in TARGETS}
    sums = [F.sum(v).alias(t) for t, v in found.items()] + [F.sum(v * v).alias(f"{t}_squares") for t, v in found.items()]
    paths = scored.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), *sums).checkpoint()
    whole = [F.sum(c).alias(f"host_{c}") for c in ("n", *TARGETS, *[f"{t}_squares" for t in TARGETS])]
    hosts = paths.groupBy("host").agg(*whole).checkpoint()
    sites = paths.join(hosts, "host")
    strengths = {
        t: (
            _strength(hosts, "host_n", f"host_{t}", f"host_{t}_squares", F.lit(base[t]), base[t]),
            _strength(sites, "n", t, f"{t}_squares", F.col(f"host_{t}") / F.col("host_n"), base[t]),
        )
        for t in TARGETS
    }
    return sites.select("host", "path", "n", "host_n", *[c for t in TARGETS for c in (t, f"host_{t}")]), strengths


def _verdict(evidence: Column, base: float) -> Column:
    """Probability of a target by the text alone."""
    return _sigmoid(evidence + math.log(base / (1 - base)))


def site_rate(record: Column, target: str, own: Column, base: float, strengths: tuple[float, float]) -> Column:
    """Rate of a document's site by its other documents: the path's, shrunk toward the
    host's, which is shrunk toward ``base``. ``own`` is the document's verdict."""
    of_hosts, of_paths = strengths
    host = (record[f"host_{target}"] - own + of_hosts * base) / (record["host_n"] - 1 + of_hosts)
    rate = (record[target] - own + of_paths * host) / (record["n"] - 1 + of_paths)
    return F.least(F.greatest(rate, F.lit(1e-4)), F.lit(1 - 1e-4))


def with_quality(documents: DataFrame, labels: DataFrame, name: str, host: str = "source", path: str = "lang") -> DataFrame:
    """``documents`` with a struct column ``name``: the posterior of each target and
    ``rejected``, true where either is above one half.

    ``labels`` has doc_id, quality and toxic (0 or 1; null quality counts as 1). A
    hash of the id picks about MOST_LABELS of them. ``host`` and ``path`` name the two
    levels of sites; null is a site of its own. Without labels nothing is rejected."""
    spark = documents.sparkSession
    share = min(1.0, MOST_LABELS / max(1, labels.count()))
    chosen = labels.where(draw("doc_id") < share)
    chosen = chosen.select("doc_id", (F.col("quality") == 0).cast("int").alias("low_quality"), F.col("toxic").cast("int").alias("toxic"))
    labelled = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", *TARGETS)
    weights = train_weights(labelled)
    rates = chosen.agg(*[F.avg(F.coalesce(t, F.lit(0))).alias(t) for t in TARGETS]).first()
    base = {t: min(0.999, max(0.001, rates[t] or 0.0)) for t in TARGETS}

    sites = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (host, path)]
    evidence = text_evidence(weights, F.col("text"), spark)
    work_dir(spark)
    records, strengths = site_records(documents.select(sites[0].alias("host"), sites[1].alias("path"), evidence), base)
    record = F.struct(*[c for c in records.columns if c not in ("host", "path")]).alias(f"{name}_record")
    records = records.select(F.struct("host", "path").alias(f"{name}_site"), record).checkpoint()
    if records.count() <= BROADCAST_SITES:
        records = F.broadcast(records)
    scored = documents.withColumns({f"{name}_site": F.struct(sites[0].alias("host"), sites[1].alias("path")), name: evidence})
    joined = scored.join(records, f"{name}_site", "left")
    own = {t: _verdict(F.col(name)[t], base[t]) for t in TARGETS}
    rate = {t: site_rate(F.col(f"{name}_record"), t, own[t], base[t], strengths[t]) for t in TARGETS}
    posterior = {t: _sigmoid(F.col(name)[t] + _logit(rate[t])) for t in TARGETS}
    rejected = (posterior["low_quality"] > 0.5) | (posterior["toxic"] > 0.5)
    result = F.struct(*[posterior[t].alias(t) for t in TARGETS], rejected.alias("rejected"))
    return joined.withColumn(name, result).select(*[F.col(f"`{c}`") for c in documents.columns], name)


def drop_rejected(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those of low quality and toxic ones, columns as they were."""
    name = "verdict"
    while any(c.startswith(name) for c in documents.columns):
        name += "_"
    return with_quality(documents, labels, name).where(~F.col(name)["rejected"]).drop(name)


def run_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posterior of low quality and of toxic content for all documents."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "source", "lang")
    found = with_quality(documents, spark.read.parquet(f"{source_dir}/labels.parquet"), "verdict")
    return found.select("doc_id", "source", "lang", "verdict.*")
