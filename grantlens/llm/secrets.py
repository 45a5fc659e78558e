"""Secrets in text: known formats, and strings that look random to Markov models.

Two character Markov models, one of random strings and one of ordinary identifiers,
are counted from labelled samples. A long token that holds letters and digits is a
secret when its log-likelihood ratio between the models is high. All work is done by
DataFrame functions; the models are one array of ratios, at most 128 x 128."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm.bounded import draw
from grantlens.llm.spans import as_text, labelled, masked, matches, overlaps, with_spans

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Known formats; the lengths are part of the patterns where that finds the same spans.
FORMATS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{16,}+", "hex": "[0-9a-f]{24,}+"}
TOKEN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+"
WORD = "(?<![A-Za-z0-9_])[A-Za-z_]{5,}+"
#: Texts that labelled samples are drawn from, at most (in expectation).
SAMPLE_ROWS = 20_000
#: Least log-likelihood ratio (nats) of a secret.
LEAST_RATIO = 12.0
#: Weight of the transitions between kinds of characters.
BY_KIND = 0.1
_CODES = 128


def _identifiers(words: Column) -> Column:
    """Ordinary names with digits, made of a text's first word and a hash of the text: with
    dates, times, versions and numbers, and UUIDs."""
    word, number = F.coalesce(F.get(words, F.lit(0)), F.lit("item")), F.pmod(F.xxhash64("text"), F.lit(1_900_000_000))
    time = lambda form: F.date_format(F.timestamp_seconds(number), form)
    uuid = F.regexp_replace(F.md5(F.col("text").cast("binary")), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    small = lambda n: F.pmod(number, F.lit(n)).cast("string")
    return F.array(
        uuid,
        F.concat_ws("_", word, time("yyyy-MM-dd_HH-mm-ss")),
        F.concat_ws("_", word, time("yyyyMMdd_HHmmss"), F.upper(F.left(word, F.lit(3)))),
        F.concat(word, F.lit("-v"), small(30), F.lit("-build-"), time("yyyyMMdd")),
        F.concat_ws("-", word, F.concat(F.upper(F.left(word, F.lit(2))), small(9973)), time("yyyyMMdd"), F.upper(F.left(word, F.lit(3)))),
    )


def labelled_samples(texts: DataFrame, most_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(value, random) from a uniform sample of ``texts`` (column ``text``): distinct
    secrets of known formats are random if they hold letters and digits; distinct words are
    ordinary, and so are names with dates, versions and numbers made from them."""
    share = min(1.0, most_rows / max(1, texts.count()))
    part = texts.where(draw("text") < share)
    assigned = F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(1))
    found = [F.filter(assigned, lambda v: (F.length(v) >= 6) & v.rlike("[0-9]") & v.rlike("[A-Za-z]"))]
    found += [matches(F.col("text"), FORMATS[kind]) for kind in ("access", "hex")]
    words = matches(F.col("text"), WORD)
    ordinary = F.concat(words, _identifiers(words))
    groups = F.array(*[F.struct(v.alias("values"), F.lit(flag).alias("random")) for v, flag in ((F.concat(*found), True), (ordinary, False))])
    return part.select(F.explode(groups).alias("g")).select(F.explode("g.values").alias("value"), "g.random").distinct()


def train_ratios(samples: DataFrame) -> list[float]:
    """log P(next character | character) under random minus ordinary, by code pair.
    Characters beyond ASCII are left out. Add-half smoothing over 64 characters, mixed with
    the transitions between digits, small letters, capitals and signs, so that a rare pair
    of letters, as in a foreign word, tells less than a change of kind."""
    pairs = samples.select("random", F.explode(F.sequence(F.lit(1), F.length("value") - 1)).alias("i"), "value").where("i > 0 AND i < length(value)")
    code = lambda at: F.ascii(F.substring("value", at, F.lit(1)))
    counts = pairs.groupBy("random", code(F.col("i")).alias("a"), code(F.col("i") + 1).alias("b")).count()
    counts = {(r.random, r.a, r.b): r["count"] for r in counts.where(f"a < {_CODES} AND b < {_CODES}").collect()}
    kinds = ["digit" if chr(c).isdigit() else "small" if chr(c).islower() else "capital" if chr(c).isupper() else "sign" for c in range(_CODES)]
    sizes = {"digit": 10, "small": 26, "capital": 26, "sign": 4}
    totals, between, leaving = Counter(), Counter(), Counter()
    for (random, a, b), n in counts.items():
        totals[random, a] += n
        between[random, kinds[a], kinds[b]] += n
        leaving[random, kinds[a]] += n

    def log(random: bool, a: int, b: int) -> float:
        own = (counts.get((random, a, b), 0) + 0.5) / (totals[random, a] + 32)
        kind = (between[random, kinds[a], kinds[b]] + 0.5) / (leaving[random, kinds[a]] + 2) / sizes[kinds[b]]
        return math.log((1 - BY_KIND) * own + BY_KIND * kind)

    return [log(True, a, b) - log(False, a, b) for a in range(_CODES) for b in range(_CODES)]


def ratio(value: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of an ASCII string; positive means random."""
    table = F.split(F.lit(",".join(f"{x:.2f}" for x in ratios)), ",").cast("array<float>")
    code = lambda at: F.ascii(F.substring(value, at, F.lit(1)))
    steps = F.sequence(F.lit(1), F.length(value) - 1)
    return F.aggregate(steps, F.lit(0.0), lambda total, i: total + F.get(table, code(i) * _CODES + code(i + 1)).cast("double"))


def with_secrets(rows: DataFrame, ratios: list[float], name: str, text_column: str = "text") -> DataFrame:
    """``rows`` with an array column ``name`` of secrets (start, number, end, kind),
    sorted; kinds are those of FORMATS, then ``random``. Null texts have none."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    patterns = FORMATS | {"random": TOKEN}
    rows = with_spans(rows, text, patterns, f"{name}_")
    spans = {kind: F.col(f"{name}_{kind}") for kind in patterns}
    spans["assign"] = F.filter(spans["assign"], lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= 6)
    base = F.concat(*[labelled(spans[kind], kind, i) for i, kind in enumerate(FORMATS)])
    rows = rows.withColumn(f"{name}_base", base)
    mixed = lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]")
    likely = F.filter(spans["random"], lambda s: mixed(s) & ~overlaps(s, F.col(f"{name}_base")) & (ratio(s["value"], ratios) >= LEAST_RATIO))
    found = F.array_sort(F.concat(f"{name}_base", labelled(likely, "random", len(FORMATS))))
    return rows.withColumn(name, found).drop(*[f"{name}_{kind}" for kind in [*patterns, "base"]])


def mask_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with secrets in their texts replaced by ``[secret]`` and n_chars
    brought up to date; all rows and columns stay."""
    name = "secrets"
    while any(c.startswith(name) for c in documents.columns):
        name += "_"
    found = with_secrets(documents, train_ratios(labelled_samples(documents.select("text"))), name)
    found = found.withColumn("text", masked(F.col("text"), F.col(name), "[secret]"))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        changed = F.when(F.size(name) > 0, F.length("text").cast(kind)).otherwise(F.col("n_chars"))
        found = found.withColumn("n_chars", changed)
    return found.select(documents.columns)


def run_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of all documents as spans."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = with_secrets(documents, train_ratios(labelled_samples(documents)), "found")
    of_kind = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *[of_kind(kind).alias(f"n_{kind}") for kind in FORMATS],
        F.sha2(as_text(base), 256).alias("base_sha256"),
        as_text(F.col("found")).alias("spans"),
    )
