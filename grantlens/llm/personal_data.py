"""Personal data in text: known formats, and identifiers learned from their contexts.

E-mail addresses, IP addresses, card and phone numbers are found by format. They
seed a bootstrap: the words before a seed are a lexical pattern, patterns and
identifiers form a graph, and confidence spreads over it for a few rounds. An
identifier of no known format is personal when a pattern that many seeds share
stands before it. User names and short codes look like any other word, so they also
need a score of their own: it falls with every place where the word stands outside the
contexts of seeds. All work is done by DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm.bounded import BROADCAST_IDS, keep_ids
from grantlens.llm.spans import as_text, labelled, overlaps, with_spans
from grantlens.sources.fs import work_dir

_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_LOCAL = "[A-Za-z0-9._%+-]"
#: Possessive and anchored at the start of a run, so that long runs cost linear time.
FORMATS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Tokens with so many digits are taken for identifiers wherever they stand. Others are
#: names if they have a letter, and are looked for where seeds stand.
TOKEN = "(?<![A-Za-z0-9._%+@-])[A-Za-z._%+@-]*+[0-9][A-Za-z0-9._%+@-]*+"
LEAST_DIGITS = 4
CONTEXT = r"((?:\p{L}++[^\p{L}]++)?\p{L}++)[^\p{L}]*$"
#: A word that may be a name, and two words with the one that follows them.
NAME = r"[\p{L}\p{N}]++(?:[._%+@-]++[\p{L}\p{N}]++)*+"
NAME_IN_CONTEXT = rf"(?<!\p{{L}})\p{{L}}++(?=([^\p{{L}}]++)(\p{{L}}++)([^\p{{L}}\p{{N}}]++)({NAME}))"
#: Names are looked for after patterns of so many different seeds.
LEAST_SEEDS = 3
ROUNDS = 3
#: A pattern's confidence is its identifiers' mean score with so many doubtful ones added.
DOUBT = 1.0
LEAST_CONFIDENCE = 0.7
LEAST_NAME_SCORE = 0.5


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _context(before: Column) -> Column:
    return F.regexp_replace(F.lower(F.regexp_extract(before, CONTEXT, 1)), r"[^\p{L}]+", " ")


def with_known_formats(rows: DataFrame, text_column: str = "text") -> DataFrame:
    """``rows`` with ``base``, spans of known formats by kind, then start, and
    ``mentions``: start, end, value, pattern and seed of all identifiers."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    patterns = FORMATS | {"token": TOKEN}
    rows = with_spans(rows, text, patterns, "raw_")
    rows = rows.withColumns({f"raw_{kind}": F.filter(f"raw_{kind}", lambda s: _valid(kind, s["value"])) for kind in FORMATS})
    rows = rows.withColumn("base", F.concat(*[labelled(F.col(f"raw_{kind}"), kind, i) for i, kind in enumerate(FORMATS)]))
    digits = lambda s: F.length(F.regexp_replace(s["value"], "[^0-9]", ""))
    other = F.filter("raw_token", lambda s: (digits(s) >= LEAST_DIGITS) & ~overlaps(s, F.col("base")))

    def mention(seed: bool):
        return lambda s: F.struct(s["start"], s["end"], s["value"], _context(s["before"]).alias("pattern"), F.lit(seed).alias("seed"))

    seeds = F.transform(F.concat(*[f"raw_{kind}" for kind in FORMATS]), mention(True))
    return rows.withColumn("mentions", F.concat(seeds, F.transform(other, mention(False)))).drop(*[f"raw_{k}" for k in patterns])


def _names(rows: DataFrame, seeds: DataFrame) -> DataFrame:
    """(id, text_key, at, pattern, value, elsewhere): names after the patterns of seeds, by
    their number ``at`` among the text's words in context, and how often each stands
    elsewhere in all texts."""
    shared = seeds.groupBy("pattern").agg(F.count_distinct("value").alias("n")).where(F.col("n") >= LEAST_SEEDS)
    group = lambda number: F.regexp_extract_all("text", F.lit(NAME_IN_CONTEXT), F.lit(number))
    words = rows.select("id", "text_key", F.posexplode(F.arrays_zip(group(0).alias("a"), group(2).alias("b"), group(4).alias("value"))).alias("at", "w"))
    words = words.select("id", "text_key", "at", F.lower(F.concat_ws(" ", "w.a", "w.b")).alias("pattern"), F.lower("w.value").alias("value"))
    few_digits = F.length(F.regexp_replace("value", "[^0-9]", "")) < LEAST_DIGITS
    after = keep_ids(words, shared.select("pattern").checkpoint(), "pattern")
    after = after.where(few_digits & F.col("value").rlike(r"\p{L}") & ~F.contains("value", F.lit("@"))).checkpoint()
    here = after.groupBy("value").agg(F.count(F.lit(1)).alias("here")).checkpoint()
    every = rows.select(F.explode(F.regexp_extract_all("text", F.lit(NAME), F.lit(0))).alias("value")).select(F.lower("value").alias("value"))
    total = keep_ids(every, here.select("value"), "value").groupBy("value").agg(F.count(F.lit(1)).alias("total"))
    return after.join(here.join(total, "value").select("value", (F.col("total") - F.col("here")).alias("elsewhere")), "value").checkpoint()


def _located_names(rows: DataFrame, names: DataFrame) -> DataFrame:
    """(id, text_key, start, end) of ``names``; only their texts are searched again."""
    held = names.groupBy("id", "text_key").agg(F.collect_set("at").alias("held")).checkpoint()
    held = held.select(F.col("id").alias("own_id"), F.col("text_key").alias("own_key"), "held")
    if names.count() <= BROADCAST_IDS:
        held = F.broadcast(held)
    rows = rows.join(held, F.col("id").eqNullSafe(F.col("own_id")) & (F.col("text_key") == F.col("own_key")))
    rows = with_spans(rows, F.col("text"), {"first": NAME_IN_CONTEXT}, "at_")
    rows = rows.withColumns({f"part_{i}": F.regexp_extract_all("text", F.lit(NAME_IN_CONTEXT), F.lit(i)) for i in range(1, 5)})
    size = lambda part, at: F.length(F.get(f"part_{part}", at))

    def span(at: Column) -> Column:
        start = F.get("at_first", at)["end"] + size(1, at) + size(2, at) + size(3, at)
        return F.struct(start.alias("start"), (start + size(4, at)).alias("end"))

    return rows.select("id", "text_key", F.inline(F.transform("held", span)))


def confident_patterns(mentions: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, DataFrame]:
    """(pattern, confidence) and (value, score) from rows of pattern, value, seed and
    elsewhere, the value's places that have no row.

    Seeds score 1 throughout. Each round gives a pattern the mean score of its
    distinct identifiers, less some for rare patterns, and an unseen identifier the
    mean confidence of its patterns, where places elsewhere have none."""
    edges = mentions.where("pattern <> ''").groupBy("pattern", "value").agg(F.max("seed").alias("seed"), F.max("elsewhere").alias("elsewhere"))
    edges = edges.checkpoint()
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for _ in range(rounds):
        trust = scored.groupBy("pattern").agg((F.sum("score") / (F.count(F.lit(1)) + DOUBT)).alias("confidence")).checkpoint()
        mean = F.sum("confidence") / (F.count(F.lit(1)) + F.max("elsewhere"))
        values = edges.where("NOT seed").join(trust, "pattern").groupBy("value").agg(mean.alias("mean"))
        scored = edges.join(values, "value", "left").withColumn("score", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("mean", F.lit(0.0))))
    return trust, values.withColumnRenamed("mean", "score")


def personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id_column, base, learned) for every row: spans (start, number, end, kind) of
    known formats, and of identifiers in confident contexts, kind ``context``.

    Numbers of fewer than four digits are never learned. Null texts have no spans;
    repeated rows get equal results. Other columns are not read."""
    work_dir(documents.sparkSession)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_key"))
    found = with_known_formats(rows).select("id", "text_key", "base", "mentions").checkpoint()
    mentions = found.select("id", "text_key", F.explode("mentions").alias("m")).select("id", "text_key", "m.*")
    names = _names(rows, mentions.where("seed AND pattern <> ''"))
    edges = mentions.select("pattern", "value", "seed", F.lit(0).cast("long").alias("elsewhere"))
    trust, scores = confident_patterns(edges.unionByName(names.select("pattern", "value", F.lit(False).alias("seed"), "elsewhere")))
    trusted = trust.where(F.col("confidence") >= LEAST_CONFIDENCE).select("pattern")
    names = names.join(trusted, "pattern").join(scores.where(F.col("score") >= LEAST_NAME_SCORE), "value").checkpoint()
    spans = mentions.where("NOT seed").join(trusted, "pattern").select("id", "text_key", "start", "end")
    number = len(FORMATS)
    learned = (
        spans.unionByName(_located_names(rows, names))
        .groupBy("id", "text_key")
        .agg(F.array_sort(F.collect_set(F.struct("start", F.lit(number).alias("number"), "end", F.lit("context").alias("kind")))).alias("learned"))
        .select(F.col("id").alias("own_id"), F.col("text_key").alias("own_key"), "learned")
    )
    same = F.col("id").eqNullSafe(F.col("own_id")) & (F.col("text_key") == F.col("own_key"))
    none = F.array().cast("array<struct<start: int, number: int, end: int, kind: string>>")
    return found.join(learned, same, "left").select(F.col("id").alias(id_column), "base", F.coalesce("learned", none).alias("learned"))


def run_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of all documents as spans."""
    found = personal_data(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.select(
        "doc_id",
        *[F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in FORMATS],
        F.sha2(as_text(F.col("base")), 256).alias("base_sha256"),
        as_text(F.concat("base", "learned")).alias("spans"),
    )
