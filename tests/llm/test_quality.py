"""Quality verdicts: held-out labels, the record of a site, and odd rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from grantlens.llm.quality import drop_rejected, site_rate, site_records, with_quality


def test_held_out_labels(spark, sf001):
    documents, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    found = with_quality(documents, labels.where("doc_id % 4 > 0"), "v").join(labels.where("doc_id % 4 = 0"), "doc_id")
    rows = found.select("quality", "toxic", "v.rejected").collect()
    right = sum(r.rejected == (r.quality == 0 or r.toxic == 1) for r in rows)
    good = [r for r in rows if r.quality == 1 and r.toxic == 0]
    assert right >= 0.85 * len(rows) and sum(r.rejected for r in good) <= 0.05 * len(good)


def test_site_record_and_odd_rows(spark):
    """Texts and labels are made up; site b holds spam only."""
    rng = random.Random(1)
    good, bad = [f"g{i}" for i in range(30)], [f"spam{i}" for i in range(10)]
    rows = [(i, " ".join(rng.choices(bad if i % 3 == 0 else good, k=20)), "b" if i % 3 == 0 else "a", None) for i in range(600)]
    rows += [(600, "zz yy", "a", "x"), (601, "zz yy", "b", None), (602, None, None, None), (603, "", "a", "x"), (604, "g1 " * 50_000, "a", "x"), (604, "g1 g2", "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").withColumn("verdict", F.lit(7))
    labels = docs.where("doc_id < 300").selectExpr("doc_id", "int(doc_id % 3 > 0) quality", "int(NULL) toxic")
    found = {r.doc_id: r.v for r in with_quality(docs, labels, "v").collect()}
    assert found[600].low_quality < found[601].low_quality
    kept = drop_rejected(docs, labels)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert all(i % 3 for i in ids if i < 600) and sum(i < 600 for i in ids) == 400 and ids.count(604) == 2
    assert drop_rejected(docs, labels.limit(0)).count() == len(rows)
    assert drop_rejected(docs.limit(0), labels).count() == 0


def test_texts_are_weighed_once_where_they_are(spark, capsys, monkeypatch):
    """Made-up documents: records of few sites go to the texts, not the texts to them."""
    docs = spark.createDataFrame([(i, f"a{i % 7} b", f"s{i % 3}", "en") for i in range(60)], "doc_id long, text string, source string, lang string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 3 > 0) quality", "0 toxic")
    kept = drop_rejected(docs, labels)
    kept.explain()
    plan = capsys.readouterr().out
    assert "Exchange hashpartitioning" not in plan and plan.count("ArrowEvalPython") == 1
    monkeypatch.setattr("grantlens.llm.quality.BROADCAST_SITES", 0)
    assert sorted(drop_rejected(docs, labels).collect()) == sorted(kept.collect())


def test_site_rates_equal_plain_sums(spark):
    """Rates and strengths from made-up evidence, by loops over all documents."""
    rng, base = random.Random(8), {"low_quality": 0.2, "toxic": 0.05}
    tilt = {h: rng.gauss(0, 2) for h in range(25)}
    rows = []
    for h in tilt:
        rows += [(f"h{h}", f"p{rng.randrange(4)}", {t: rng.gauss(tilt[h], 1) for t in base}) for _ in range(rng.choice((1, 3, 40)))]
    scored = spark.createDataFrame(rows, "host string, path string, evidence struct<low_quality: double, toxic: double>")
    records, strengths = site_records(scored, base)
    record = F.struct(*[c for c in records.columns if c not in ("host", "path")])
    joined = scored.join(records, ["host", "path"])
    for t, p in base.items():
        verdict = lambda e: 1 / (1 + math.exp(-e - math.log(p / (1 - p))))
        sites = {1: defaultdict(list), 2: defaultdict(list)}
        for host, path, e in rows:
            sites[1][host,].append(verdict(e[t]))
            sites[2][host, path].append(verdict(e[t]))
        for level, groups in sites.items():
            mean = lambda values: sum(values) / len(values)
            prior = lambda key: p if level == 1 else mean(sites[1][key[:1]])
            n = len(rows)
            chance = sum((v - mean(g)) ** 2 for g in groups.values() for v in g) / (n - len(groups))
            spread = (sum(len(g) * (mean(g) - prior(key)) ** 2 for key, g in groups.items()) - len(groups) * chance) / n
            assert strengths[t][level - 1] == pytest.approx(min(1000, max(2, p * (1 - p) / max(spread, 1e-9) - 1)))
        own = F.expr(f"1 / (1 + exp(-evidence.{t} - ln({p} / (1 - {p}))))")
        found = joined.select("host", "path", own.alias("own"), site_rate(record, t, own, p, strengths[t]).alias("rate")).collect()
        for r in found:
            of_hosts, of_paths = strengths[t]
            host, path = sites[1][r.host,], sites[2][r.host, r.path]
            rate = (sum(host) - r.own + of_hosts * p) / (len(host) - 1 + of_hosts)
            rate = (sum(path) - r.own + of_paths * rate) / (len(path) - 1 + of_paths)
            assert r.rate == pytest.approx(min(1 - 1e-4, max(1e-4, rate)))
