"""Competitors: the companies whose patents cover the most similar technologies.

Most companies hold few patents, so many have the same mix of technologies. Each mix is
compared once, whatever the number of companies that share it. Mixes are dealt into blocks.
For each pair of blocks, the technologies that two mixes share are looked up and multiplied,
and only the nearest mixes are kept; all companies are compared exactly, and no task holds
more than two blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.operators import global_position, top_k_per_group
from grantlens.plans.clean import CLEAN_TABLES_SQL, sql_strip
from grantlens.plans.model import PatentData
from grantlens.plans.owners import OWNERS_SQL, company_owners, owned_patents
from grantlens.sources.fs import work_dir

#: Mixes in a block.
BLOCK_MIXES = 10_000
#: Pairs of mixes, and of their shared names, that are scored at once, which bounds memory.
SLICE_PAIRS = 4_000_000


def _entries(mixes: pa.Table, names: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, number of the name and count of each part of the mixes, and each mix's length."""
    parts = mixes["parts"].combine_chunks()
    row = np.repeat(np.arange(len(parts)), np.diff(parts.offsets.to_numpy()))
    flat = parts.flatten()
    coded = flat.field("name").dictionary_encode()
    numbers = np.array([names.setdefault(x, len(names)) for x in coded.dictionary.to_pylist()], np.int64)
    n = flat.field("n").to_numpy().astype(np.float64)
    return row, numbers[coded.indices.to_numpy()], n, np.sqrt(np.bincount(row, n * n, len(parts)))


def _nearest(k: int) -> Callable[[pa.Table], pa.Table]:
    """The ``k`` nearest mixes of the other side for each mix that asks, ties to the smaller
    place. Only names that two mixes share are multiplied."""

    def run(pair: pa.Table) -> pa.Table:
        pair = pair.sort_by("place")
        asks = pair["asks"].to_numpy()
        asking, others = pair.filter(pa.array(asks)), pair.filter(pa.array(~asks))
        names: dict[str, int] = {}
        other, name, n, length = _entries(others, names)
        row, wanted, count, own = _entries(asking, names)
        order = np.argsort(name, kind="stable")
        other, n = other[order], n[order]
        holders = np.bincount(name, minlength=len(names))
        first = np.cumsum(holders) - holders
        shared = np.cumsum(np.append(0, np.bincount(row, holders[wanted], len(own)))).astype(np.int64)
        ends = np.searchsorted(row, np.arange(len(own) + 1))
        found, at, width = [], 0, max(len(length), 1)
        while at < len(own):
            to = max(at + 1, min(at + SLICE_PAIRS // width, int(np.searchsorted(shared, shared[at] + SLICE_PAIRS, "right")) - 1))
            part = slice(ends[at], ends[to])
            times = holders[wanted[part]]
            held = np.arange(times.sum()) + np.repeat(first[wanted[part]] - (np.cumsum(times) - times), times)
            cell = np.repeat(row[part] - at, times) * width + other[held]
            product = np.bincount(cell, np.repeat(count[part], times) * n[held], (to - at) * width)
            cell = np.flatnonzero(product)
            asked, column = np.divmod(cell, width)
            near = np.rint(product[cell] / (own[asked + at] * length[column]) * 1e6).astype(np.int64)
            # One number holds the mix, how far the other is, and its place in tie order.
            ranked = np.sort(((asked * 1_000_002 + 1_000_001 - near) * width + column)[near > 0])
            asked = ranked // (1_000_002 * width)
            best = np.arange(len(asked)) - np.searchsorted(asked, asked) < k
            found.append(np.stack([asked[best] + at, ranked[best] % width, 1_000_001 - ranked[best] // width % 1_000_002]))
            at = to
        query, column, near = np.concatenate([np.empty((3, 0), np.int64), *found], 1)
        return pa.table({"place": asking["place"].take(pa.array(query)), "near": others["place"].take(pa.array(column)), "millionths": near})

    return run


def nearest_mixes(mixes: DataFrame, k: int, block_mixes: int = BLOCK_MIXES) -> DataFrame:
    """(place, near, millionths): for each row of ``mixes`` (place, parts) the ``k`` nearest,
    itself included, by the cosine in millionths, ties to the smaller place. ``mixes`` is
    checkpointed."""
    blocks = -(-mixes.count() // block_mixes) or 1
    own = F.pmod(F.xxhash64("place"), F.lit(blocks))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    asking = mixes.select("*", own.alias("a"), every.alias("b"), F.lit(True).alias("asks"))
    others = mixes.select("*", every.alias("a"), own.alias("b"), F.lit(False).alias("asks"))
    found = asking.unionByName(others).groupBy("a", "b").applyInArrow(_nearest(k), "place long, near long, millionths long")
    return top_k_per_group(found, ["place"], [F.desc("millionths"), F.asc("near")], k)


def company_peers(data: PatentData, k: int = 10, block_mixes: int = BLOCK_MIXES) -> DataFrame:
    """(owner_id, rank, peer_id, similarity): for each company the ``k`` others with the
    most similar shares of CPC subclasses, by the cosine of their patents per subclass,
    rounded to 6 decimals; ties to the one with more patents, then the smaller id.

    Companies are owners, see ``company_owners``. Those without a classified patent, or
    without a subclass in common with another, have no row. Needs the raw extracts."""
    work_dir(data.spark)
    patents = owned_patents(data, company_owners(data)).distinct().checkpoint()
    sizes = patents.groupBy("owner_id").agg(F.count(F.lit(1)).alias("patents"))
    classified = patents.join(data.categories.select("patent_id", F.col("cpc_subclass").alias("name")).dropna(), "patent_id")
    counts = classified.groupBy("owner_id", "name").agg(F.count(F.lit(1)).alias("n"))
    profiles = counts.groupBy("owner_id").agg(F.array_sort(F.collect_list(F.struct("name", "n"))).alias("parts"))
    # Equal shares are one mix: 2 and 4 patents are the mix of 1 and 2.
    least = F.array_min("parts.n")
    shares = F.transform("parts", lambda p: F.struct(p["name"], p["n"] / least))
    members = profiles.withColumn("mix", F.sha2(F.to_json(shares), 256)).join(sizes, "owner_id").checkpoint()
    order = [F.desc("patents"), F.asc("owner_id")]
    # One more than asked for, as a company is no peer of its own.
    first = top_k_per_group(members.select("mix", "patents", "owner_id"), ["mix"], order, k + 1).checkpoint()
    lead = F.min(F.struct((-F.col("patents")).alias("less"), F.col("owner_id").alias("id"), "parts"))
    mixes = members.groupBy("mix").agg(lead.alias("lead"))
    placed = global_position(mixes, [F.asc("lead.less"), F.asc("lead.id")], "place").select("place", "mix", "lead.parts").checkpoint()
    near = nearest_mixes(placed.select("place", "parts"), k + 1, block_mixes)
    near = near.join(placed.select("place", "mix"), "place").select("mix", F.col("near").alias("place"), "millionths")
    near = near.join(first.join(placed.select("place", "mix"), "mix").drop("mix"), "place")
    found = F.struct((-F.col("millionths")).alias("far"), (-F.col("patents")).alias("less"), F.col("owner_id").alias("id"))
    answers = near.groupBy("mix").agg(F.slice(F.array_sort(F.collect_list(found)), 1, k + 1).alias("found"))
    peers = F.slice(F.filter("found", lambda p: p["id"] != F.col("owner_id")), 1, k)
    ranked = members.select("owner_id", "mix").join(answers, "mix").select("owner_id", F.posexplode(peers).alias("at", "peer"))
    return ranked.select(
        "owner_id",
        (F.col("at") + 1).alias("rank"),
        F.col("peer.id").alias("peer_id"),
        (-F.col("peer.far") / F.lit(1e6)).alias("similarity"),
    )


def run_company_peers(spark: SparkSession, source_dir: str) -> DataFrame:
    return company_peers(PatentData.read(spark, source_dir))


COMPANY_PEERS_SQL = CLEAN_TABLES_SQL + OWNERS_SQL + f""",
held AS (
  SELECT DISTINCT o.owner_id, {sql_strip("a.patent_id")} AS patent_id
  FROM assignee_raw_src a JOIN owners o ON o.company_id = a.assignee_id WHERE {sql_strip("a.patent_id")} IS NOT NULL),
sizes AS (SELECT owner_id, count(*) AS patents FROM held GROUP BY owner_id),
profile AS (
  SELECT owner_id, cpc_subclass, count(*)::DOUBLE AS n FROM held JOIN categories USING (patent_id)
  WHERE cpc_subclass IS NOT NULL GROUP BY ALL),
lengths AS (SELECT owner_id, sqrt(sum(n * n)) AS length FROM profile GROUP BY owner_id),
pairs AS (
  SELECT a.owner_id, b.owner_id AS peer_id, sum(a.n * b.n) AS product
  FROM profile a JOIN profile b ON a.cpc_subclass = b.cpc_subclass AND a.owner_id <> b.owner_id GROUP BY ALL),
scored AS (
  SELECT p.owner_id, p.peer_id, round(product / (a.length * b.length), 6) AS similarity
  FROM pairs p JOIN lengths a ON a.owner_id = p.owner_id JOIN lengths b ON b.owner_id = p.peer_id),
ranked AS (
  SELECT s.owner_id, s.peer_id, similarity,
         row_number() OVER (PARTITION BY s.owner_id ORDER BY similarity DESC, z.patents DESC, s.peer_id) AS rank
  FROM scored s JOIN sizes z ON z.owner_id = s.peer_id WHERE similarity > 0)
SELECT owner_id, CAST(rank AS INTEGER) AS rank, peer_id, similarity FROM ranked WHERE rank <= 10
"""
