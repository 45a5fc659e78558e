"""Co-inventor network: collaboration clusters of inventors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.operators.graph import connected_components
from grantlens.operators.topk import sort_bounded
from grantlens.plans.clean import CLEAN_TABLES_SQL
from grantlens.plans.model import PatentData


def coinventor_edges(data: PatentData) -> DataFrame:
    """Edges that connect every inventor of a patent to that patent's smallest
    inventor id: a star per patent with the same connectivity as linking all
    co-inventor pairs, but one edge per link instead of one per pair."""
    links = data.inventor_links
    hub = links.groupBy("patent_id").agg(F.min("inventor_id").alias("hub"))
    return (
        links.join(hub, "patent_id")
        .where(F.col("inventor_id") != F.col("hub"))
        .select(F.col("inventor_id").alias("src"), F.col("hub").alias("dst"))
        .distinct()
    )


def coinventor_components(data: PatentData) -> DataFrame:
    """(inventor_id, component): component = smallest inventor id reachable
    through shared patents; an inventor without co-inventors is its own."""
    vertices = data.inventors.select(F.col("inventor_id").alias("id"))
    comps = connected_components(vertices, coinventor_edges(data))
    return comps.select(F.col("id").alias("inventor_id"), "component")


def run_coinventor_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return coinventor_components(PatentData.read(spark, source_dir))


# Reference SQL (DuckDB dialect): every inventor's reachable set by recursion
# over shared patents; the component is its smallest member.
COINVENTOR_COMPONENTS_SQL = "WITH RECURSIVE " + CLEAN_TABLES_SQL[len("WITH "):] + """,
pairs AS (
  SELECT DISTINCT a.inventor_id AS src, b.inventor_id AS dst
  FROM inventor_links a JOIN inventor_links b ON a.patent_id = b.patent_id
  WHERE a.inventor_id <> b.inventor_id),
reach(id, other) AS (
  SELECT inventor_id, inventor_id FROM inventors
  UNION
  SELECT r.id, p.dst FROM reach r JOIN pairs p ON r.other = p.src)
SELECT id AS inventor_id, min(other) AS component FROM reach GROUP BY id
"""


def largest_collaboration_clusters(data: PatentData, limit: int = 20) -> DataFrame:
    """The ``limit`` collaboration clusters with most inventors (ties by
    component id): component, inventors, and distinct patents of its members."""
    comps = coinventor_components(data)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("inventors"))
    top = sizes.orderBy(F.desc("inventors"), F.asc("component")).limit(limit)
    members = comps.join(F.broadcast(top.select("component")), "component")
    patents = (
        data.inventor_links.join(members, "inventor_id")
        .groupBy("component")
        .agg(F.count_distinct("patent_id").alias("patents"))
    )
    return (
        top.join(patents, "component", "left")
        .select("component", "inventors", F.coalesce(F.col("patents"), F.lit(0)).cast("long").alias("patents"))
        .transform(sort_bounded, F.desc("inventors"), F.asc("component"))
    )


LARGEST_COLLABORATION_CLUSTERS_SQL = COINVENTOR_COMPONENTS_SQL.rsplit("SELECT id AS inventor_id", 1)[0] + """,
comps AS (SELECT id AS inventor_id, min(other) AS component FROM reach GROUP BY id),
sizes AS (SELECT component, count(*) AS inventors FROM comps GROUP BY component
          ORDER BY inventors DESC, component LIMIT 20)
SELECT s.component, s.inventors,
       (SELECT count(DISTINCT l.patent_id) FROM inventor_links l JOIN comps c USING (inventor_id)
        WHERE c.component = s.component) AS patents
FROM sizes s ORDER BY s.inventors DESC, s.component
"""


def run_largest_collaboration_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return largest_collaboration_clusters(PatentData.read(spark, source_dir))


def collaboration_cluster_sizes(data: PatentData) -> DataFrame:
    """Size distribution of collaboration clusters: for each cluster size (in
    inventors), the number of clusters of that size and the inventors they
    hold, smallest size first. Solo inventors are clusters of size 1. The
    result has one row per distinct size, far fewer rows than clusters."""
    sizes = coinventor_components(data).groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (
        sizes.groupBy("size")
        .agg(F.count(F.lit(1)).alias("clusters"))
        .select(
            F.col("size").alias("cluster_size"),
            "clusters",
            (F.col("size") * F.col("clusters")).alias("inventors"),
        )
        .transform(sort_bounded, "cluster_size")
    )


COLLABORATION_CLUSTER_SIZES_SQL = COINVENTOR_COMPONENTS_SQL.rsplit("SELECT id AS inventor_id", 1)[0] + """,
comps AS (SELECT id AS inventor_id, min(other) AS component FROM reach GROUP BY id),
sizes AS (SELECT component, count(*) AS size FROM comps GROUP BY component)
SELECT size AS cluster_size, count(*) AS clusters, size * count(*) AS inventors
FROM sizes GROUP BY size ORDER BY cluster_size
"""


def run_collaboration_cluster_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    return collaboration_cluster_sizes(PatentData.read(spark, source_dir))
