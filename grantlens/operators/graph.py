"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.sources.fs import work_dir


def _link_to_smallest(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over (u, v) edges with v < u.

    The large star links every larger neighbour of a vertex to the smallest
    vertex around it; the small star does the same for the vertex itself and its
    smaller neighbours. Both keep the components and never add edges beyond the
    number of vertices."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = (
        both.join(smallest, "u")
        .where((F.col("v") > F.col("u")) & (F.col("v") != F.col("m")))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )
    parent = large.groupBy("u").agg(F.min("v").alias("m"))
    small = large.join(parent, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return small.unionByName(parent.select("u", F.col("m").alias("v"))).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable from each vertex.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst`` (either
    direction is enough; null ends are ignored). Alternating star steps shrink
    the edges until each vertex hangs on its component's smallest id, which
    takes about log(vertices) rounds whatever the length of the chains. Each
    round is checkpointed to the shared checkpoint folder, so lineage stays
    short and a lost executor recomputes one round only."""
    work_dir(vertices.sparkSession)
    links = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct()
        .checkpoint(eager=True)
    )
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now[0] == 0 or now == state:
            break
        state = now
        links = _link_to_smallest(links).checkpoint(eager=True)
    smallest = links.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return (
        vertices.select("id")
        .distinct()
        .join(smallest, "id", "left")
        .select("id", F.coalesce("component", "id").alias("component"))
    )
