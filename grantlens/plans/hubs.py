"""Innovation hubs: patents and inventors around each location, across borders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.functions import strip_text
from grantlens.operators import keep_first
from grantlens.plans.clean import CLEAN_TABLES_SQL, sql_null_token, sql_strip, stripped_patent_id
from grantlens.plans.model import PatentData
from grantlens.schemas import ORDER_COL
from grantlens.sources.fs import work_dir

EARTH_KM = 6371.0
#: Most pairs of near locations sent to every executor; more are joined by a shuffle.
BROADCAST_PAIRS = 5_000_000
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _degrees(column: str, limit: int) -> Column:
    text = strip_text(column)
    value = F.when(text.rlike(_DECIMAL), text.cast("double"))
    return F.when(F.abs(value) <= limit, value)


def near_pairs(places: DataFrame, km: float) -> DataFrame:
    """(location_id, near_id): all pairs at most ``km`` apart on the sphere, each with itself.

    Places are dealt into cubes of that size in space, where neither poles nor the 180th
    meridian are special, and compared with those of their own and the adjoining cubes."""
    lat, lon = F.radians("lat"), F.radians("lon")
    point = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cubes = places.select("location_id", "lat", "lon", *[F.floor(v * EARTH_KM / km).alias(axis) for axis, v in point.items()])
    around = cubes
    for axis in point:
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    other = cubes.select(F.col("location_id").alias("near_id"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), *point)
    half = lambda a, b: F.sin((F.radians(a) - F.radians(b)) / 2)
    chord = half("lat", "lat2") ** 2 + F.cos(F.radians("lat")) * F.cos(F.radians("lat2")) * half("lon", "lon2") ** 2
    distance = 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))
    return around.join(other, list(point)).where(distance <= km).select("location_id", "near_id")


def _count_around(links: DataFrame, entity: str, pairs: DataFrame, name: str) -> DataFrame:
    """(location_id, name): distinct ``entity``s linked to any place near a location.

    Each entity's places are brought together first; its regions are then made distinct
    and counted where they are, so only counts are shuffled again."""
    own = links.select(entity, F.col("location_id").alias("near_id")).distinct().repartition(entity)
    return own.join(pairs, "near_id").select(entity, "location_id").distinct().groupBy("location_id").agg(F.count(F.lit(1)).alias(name))


def innovation_hubs(data: PatentData, km: float = 100.0) -> DataFrame:
    """(location_id, city, region_patents, region_inventors, is_hub): patents and inventors at
    most ``km`` from each location that has any. A hub has more patents around it than all
    other such locations in its region (ties: the smaller id). Needs the raw extracts."""
    work_dir(data.spark)
    raw = data.raw_extended("location_raw", ("disambig_city", "latitude", "longitude")).where(F.col("location_id").isNotNull())
    first = keep_first(raw, ["location_id"], ["disambig_city", "latitude", "longitude"]).drop(ORDER_COL)
    places = first.select("location_id", F.col("disambig_city").alias("city"), _degrees("latitude", 90).alias("lat"), _degrees("longitude", 180).alias("lon"))
    places = places.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    inventors = data.raw("inventor_raw").select(stripped_patent_id("patent_id").alias("patent_id"), "inventor_id", "location_id")
    links = inventors.dropna().distinct()
    used = places.join(links.select("location_id").distinct(), "location_id", "left_semi").checkpoint()
    pairs = near_pairs(used, km).checkpoint()
    near = F.broadcast(pairs) if pairs.count() <= BROADCAST_PAIRS else pairs
    found = used.select("location_id", "city")
    for entity, name in (("patent_id", "region_patents"), ("inventor_id", "region_inventors")):
        found = found.join(_count_around(links, entity, near, name), "location_id")
    found = found.checkpoint()
    rivals = found.select(F.col("location_id").alias("near_id"), F.col("region_patents").alias("n"))
    own = pairs.join(found.select("location_id", "region_patents"), "location_id").join(rivals, "near_id")
    ahead = (F.col("n") > F.col("region_patents")) | ((F.col("n") == F.col("region_patents")) & (F.col("near_id") < F.col("location_id")))
    best = own.groupBy("location_id").agg((~F.bool_or(ahead)).alias("is_hub"))
    return found.join(best, "location_id").select("location_id", "city", "region_patents", "region_inventors", "is_hub")


def run_innovation_hubs(spark: SparkSession, source_dir: str) -> DataFrame:
    return innovation_hubs(PatentData.read(spark, source_dir))


_NUMBER = "CASE WHEN regexp_matches({0}, '" + _DECIMAL + "') THEN CAST({0} AS DOUBLE) END"

INNOVATION_HUBS_SQL = CLEAN_TABLES_SQL + f""",
located AS (
  SELECT location_id, city, {_NUMBER.format(sql_strip("latitude"))} AS lat, {_NUMBER.format(sql_strip("longitude"))} AS lon
  FROM (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY pos) AS rn
        FROM (SELECT {sql_null_token("location_id")}, {sql_null_token("disambig_city").replace("AS disambig_city", "AS city")},
                     {sql_null_token("latitude")}, {sql_null_token("longitude")}, row_number() OVER () AS pos FROM location_raw)
        WHERE location_id IS NOT NULL) WHERE rn = 1),
linked AS (
  SELECT DISTINCT location_id, {sql_strip("patent_id")} AS patent_id, inventor_id FROM inventor_raw_src
  WHERE {sql_strip("patent_id")} IS NOT NULL AND inventor_id IS NOT NULL AND location_id IS NOT NULL),
places AS (
  SELECT * FROM located WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND location_id IN (SELECT location_id FROM linked)),
near AS (
  SELECT a.location_id, a.city, b.location_id AS other FROM places a, places b
  WHERE acos(least(1, greatest(-1, sin(radians(a.lat)) * sin(radians(b.lat))
        + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(a.lon - b.lon))))) * 6371 <= 100
     OR a.location_id = b.location_id),
regions AS (
  SELECT n.location_id, n.city, count(DISTINCT patent_id) AS region_patents, count(DISTINCT inventor_id) AS region_inventors
  FROM near n JOIN linked l ON l.location_id = n.other GROUP BY ALL)
SELECT r.*, NOT EXISTS (
  SELECT 1 FROM near n JOIN regions o ON o.location_id = n.other
  WHERE n.location_id = r.location_id AND (o.region_patents > r.region_patents
        OR o.region_patents = r.region_patents AND o.location_id < r.location_id)) AS is_hub
FROM regions r
"""
