"""Radius search over ZIP centroids.

"Within N miles of a ZIP" always means the haversine distance between the centroids of two
normalized ZIPs; a ZIP without a centroid is out of range. A range join has no Spark
primitive, so it is expressed as an equi-join on grid cells: centroids are bucketed into cells
one radius tall, each origin lists the cells its radius can touch, and the exact distance is a
residual filter on the few candidate pairs. No origin is compared with every centroid.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.functions.sqltext import miles_sql, zip_sql
from leadforge.functions.zips import MILES_PER_DEGREE, haversine_miles, normalize_zip
from leadforge.params import DEFAULT
from leadforge.session import materialize

_EPS = 1e-9
HALF_GLOBE_MILES = 180 * MILES_PER_DEGREE


def _cell_deg(cell_miles: float) -> float:
    return cell_miles / MILES_PER_DEGREE


def _lon_cells(cell_deg: float) -> int:
    return int(math.ceil(360.0 / cell_deg))


def centroid_cells(centroids: DataFrame, cell_miles: float) -> DataFrame:
    """Centroids with their grid cell (lat band, lon band)."""
    deg = _cell_deg(cell_miles)
    return centroids.select(
        F.col("zip").alias("c_zip"),
        F.col("lat").alias("c_lat"),
        F.col("lon").alias("c_lon"),
        F.floor(F.col("lat") / deg).cast("long").alias("cell_lat"),
        F.pmod(F.floor((F.col("lon") + 180.0) / deg).cast("long"), F.lit(_lon_cells(deg))).alias("cell_lon"),
    )


def zips_within(
    origins: DataFrame,
    centroids: DataFrame,
    radius_col: str = "radius",
    cell_miles: float = DEFAULT.radius_miles,
    among: DataFrame | None = None,
) -> DataFrame:
    """All (origin, zip) pairs whose centroids lie within the origin's radius.

    ``origins`` carries a normalized ``zip`` and a ``radius`` in miles plus any key columns.
    Returns the origin columns plus ``near_zip`` and ``miles``. An origin whose ZIP has no
    centroid yields nothing. ``among`` holds the centroids to be found, by default all.
    """
    deg = _cell_deg(cell_miles)
    n_lon = _lon_cells(deg)
    cents = centroid_cells(centroids if among is None else among, cell_miles)
    located = origins.join(
        F.broadcast(centroids.select(F.col("zip").alias("o_zip"), F.col("lat").alias("o_lat"), F.col("lon").alias("o_lon"))),
        F.col("zip") == F.col("o_zip"),
    )
    dlat = F.col(radius_col) / MILES_PER_DEGREE
    # Longitude half-width of a spherical cap: asin(sin(r/R) / cos(lat)); the whole circle when
    # the cap reaches a pole.
    ang = F.radians(dlat)
    s = F.sin(ang) / F.cos(F.radians(F.col("o_lat")))
    dlon = F.when((F.abs(F.col("o_lat")) + dlat >= 90.0) | (s >= 1.0), F.lit(360.0)).otherwise(
        F.degrees(F.asin(F.least(F.lit(1.0), s))) * 1.000001 + _EPS
    )
    lat_cells = F.sequence(
        F.floor((F.col("o_lat") - dlat) / deg).cast("long"), F.floor((F.col("o_lat") + dlat) / deg).cast("long")
    )
    lon_lo = F.floor((F.col("o_lon") + 180.0 - dlon) / deg).cast("long")
    lon_hi = F.floor((F.col("o_lon") + 180.0 + dlon) / deg).cast("long")
    lon_cells = F.when(dlon >= 180.0, F.sequence(F.lit(0).cast("long"), F.lit(n_lon - 1).cast("long"))).otherwise(
        F.array_distinct(F.transform(F.sequence(lon_lo, lon_hi), lambda k: F.pmod(k, F.lit(n_lon).cast("long"))))
    )
    probes = located.withColumn("cell_lat", F.explode(lat_cells)).withColumn("cell_lon", F.explode(lon_cells))
    pairs = probes.join(F.broadcast(cents), ["cell_lat", "cell_lon"]).withColumn(
        "miles", haversine_miles(F.col("o_lat"), F.col("o_lon"), F.col("c_lat"), F.col("c_lon"))
    )
    keep = [c for c in origins.columns]
    return pairs.where(F.col("miles") <= F.col(radius_col)).select(*keep, F.col("c_zip").alias("near_zip"), "miles")


def branch_nearby_zips(branches: DataFrame, centroids: DataFrame, radius: float = DEFAULT.radius_miles) -> DataFrame:
    """(branch_id, zip, miles) for every centroid ZIP within ``radius`` of the branch ZIP."""
    origins = branches.select("branch_id", normalize_zip("zip").alias("zip"), F.lit(float(radius)).alias("radius"))
    return zips_within(origins, centroids, "radius", radius).select(
        "branch_id", F.col("near_zip").alias("zip"), "miles"
    )


def branch_centroids(branches: DataFrame, centroids: DataFrame) -> DataFrame:
    """Branches whose normalized ZIP has a centroid, with its coordinates."""
    return branches.select("branch_id", normalize_zip("zip").alias("zip")).join(
        F.broadcast(centroids.select("zip", "lat", "lon")), "zip"
    )


def branch_overlap(branches: DataFrame, centroids: DataFrame, radius: float = DEFAULT.radius_miles) -> DataFrame:
    """Pairs of branches (a < b) whose radius ZIP sets share at least one ZIP."""
    near = branch_nearby_zips(branches, centroids, radius)
    a = near.select(F.col("branch_id").alias("branch_a"), "zip")
    b = near.select(F.col("branch_id").alias("branch_b"), "zip")
    shared = a.join(b, "zip").where("branch_a < branch_b").groupBy("branch_a", "branch_b").agg(
        F.count(F.lit(1)).alias("shared_zips")
    )
    bc = branch_centroids(branches, centroids)
    ca = bc.select(F.col("branch_id").alias("branch_a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"))
    cb = bc.select(F.col("branch_id").alias("branch_b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"))
    return (
        shared.join(F.broadcast(ca), "branch_a")
        .join(F.broadcast(cb), "branch_b")
        .select(
            "branch_a",
            "branch_b",
            "shared_zips",
            haversine_miles(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b")).alias("miles"),
        )
    )


def nearest_branch_by_zip(zips: DataFrame, branches: DataFrame, centroids: DataFrame, first_miles: float = DEFAULT.radius_miles) -> DataFrame:
    """For each distinct centroid ZIP in ``zips`` (column ``zip``), the nearest branch; ties go to the lower branch_id.

    The search goes outwards: a ZIP with a branch within ``first_miles`` is settled, the others are
    searched within four times that distance, and so on until the radius spans the globe.
    """
    waiting = materialize(centroids.join(zips.select("zip").distinct(), "zip", "left_semi"))
    located = materialize(branch_centroids(branches, centroids).select("branch_id", "zip"))
    found, miles = None, first_miles
    while True:
        ring = located.withColumn("radius", F.lit(float(miles)))
        near = zips_within(ring, centroids, "radius", miles, among=waiting).groupBy("near_zip").agg(F.min(F.struct("miles", "branch_id")).alias("best"))
        near = materialize(near.select(F.col("near_zip").alias("zip"), "best.branch_id", "best.miles"))
        found = near if found is None else found.unionByName(near)
        waiting = materialize(waiting.join(near, "zip", "left_anti"))
        if miles > HALF_GLOBE_MILES or waiting.isEmpty():
            return found
        miles *= 4


def nearest_branch_by_company(
    companies: DataFrame, branches: DataFrame, centroids: DataFrame, radius: float = DEFAULT.radius_miles
) -> DataFrame:
    """Each active US company's nearest branch by headquarters ZIP centroid."""
    active = companies.where(~F.col("is_defunct") & (F.col("country") == "US")).select(
        "company_id", normalize_zip("hq_zip").alias("zip")
    ).where(F.col("zip").isNotNull())
    nearest = nearest_branch_by_zip(active, branches, centroids)
    return active.join(nearest, "zip").select(
        "company_id", "branch_id", "miles", (F.col("miles") <= radius).alias("within_radius")
    )


# Plain-SQL statement of the branch radius list (DuckDB dialect, input tables as views).
BRANCH_NEARBY_ZIPS_SQL = f"""
WITH b AS (
  SELECT b.branch_id, c.lat, c.lon FROM branches b JOIN zip_centroids c ON c.zip = {zip_sql('b.zip')}
)
SELECT b.branch_id, z.zip, {miles_sql('b.lat', 'b.lon', 'z.lat', 'z.lon')} AS miles
FROM b, zip_centroids z
WHERE {miles_sql('b.lat', 'b.lon', 'z.lat', 'z.lon')} <= 50
"""

BRANCH_OVERLAP_SQL = f"""
WITH near AS ({BRANCH_NEARBY_ZIPS_SQL}),
c AS (SELECT b.branch_id, z.lat, z.lon FROM branches b JOIN zip_centroids z ON z.zip = {zip_sql('b.zip')})
SELECT a.branch_id AS branch_a, b.branch_id AS branch_b, count(*) AS shared_zips,
       any_value({miles_sql('ca.lat', 'ca.lon', 'cb.lat', 'cb.lon')}) AS miles
FROM near a JOIN near b ON a.zip = b.zip AND a.branch_id < b.branch_id
JOIN c ca ON ca.branch_id = a.branch_id JOIN c cb ON cb.branch_id = b.branch_id
GROUP BY 1, 2
"""

NEAREST_BRANCH_BY_COMPANY_SQL = f"""
WITH co AS (
  SELECT c.company_id, z.lat, z.lon FROM companies c JOIN zip_centroids z ON z.zip = {zip_sql('c.hq_zip')}
  WHERE NOT c.is_defunct AND c.country = 'US'
), br AS (SELECT b.branch_id, z.lat, z.lon FROM branches b JOIN zip_centroids z ON z.zip = {zip_sql('b.zip')}),
d AS (
  SELECT co.company_id, br.branch_id, {miles_sql('co.lat', 'co.lon', 'br.lat', 'br.lon')} AS miles FROM co, br
), r AS (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY miles, branch_id) AS rn FROM d)
SELECT company_id, branch_id, miles, miles <= 50 AS within_radius FROM r WHERE rn = 1
"""
