"""Station geometry: co-located pairs, nearest neighbours and site groups.

Distance joins are equi-joins on 3-D grid cubes (see ``functions.geo``): each station
is matched only against stations in its own and the 26 adjacent cubes, then the exact
great-circle distance filters.  Nearest neighbours use a ladder of cube sizes: a
station is settled at the first size where its best candidate lies within the cube
side (nothing closer can hide outside the neighbourhood); only unsettled stations move
on to the next, coarser size.  The first size follows the typical station spacing, so
dense networks settle at small sizes and sparse ones skip sizes that would settle
nothing.  Site groups are connected components found by label
propagation with pointer jumping, run to a fixed point, checkpointing every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydromart.operators.graph import connected_components
from hydromart.session import cut_lineage
from hydromart.functions.geo import EARTH_RADIUS_M, cube, haversine_m, neighbour_cubes

NEAR_M = 100.0
# The nearest-station search starts near the typical spacing of stations spread over
# this area (square metres, about the Earth's land area) and grows the cube side tenfold
# per level; the last level exceeds the Earth's diameter, so every station settles.
SPREAD_AREA_M2 = 1.5e14
LADDER_FACTOR = 10.0
MIN_SIDE_M = 100.0


def search_sides(stations: int) -> list[float]:
    """Cube sides for the nearest-station levels, given the number of stations."""
    side = max(MIN_SIDE_M, (SPREAD_AREA_M2 / max(stations, 1)) ** 0.5 / 4)
    sides = []
    while side < 2 * EARTH_RADIUS_M:
        sides.append(side)
        side *= LADDER_FACTOR
    return sides + [4 * EARTH_RADIUS_M]


def valid_stations(monitoring_location: DataFrame) -> DataFrame:
    """Distinct stations with usable coordinates: present, in range and not (0, 0)."""
    lat, lon = F.col("latitude"), F.col("longitude")
    ok = (lat.isNotNull() & lon.isNotNull() & lat.between(-90, 90) & lon.between(-180, 180)
          & ~((lat == 0) & (lon == 0)))
    return (monitoring_location.where(F.col("mloc_uid").isNotNull() & ok)
            .groupBy("mloc_uid").agg(F.first("org_uid").alias("org_uid"),
                                     F.first("latitude").alias("latitude"),
                                     F.first("longitude").alias("longitude")))


def _candidates(left: DataFrame, right: DataFrame, side: float, keep: tuple[str, ...] = ()) -> DataFrame:
    """Pairs (a from ``left``, b from ``right``) in the same or adjacent cubes.

    Columns in ``keep`` come along as ``<name>_a`` and ``<name>_b``.  The join is always a
    shuffled one: each station stands for 27 cubes on the left, which the size of the
    stored stations, by which Spark would choose a broadcast, does not tell.
    """
    a = left.select(F.col("mloc_uid").alias("a"), F.col("latitude").alias("lat_a"),
                    F.col("longitude").alias("lon_a"), *[F.col(c).alias(f"{c}_a") for c in keep],
                    F.explode(neighbour_cubes(cube(F.col("latitude"), F.col("longitude"),
                                                   side))).alias("cell"))
    b = right.select(F.col("mloc_uid").alias("b"), F.col("latitude").alias("lat_b"),
                     F.col("longitude").alias("lon_b"), *[F.col(c).alias(f"{c}_b") for c in keep],
                     cube(F.col("latitude"), F.col("longitude"), side).alias("cell"))
    return a.join(b.hint("merge"), "cell").drop("cell").withColumn(
        "distance_m", haversine_m(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b")))


def colocated_pairs(stations: DataFrame, within_m: float = NEAR_M) -> DataFrame:
    """Unordered pairs of valid stations within ``within_m`` metres (a < b)."""
    pairs = _candidates(stations, stations, within_m, keep=("org_uid",)).where(
        (F.col("a") < F.col("b")) & (F.col("distance_m") <= within_m))
    return pairs.select(F.col("a").alias("mloc_uid_a"), F.col("b").alias("mloc_uid_b"),
                        (F.col("org_uid_a") == F.col("org_uid_b")).alias("same_org"), "distance_m")


def nearest_stations(stations: DataFrame, sides: list[float] | None = None) -> DataFrame:
    """For each valid station, the nearest other one (ties: smallest uid) and its distance.

    Stations sharing exact coordinates are answered without any search: the nearest is
    the smallest other uid at the same point, at distance 0.  Every other station is
    searched for among one representative per point (its smallest uid, which is also
    the tie-break winner there), so a point holding very many stations costs one row.
    """
    point = ["latitude", "longitude"]
    # the two smallest uids per point decide every shared point's answer; both come
    # from partial aggregations, so a point holding many stations is never collected
    firsts = stations.groupBy(*point).agg(F.min("mloc_uid").alias("_first"),
                                          F.count("*").alias("_n"))
    crowded = firsts.where(F.col("_n") >= 2)
    seconds = (stations.join(crowded, point).where(F.col("mloc_uid") != F.col("_first"))
               .groupBy(*point).agg(F.min("mloc_uid").alias("_second")))
    firsts = firsts.join(seconds, point, "left")
    shared = (stations.join(firsts.where(F.col("_n") >= 2), point)
              .select("mloc_uid",
                      F.when(F.col("mloc_uid") == F.col("_first"), F.col("_second"))
                      .otherwise(F.col("_first")).alias("nearest_uid"),
                      F.lit(0.0).alias("distance_m")))
    reps = firsts.select(F.col("_first").alias("mloc_uid"), "latitude", "longitude").where(
        F.col("_first").isNotNull())
    lone = firsts.where(F.col("_n") == 1).select(
        F.col("_first").alias("mloc_uid"), "latitude", "longitude")
    return shared.unionByName(_nearest_by_ladder(lone, reps, sides))


def _nearest_by_ladder(queries: DataFrame, stations: DataFrame,
                       sides: list[float] | None = None) -> DataFrame:
    """Nearest station (other than itself) among ``stations`` for each of ``queries``.

    The result is exact for any ladder of sides; the ladder only decides how much work
    each level does.
    """
    pending = queries.select("mloc_uid", "latitude", "longitude")
    if sides is None:
        sides = search_sides(stations.count())
    settled = []
    for i, side in enumerate(sides):
        cand = _candidates(pending, stations, side).where(F.col("a") != F.col("b"))
        # each level's best candidates are computed once and kept; later levels and the
        # final union read them back instead of recomputing the distance join
        best = cut_lineage(cand.groupBy("a").agg(F.min(F.struct("distance_m", "b")).alias("best")))
        last = i == len(sides) - 1
        done = best if last else best.where(F.col("best.distance_m") <= side)
        done = done.select(F.col("a").alias("mloc_uid"), F.col("best.b").alias("nearest_uid"),
                           F.col("best.distance_m").alias("distance_m"))
        settled.append(done)
        if last:
            break
        pending = pending.join(done.select("mloc_uid"), "mloc_uid", "left_anti")
        if pending.isEmpty():
            break
    out = settled[0]
    for s in settled[1:]:
        out = out.unionByName(s)
    return out


def connected_groups(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(mloc_uid, group_id, group_size)``; group_id is the smallest uid of the component."""
    found = connected_components(edges.select(F.col("mloc_uid_a").alias("u"), F.col("mloc_uid_b").alias("v")))
    labels = (vertices.select("mloc_uid").join(found.withColumnRenamed("node", "mloc_uid"), "mloc_uid", "left")
              .select("mloc_uid", F.coalesce("component", "mloc_uid").alias("group_id")))
    sizes = labels.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "group_id").select("mloc_uid", "group_id", "group_size")


def site_groups(stations: DataFrame) -> DataFrame:
    """``(mloc_uid, group_id, group_size)`` of valid stations linked by steps of at most ``NEAR_M``.

    Stations at the same coordinates always share a site, so one of them, the smallest
    uid, stands for all in the search for links: a point with very many stations costs one
    row there, not all pairs.
    """
    point = ["latitude", "longitude"]
    points = cut_lineage(stations.groupBy(*point).agg(
        F.min_by("org_uid", "mloc_uid").alias("org_uid"), F.min("mloc_uid").alias("mloc_uid"),
        F.count("*").alias("stations")), "points")
    groups = connected_groups(points, colocated_pairs(points)).select("mloc_uid", "group_id")
    placed = cut_lineage(points.join(groups, "mloc_uid").select(*point, "group_id", "stations"), "groups")
    sizes = placed.groupBy("group_id").agg(F.sum("stations").alias("group_size"))
    return (stations.select("mloc_uid", *point).join(placed.join(sizes, "group_id"), point)
            .select("mloc_uid", "group_id", "group_size"))
