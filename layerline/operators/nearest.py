"""Nearest neighbours on the globe, searched from coarse occupied cells downward.

Positions become points on the unit sphere and are put into cubes of falling
size. A point starts with the coarsest cubes that hold a station. In each step,
the cubes that can't hold its nearest station go, and the others are replaced by
the occupied cubes within them. So a point never looks at empty parts of the
globe, and the number of steps is fixed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerline.functions.geo import haversine_km

#: Edges of the cubes as shares of the earth's radius: about 3200, 800, 200, 50 and 12 km.
EDGES = (0.5, 0.125, 0.03125, 0.0078125, 0.001953125)
#: Covers the rounding of distances between points on the unit sphere.
SLACK = 1e-9


def _axes(lat: Column, lon: Column) -> list[Column]:
    lat, lon = F.radians(lat), F.radians(lon)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def _cell(axes: Sequence[str], edge: float) -> Column:
    return F.struct(*[F.floor((F.col(a) + 1) / edge).cast("int").alias(a) for a in axes])


def nearest_station(points: DataFrame, stations: DataFrame, point_key: str = "city", within: Sequence[str] = ()) -> DataFrame:
    """For every point, the closest station by great-circle distance; ties go to the smaller ``station_id``.

    Both tables have ``latitude`` and ``longitude`` in degrees; rows without them
    take no part. ``within`` names columns of both that must be equal, such as a
    month. Returns ``point_key``, ``within``, ``station_id`` and ``distance_km``;
    a point without any station gives no row.
    """
    axes, own = ["x", "y", "z"], ["_px", "_py", "_pz"]
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    lat, lon = F.col("latitude").cast("double"), F.col("longitude").cast("double")
    sky = stations.where(placed).select(*within, "station_id", lat.alias("_lat"), lon.alias("_lon"),
                                        *[a.alias(n) for n, a in zip(axes, _axes(lat, lon), strict=True)])
    search = points.where(placed).select(point_key, *within, lat.alias("_plat"), lon.alias("_plon"),
                                         *[a.alias(n) for n, a in zip(own, _axes(lat, lon), strict=True)])
    who = [point_key, *within]
    for step, edge in enumerate(EDGES):
        above = F.lit(0) if step == 0 else _cell(axes, EDGES[step - 1])
        cells = (sky.groupBy(*within, above.alias("_above"), _cell(axes, edge).alias("_cell"))
                 .agg(F.min(F.struct("station_id", *axes)).alias("_one")))
        if step == 0:
            cells = F.broadcast(cells)  # at most 64 cubes for each group of ``within``
            search = search.withColumn("_above", F.lit(0))
        met = search.join(cells, [*within, "_above"])
        # The nearest corner or side of the cube, and a station that is really there.
        gaps = [F.greatest(F.col("_cell")[a] * edge - 1 - F.col(p), F.col(p) - ((F.col("_cell")[a] + 1) * edge - 1), F.lit(0.0))
                for a, p in zip(axes, own, strict=True)]
        least = F.sqrt(sum((g * g for g in gaps), F.lit(0.0)))
        sure = F.sqrt(sum((F.pow(F.col("_one")[a] - F.col(p), 2) for a, p in zip(axes, own, strict=True)), F.lit(0.0)))
        found = (met.groupBy(*who, "_plat", "_plon", *own)
                 .agg(F.min(sure).alias("_reach"), F.collect_list(F.struct(least.alias("least"), "_cell")).alias("_cells")))
        search = found.select(*who, "_plat", "_plon", *own,
                              F.explode(F.filter("_cells", lambda c: c["least"] <= F.col("_reach") + SLACK)).alias("_c")) \
            .select(*who, "_plat", "_plon", *own, F.col("_c._cell").alias("_above"))
    last = sky.withColumn("_above", _cell(axes, EDGES[-1]))
    away = haversine_km(F.col("_plat"), F.col("_plon"), F.col("_lat"), F.col("_lon"))
    return (search.join(last, [*within, "_above"]).groupBy(*who)
            .agg(F.min(F.struct(away.alias("distance_km"), "station_id")).alias("_best"))
            .select(*who, "_best.station_id", "_best.distance_km"))
