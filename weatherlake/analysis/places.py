"""Finding the nearest of a set of places.

Places are rows of a dimension table, gauges or forecast areas.  There are as
many as stand in the country, whatever the number of measurements, so the list
passes through the driver and every task looks through it in blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
BLOCK = 1024               # places compared at once, which bounds a task's memory


def distance_km(lat1, lon1, lat2, lon2):
    """Great-circle distance between numpy arrays of degrees."""
    lat1, lon1, lat2, lon2 = (np.radians(x) for x in (lat1, lon1, lat2, lon2))
    h = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(h, 0, 1)))


def nearest_place(latitude: Column, longitude: Column, places: DataFrame, name: str) -> Column:
    """The ``name`` of the place nearest to a location; ties go to the least name by binary order.

    ``places`` has ``latitude`` and ``longitude``; those without a location are left
    out.  The result is NULL only if no place is left; a missing location is as
    far from one place as from another.
    """
    rows = sorted((r[0], r[1], r[2]) for r in places.select(name, "latitude", "longitude").dropna().collect())
    if not rows:
        return F.lit(None).cast("string")
    names, lats, lons = [r[0] for r in rows], np.array([r[1] for r in rows]), np.array([r[2] for r in rows])

    def find(lat: pa.Array, lon: pa.Array) -> pa.Array:
        lat, lon = (x.to_numpy(zero_copy_only=False).astype(float)[:, None] for x in (lat, lon))
        best, least = np.zeros(len(lat), int), np.full(len(lat), np.inf)
        for at in range(0, len(names), BLOCK):
            km = distance_km(lat, lon, lats[None, at:at + BLOCK], lons[None, at:at + BLOCK])
            km = np.where(np.isnan(km), np.inf, km)
            place = km.argmin(axis=1)
            closer = km[np.arange(len(km)), place] < least
            best[closer], least[closer] = at + place[closer], km[closer, place[closer]]
        return pa.array([names[b] for b in best], pa.string())

    return F.arrow_udf(find, "string")(latitude, longitude)


def places_around(latitude: Column, longitude: Column, places: DataFrame, name: str,
                  within_km: float = math.inf) -> Column:
    """An array of (place, km) with every located place at most ``within_km`` away from a location."""
    rows = places.select(name, "latitude", "longitude").dropna().collect()
    names = np.array([r[0] for r in rows], dtype=object)
    lats, lons = (np.array([r[k] for r in rows], dtype=float) for k in (1, 2))
    kind = pa.list_(pa.struct([("place", pa.string()), ("km", pa.float64())]))

    def find(lat: pa.Array, lon: pa.Array) -> pa.Array:
        found = []
        for at in zip(lat.to_pylist(), lon.to_pylist()):
            km = distance_km(*at, lats, lons)
            near = np.flatnonzero(km <= within_km)
            found.append([{"place": p, "km": d} for p, d in zip(names[near], km[near].tolist())])
        return pa.array(found, kind)

    return F.arrow_udf(find, "array<struct<place:string,km:double>>")(latitude, longitude)
