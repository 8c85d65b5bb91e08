"""Type-1 dimensions (stations, regions, areas): the newest document's attributes win.

Every element that a document lists is an occurrence of its key.  The one that
wins is the first by source_date descending, then parameter ascending, then
list position descending.  It is picked with ``min`` over an ordering struct, a
grouped aggregate that pre-reduces on the map side, so a station present in
every document (a hot key) costs one row per map task in the shuffle.

The order starts with the day, so the winners of each day are enough to find
the winner over all days.  ``daily_winners`` keeps them as a small table in which
a day can be replaced without reading the others' documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherlake.feeds import STATION_FEEDS
from weatherlake.functions.json_values import as_double

_LOCATION = "location:struct<latitude:string,longitude:string>"
# dimension -> (feeds whose documents list its keys, the list, the key's field, other fields)
_LISTS = {
    "stations": (STATION_FEEDS, "stations", "id", ["name", "device_id"]),
    "regions": (["pm25", "psi"], "region_metadata", "name", []),
    "areas": (["two-hour-forecast"], "area_metadata", "name", []),
}
DAILY_SCHEMA = ("dimension string, key string, parameter string, last_position int, name string, "
                "latitude double, longitude double, device_id string, source_date date")


def _occurrences(docs: DataFrame, dimension: str) -> DataFrame:
    """Every listed element, in the columns of ``DAILY_SCHEMA``."""
    feeds, list_name, key, others = _LISTS[dimension]
    fields = ",".join(f"{name}:string" for name in [key, *others])
    listed = (docs.where(F.col("parameter").isin(feeds))
              .select("parameter", "source_date",
                      F.from_json("validated_data", f"{list_name} array<struct<{fields},{_LOCATION}>>").alias("doc"))
              .select("parameter", "source_date", F.posexplode(f"doc.{list_name}").alias("pos", "item")))
    other = lambda name: (F.col(f"item.{name}") if name in others else F.lit(None).cast("string")).alias(name)
    return listed.select(
        F.lit(dimension).alias("dimension"), F.col(f"item.{key}").alias("key"), "parameter",
        (-F.col("pos")).alias("last_position"), other("name"),
        as_double(F.col("item.location.latitude")).alias("latitude"),
        as_double(F.col("item.location.longitude")).alias("longitude"), other("device_id"), "source_date")


def _first(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """The winning occurrence for each combination of ``keys``."""
    order = F.struct((-F.unix_date("source_date")).alias("newest_day"), "parameter", "last_position",
                     "name", "latitude", "longitude", "device_id", "source_date", "dimension", "key")
    columns = [part.split()[0] for part in DAILY_SCHEMA.split(", ")]
    return rows.groupBy(*keys).agg(F.min(order).alias("w")).select(*[f"w.{c}" for c in columns])


def daily_winners(docs: DataFrame) -> DataFrame:
    """The winning occurrence of each key on each day, for all three dimensions."""
    listed = reduce(DataFrame.unionByName, (_occurrences(docs, dimension) for dimension in _LISTS))
    return _first(listed, "dimension", "key", "source_date")


def from_daily(daily: DataFrame, dimension: str) -> DataFrame:
    """A dimension table from the winners of all days (or from any occurrences)."""
    won = _first(daily.where(F.col("dimension") == dimension), "key")
    if dimension == "stations":
        return won.select(F.col("key").alias("station_id"), "name", "latitude", "longitude",
                          F.lit(None).cast("string").alias("region"), "device_id", "source_date")
    return won.select(F.col("key").alias("region_id" if dimension == "regions" else "name"),
                      "latitude", "longitude", "source_date")


def stations(docs: DataFrame) -> DataFrame:
    """One row per station id (as text) listed by any station-feed document; region is NULL."""
    return from_daily(_occurrences(docs, "stations"), "stations")


def regions(docs: DataFrame) -> DataFrame:
    """One row per region name in the region metadata of pm25 and psi documents."""
    return from_daily(_occurrences(docs, "regions"), "regions")


def areas(docs: DataFrame) -> DataFrame:
    """One row per area name in two-hour forecast metadata."""
    return from_daily(_occurrences(docs, "areas"), "areas")
