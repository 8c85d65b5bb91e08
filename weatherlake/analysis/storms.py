"""Rain at single gauges put together into storms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherlake.analysis.places import places_around
from weatherlake.functions.json_values import is_finite

APART_MICROS = 30 * 60 * 1_000_000
APART_KM = 10.0
BLOCK_MICROS = 6 * 3600 * 1_000_000


def rain_spells(rain: DataFrame) -> DataFrame:
    """Wet readings of one gauge with no gap of over 30 minutes, as one row with the ``id`` (start, gauge)."""
    moments = (rain.groupBy("station_id", "timestamp")
               .agg(F.count("*").alias("readings"), F.sum("value").alias("rainfall"), F.max("value").alias("peak"))
               .withColumn("at", F.unix_micros("timestamp")))
    order = Window.partitionBy("station_id").orderBy("at")
    gap = F.col("at") - F.lag("at").over(order)
    return (moments.withColumn("turn", F.coalesce((gap > APART_MICROS).cast("int"), F.lit(0)))
            .withColumn("spell", F.sum("turn").over(order)).groupBy("station_id", "spell")
            .agg(F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"), F.min("at").alias("first"),
                 F.max("at").alias("last"), F.sum("readings").alias("readings"), F.sum("rainfall").alias("rainfall"),
                 F.max("peak").alias("peak"))
            .withColumn("id", F.struct("started", "station_id")).drop("spell"))


def spell_links(spells: DataFrame, stations: DataFrame) -> DataFrame:
    """Pairs (a, b) of spells at gauges near each other with readings at most 30 minutes apart, both ways round.

    As a spell has no longer gap, such readings exist exactly if the spells overlap or
    lie at most 30 minutes apart.  Spells meet in the blocks of time that they share.
    At one gauge spells never overlap, so links grow with the spells, not with their square.
    """
    near = (stations.select("station_id", F.inline(places_around(
        F.col("latitude"), F.col("longitude"), stations, "station_id", APART_KM))).where("place != station_id"))
    block = lambda at: F.floor(at / BLOCK_MICROS)
    blocks = lambda late: F.explode(F.sequence(block(F.col("first")), block(F.col("last") + late)))
    left = spells.join(near, "station_id").select(
        F.col("id").alias("a"), F.col("place").alias("gauge"), F.col("first").alias("first_a"),
        F.col("last").alias("last_a"), blocks(APART_MICROS).alias("block"))
    right = spells.select(F.col("id").alias("b"), F.col("station_id").alias("gauge"), "first", "last",
                          blocks(APART_MICROS).alias("block"))
    pairs = (left.join(right, ["gauge", "block"])
             .where((F.col("first") - F.col("last_a") <= APART_MICROS) & (F.col("first_a") - F.col("last") <= APART_MICROS)))
    return pairs.select("a", "b").distinct()


def _first_of_each_storm(spells: DataFrame, links: DataFrame) -> DataFrame:
    """(id, storm): the least spell that links lead to.

    Every spell takes the least one known to its neighbours, then what that one knows,
    so knowledge travels ever farther and few turns are needed.
    """
    known = spells.select("id", F.col("id").alias("storm")).checkpoint(eager=True)
    while True:
        told = (links.join(known, links["b"] == known["id"]).groupBy(F.col("a").alias("id"))
                .agg(F.min("storm").alias("told")))
        heard = (known.join(told, "id", "left")
                 .select("id", F.col("storm").alias("before"), F.least("storm", "told").alias("storm"))
                 .checkpoint(eager=True))
        if heard.where("storm < before").isEmpty():
            return known
        further = heard.select(F.col("id").alias("storm"), F.col("storm").alias("further"))
        known = heard.join(further, "storm").select("id", F.col("further").alias("storm")).checkpoint(eager=True)


def storms(measurements: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per storm: rain readings connected by steps of at most 30 minutes and 10 km.

    Only readings above 0 at gauges with a known location count, repeated ones too.
    A storm is named by its start and the least gauge that had rain then.
    """
    located = stations.dropna(subset=["latitude", "longitude"]).select("station_id", "latitude", "longitude")
    rain = measurements.where((F.col("parameter") == "rainfall") & is_finite(F.col("value")) & (F.col("value") > 0))
    spells = rain_spells(rain.join(located, "station_id", "left_semi")).checkpoint(eager=True)
    links = spell_links(spells, located).checkpoint(eager=True)
    return (spells.join(_first_of_each_storm(spells, links), "id").groupBy("storm")
            .agg(F.max("ended").alias("ended"), F.count_distinct("station_id").alias("gauges"),
                 F.sum("readings").alias("readings"), F.sum("rainfall").alias("rainfall"), F.max("peak").alias("peak"))
            .select("storm.started", F.col("storm.station_id").alias("first_gauge"), "ended", "gauges", "readings",
                    "rainfall", "peak"))
