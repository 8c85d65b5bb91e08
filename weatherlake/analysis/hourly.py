"""Measurements by clock hour, and the course of temperature through the day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherlake.analysis.places import nearest_place
from weatherlake.feeds import FEED_ZONE, STATION_FEEDS
from weatherlake.functions.json_values import is_finite

COMPASS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def local_hour(ts: Column) -> Column:
    """Hour of the feed-local day, 0 to 23."""
    return F.hour(F.from_utc_timestamp(ts, FEED_ZONE))


def hourly_weather(measurements: DataFrame) -> DataFrame:
    """One wide row per station and clock hour with a finite reading of any station feed.

    Temperature, humidity and wind speed are means, rainfall is the sum.  Each wind
    direction counts for the nearest of eight compass points; the point with most
    counts is taken, the first of ``COMPASS`` among equals, so directions around
    north don't average to south.  A feed without readings in the hour is NULL.

    One aggregation serves all columns: a gauge with very many readings is reduced
    to one row an hour before the shuffle.
    """
    value = F.col("value")
    of = lambda feed: F.when(F.col("parameter") == feed, value)
    point = F.floor((F.pmod(value, F.lit(360.0)) + 22.5) / 45) % len(COMPASS)   # halfway goes clockwise
    counts = [F.count(F.when((F.col("parameter") == "wind-direction") & (point == k), 1)).alias(name)
              for k, name in enumerate(COMPASS)]
    hours = (measurements.where(F.col("parameter").isin(STATION_FEEDS) & is_finite(value))
             .groupBy("station_id", F.date_trunc("hour", "timestamp").alias("hour"))
             .agg(F.avg(of("temperature")).alias("temperature"),
                  F.min(of("temperature")).alias("temperature_min"),
                  F.max(of("temperature")).alias("temperature_max"),
                  F.avg(of("humidity")).alias("humidity"),
                  F.sum(of("rainfall")).alias("rainfall"),
                  F.avg(of("wind-speed")).alias("wind_speed"),
                  F.max(of("wind-speed")).alias("wind_max"), *counts))
    most = F.array_max(F.array(*[F.struct(F.col(name).alias("n"), F.lit(-k).alias("order"), F.lit(name).alias("name"))
                                 for k, name in enumerate(COMPASS)]))
    return hours.withColumn("wind_direction", F.when(most["n"] > 0, most["name"])).drop(*COMPASS)


def heat_profiles(hours: DataFrame, stations: DataFrame, areas: DataFrame) -> DataFrame:
    """Each station's mean temperature by hour of the day beside the network's over the same hours.

    ``hours`` comes from ``hourly_weather``.  An hour's network temperature is the
    mean over the stations that report in it.  A station is compared with those
    hours only in which it reported itself, so one that ran on hot days alone
    does not look hot for that.  ``area`` is the forecast area nearest to it.
    """
    warm = hours.where("temperature is not null").select("station_id", "hour", "temperature")
    network = warm.groupBy("hour").agg(F.avg("temperature").alias("network"))
    located = stations.select("station_id", nearest_place(F.col("latitude"), F.col("longitude"), areas, "name")
                              .alias("area"))
    return (warm.join(network, "hour")
            .groupBy("station_id", local_hour(F.col("hour")).alias("hour_of_day"))
            .agg(F.count("*").alias("hours"), F.avg("temperature").alias("temperature"),
                 F.avg("network").alias("network_temperature"))
            .join(located, "station_id", "left")
            .select("station_id", "hour_of_day", "area", "hours", "temperature", "network_temperature"))
