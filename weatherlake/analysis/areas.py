"""Weather where no station stands: temperatures of areas, and air quality beside the weather of its region."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherlake.analysis.places import nearest_place, places_around
from weatherlake.functions.json_values import is_finite

LEAST_KM = 0.1                 # nearer stations weigh no more than at this distance
FACTORS = ["temperature", "humidity", "rainfall", "wind_speed"]
REGIONS = ["west", "east", "north", "south", "central"]


def area_temperatures(hours: DataFrame, stations: DataFrame, areas: DataFrame) -> DataFrame:
    """Hourly temperature of each area, from all stations weighted by the inverse square of their distance.

    ``hours`` comes from ``hourly_weather``; stations and areas without a location are
    left out.  ``overall_temperature`` is the mean over all areas in the hour.
    """
    around = (stations.dropna(subset=["latitude", "longitude"])
              .select("station_id", F.inline(places_around(F.col("latitude"), F.col("longitude"), areas, "name"))))
    weight = F.pow(F.greatest("km", F.lit(LEAST_KM)), F.lit(-2.0))
    heat = F.col("temperature")
    estimates = (hours.where(heat.isNotNull()).join(around, "station_id")
                 .groupBy(F.col("place").alias("area"), "hour")
                 .agg((F.sum(weight * heat) / F.sum(weight)).alias("mean"), F.min(heat).alias("least"),
                      F.max(heat).alias("most"), F.count("*").alias("stations"), F.min("km").alias("nearest_km"))
                 # rounding must not take a mean out of the range of its values
                 .select("area", "hour", F.greatest("least", F.least("most", "mean")).alias("temperature"),
                         "stations", "nearest_km"))
    return estimates.withColumn("overall_temperature", F.avg("temperature").over(Window.partitionBy("hour")))


def air_quality_drivers(measurements: DataFrame, hours: DataFrame, stations: DataFrame, regions: DataFrame) -> DataFrame:
    """How PM2.5 in each region goes with its weather, hour by hour.

    A region's weather is the mean over the stations nearest to it.  One row per
    region and factor with an hour that has both; the correlation is NULL for fewer
    than three such hours or where either side hardly varies.
    """
    located = regions.where(F.col("region_id").isin(REGIONS)).dropna(subset=["latitude", "longitude"])
    air = (measurements.where((F.col("parameter") == "pm25") & is_finite(F.col("value")))
           .join(F.broadcast(located.select(F.col("region_id").alias("station_id"))), "station_id", "left_semi")
           .groupBy(F.col("station_id").alias("region"), F.date_trunc("hour", "timestamp").alias("hour"))
           .agg(F.avg("value").alias("pm25")))
    nearest = stations.dropna(subset=["latitude", "longitude"]).select(
        "station_id", nearest_place(F.col("latitude"), F.col("longitude"), located, "region_id").alias("region"))
    weather = hours.join(nearest, "station_id").groupBy("region", "hour").agg(*[F.avg(f).alias(f) for f in FACTORS])
    both = (air.join(weather, ["region", "hour"])
            .select("region", "pm25", F.inline(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("x"))
                                                         for f in FACTORS]))).where("x is not null"))
    varies = lambda c: F.max(c) - F.min(c) >= 0.000001
    correlation = F.try_divide(F.covar_pop("pm25", "x"), F.stddev_pop("pm25") * F.stddev_pop("x"))
    return both.groupBy("region", "factor").agg(
        F.count("*").alias("hours"), F.avg("pm25").alias("pm25"), F.avg("x").alias("factor_mean"),
        F.when((F.count("*") >= 3) & varies("pm25") & varies("x"),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation")
    ).select("region", "factor", "hours", "pm25", "factor_mean", "correlation")
