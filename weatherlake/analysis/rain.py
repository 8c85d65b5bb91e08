"""How often two-hour forecasts were right about rain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlake.analysis.places import nearest_place
from weatherlake.functions.json_values import is_finite


def rain_in_windows(windows: DataFrame, rain: DataFrame) -> DataFrame:
    """Whether it rained at ``gauge`` from ``valid_from`` to before ``valid_to``.

    One row for each different window in which the gauge has a reading, with
    ``fell``.  Readings and windows meet in the clock hours they share, so the
    join is on equal keys; of each hour only readings inside the window count.
    """
    hour = lambda ts: F.date_trunc("hour", ts)
    last = F.col("valid_to") - F.expr("interval 1 microsecond")
    spread = (windows.select("gauge", "valid_from", "valid_to").where("valid_from < valid_to").distinct()
              .withColumn("hour", F.explode(F.sequence(hour("valid_from"), hour(last), F.expr("interval 1 hour")))))
    readings = rain.groupBy(F.col("station_id").alias("gauge"), "timestamp").agg((F.max("value") > 0).alias("wet"))
    return (spread.join(readings.withColumn("hour", hour("timestamp")), ["gauge", "hour"])
            .where("timestamp >= valid_from and timestamp < valid_to")
            .groupBy("gauge", "valid_from", "valid_to").agg(F.max("wet").alias("fell")))


def rain_forecast_skill(areas: DataFrame, stations: DataFrame, forecasts: DataFrame,
                        measurements: DataFrame) -> DataFrame:
    """Right and wrong rain forecasts for each area, judged by the nearest gauge that reports rain.

    A forecast is scored if its gauge has a reading while it is valid.  Areas
    without scored forecasts have zeros; ``gauge`` is NULL only without any gauge.
    """
    rain = measurements.where((F.col("parameter") == "rainfall") & is_finite(F.col("value")))
    gauges = stations.join(rain.select("station_id").distinct(), "station_id", "left_semi")
    judged = areas.select(F.col("name").alias("area"), nearest_place(
        F.col("latitude"), F.col("longitude"), gauges, "station_id").alias("gauge")).checkpoint(eager=True)
    said = (forecasts.join(judged, "area")
            .withColumn("said", F.coalesce(F.lower("forecast_text").rlike("rain|shower|drizzle"), F.lit(False))))
    scored = said.join(rain_in_windows(said, rain), ["gauge", "valid_from", "valid_to"])
    kinds = {"hits": "said and fell", "misses": "not said and fell", "false_alarms": "said and not fell",
             "correct_dry": "not said and not fell"}
    counts = scored.groupBy("area").agg(F.count("*").alias("scored"),
                                        *[F.count_if(F.expr(test)).alias(kind) for kind, test in kinds.items()])
    return judged.join(counts, "area", "left").select(
        "area", "gauge", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("scored", *kinds)])
