"""Finding the readings of broken or stuck sensors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherlake.analysis.hourly import local_hour
from weatherlake.functions.json_values import is_finite

# Feed -> least and greatest value that can be true; None is no limit.
POSSIBLE = {"humidity": (0.0, 100.0), "rainfall": (0.0, None), "wind-speed": (0.0, None), "wind-direction": (0.0, 360.0)}
STICKING = ["temperature", "humidity"]
STUCK_READINGS, STUCK_SECONDS = 3, 12 * 3600
COMPARED = ["temperature", "humidity", "wind-speed"]
FAR, MARGIN = 10, 0.001        # a reading is an outlier beyond FAR usual deviations and this margin


def _impossible() -> Column:
    value, wrong = F.col("value"), ~is_finite(F.col("value"))
    for feed, (least, most) in POSSIBLE.items():
        outside = value < least if most is None else (value < least) | (value > most)
        wrong = wrong | ((F.col("parameter") == feed) & outside)
    return wrong


def _is_stuck(start: str, end: str, readings: str) -> Column:
    seconds = (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000
    return (F.col(readings) >= STUCK_READINGS) & (seconds >= STUCK_SECONDS)


def stuck_readings(measurements: DataFrame) -> DataFrame:
    """Readings in long runs of one value, with all their columns.

    Runs are first found within each day of a series, so that a gauge with very many
    readings is spread over tasks.  Only the first and last run of a day can go on in
    another day; these few are then put together.
    """
    series = ["station_id", "parameter"]
    rows = measurements.where(F.col("parameter").isin(STICKING)).withColumn("day", F.to_date("timestamp"))
    in_day = Window.partitionBy(*series, "day").orderBy("timestamp", "measurement_id")
    rows = (rows.withColumn("turn", (~F.col("value").eqNullSafe(F.lag("value").over(in_day))).cast("int"))
            .withColumn("run", F.sum("turn").over(in_day)).drop("turn"))
    own = Window.partitionBy(*series, "day", "run")
    rows = rows.select("*", F.min("timestamp").over(own).alias("start"), F.max("timestamp").over(own).alias("end"),
                       F.count("*").over(own).alias("readings"))

    runs = rows.groupBy(*series, "day", "run").agg(*[F.first(c).alias(c) for c in ("value", "start", "end", "readings")])
    last = runs.groupBy(*series, "day").agg(F.max("run").alias("last_run"))
    outer = runs.join(last, [*series, "day"]).where("run = 1 or run = last_run")
    in_series = Window.partitionBy(*series).orderBy("day", "run")
    goes_on = (F.col("value") == F.lag("value").over(in_series)) & (F.col("day") != F.lag("day").over(in_series))
    whole = Window.partitionBy(*series, "long_run")
    long = (outer.withColumn("turn", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
            .withColumn("long_run", F.sum("turn").over(in_series))
            .select(*series, "day", "run", F.min("start").over(whole).alias("start"),
                    F.max("end").over(whole).alias("end"), F.sum("readings").over(whole).alias("readings"))
            .where(_is_stuck("start", "end", "readings")).select(*series, "day", "run", F.lit(True).alias("long")))
    return (rows.join(long, [*series, "day", "run"], "left")
            .where(F.col("long") | _is_stuck("start", "end", "readings")).select(*measurements.columns))


def medians(counts: DataFrame, groups: list[str], value: str, name: str) -> DataFrame:
    """The exact median of ``value`` in each group, where ``n`` says how often a value occurs.

    Values are counted before they are sorted, so a group costs as much as it has different ones.
    """
    up_to = Window.partitionBy(*groups).orderBy(value)
    ranked = (counts.groupBy(*groups, value).agg(F.sum("n").alias("n"))
              .select(*groups, value, F.sum("n").over(up_to).alias("rank"),
                      F.sum("n").over(Window.partitionBy(*groups)).alias("total")))
    middle = [F.min(F.when(F.col("rank") >= F.expr(place), F.col(value))) for place in ("(total + 1) div 2", "total div 2 + 1")]
    return ranked.groupBy(*groups).agg(((middle[0] + middle[1]) / 2).alias(name))


def usual_values(measurements: DataFrame) -> DataFrame:
    """Median and median deviation of each feed by hour of the day, over all stations and days."""
    groups = ["parameter", "hour_of_day"]
    counts = (measurements.where(F.col("parameter").isin(COMPARED))
              .groupBy("parameter", local_hour(F.col("timestamp")).alias("hour_of_day"), "value").agg(F.count("*").alias("n")))
    middle = medians(counts, groups, "value", "usual")
    away = counts.join(middle, groups).withColumn("away", F.abs(F.col("value") - F.col("usual")))
    return middle.join(medians(away, groups, "away", "deviation"), groups)


def with_faults(measurements: DataFrame) -> DataFrame:
    """All rows with ``fault``: 'impossible', 'stuck', 'outlier' or NULL, the first that applies.

    Impossible values take no part in the other checks.  Repeated rows all stay.
    """
    checked = measurements.withColumn("impossible", _impossible())
    possible = checked.where(~F.col("impossible")).drop("impossible")
    key = ["station_id", "parameter", "timestamp", "measurement_id", "value"]
    stuck = stuck_readings(possible.select(*key)).distinct().withColumn("stuck", F.lit(True))
    usual = F.broadcast(usual_values(possible))        # a row for each feed and hour of the day
    far = (F.col("deviation") > 0) & (F.abs(F.col("value") - F.col("usual")) > FAR * F.col("deviation") + MARGIN)
    return (checked.join(stuck, key, "left").withColumn("hour_of_day", local_hour(F.col("timestamp")))
            .join(usual, ["parameter", "hour_of_day"], "left")
            .select(*measurements.columns, F.when(F.col("impossible"), "impossible").when(F.col("stuck"), "stuck")
                    .when(far, "outlier").alias("fault")))
