"""Predicting each station's temperature for the next hour."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherlake.analysis.hourly import local_hour

INPUTS = ["latest", "age", "day_before", "sin1", "cos1", "sin2", "cos2"]


def past_inputs(hours: DataFrame, mean: float) -> DataFrame:
    """``hourly_weather`` rows with a temperature, beside what was known before each hour.

    ``latest`` is the station's last earlier hourly temperature and ``age`` tells how
    far back it lies; ``day_before`` is the one of 24 hours ago, or else ``latest``.
    Both are ``mean`` where the station has no history.  The clock time enters as
    two waves through the day.
    """
    warm = hours.where("temperature is not null").select("station_id", "hour", F.col("temperature").alias("actual"))
    before = Window.partitionBy("station_id").orderBy("hour")
    earlier = warm.select("station_id", (F.col("hour") + F.expr("interval 24 hours")).alias("hour"),
                          F.col("actual").alias("day_before"))
    angle = 2 * math.pi / 24 * local_hour(F.col("hour"))
    since = (F.unix_timestamp("hour") - F.unix_timestamp(F.lag("hour").over(before))) / 3600
    return (warm.withColumns({"latest": F.coalesce(F.lag("actual").over(before), F.lit(mean)),
                              "age": F.least(F.coalesce(since, F.lit(24.0)), F.lit(24.0))})
            .join(earlier, ["station_id", "hour"], "left")
            .withColumns({"day_before": F.coalesce("day_before", "latest"),
                          "sin1": F.sin(angle), "cos1": F.cos(angle), "sin2": F.sin(2 * angle), "cos2": F.cos(2 * angle)}))


def temperature_forecast(hours: DataFrame, first_scored: dt.datetime,
                         model_path: str) -> tuple[DataFrame, DataFrame]:
    """(station_id, hour, actual, predicted) from ``first_scored`` on, and the errors beside naive forecasts.

    A linear regression is trained on the hours before and stored at ``model_path``.
    Inputs come from before the predicted hour alone.  The errors are root mean
    squares for the model, for the mean training temperature and for the
    station's latest temperature.  Without training rows both results are empty.
    """
    training = F.col("hour") < F.lit(first_scored)
    mean = hours.where(training).agg(F.avg("temperature")).first()[0]
    rows = VectorAssembler(inputCols=INPUTS, outputCol="inputs").transform(
        past_inputs(hours, mean or 0.0)).checkpoint(eager=True)
    if mean is None:
        scored = rows.limit(0).withColumn("predicted", F.lit(0.0))
    else:
        regression = LinearRegression(featuresCol="inputs", labelCol="actual", predictionCol="predicted", regParam=0.01)
        regression.fit(rows.where(training)).write().overwrite().save(model_path)
        scored = LinearRegressionModel.load(model_path).transform(rows.where(~training))
    error = lambda guess: F.sqrt(F.avg((guess - F.col("actual")) ** 2))
    errors = scored.agg(error(F.col("predicted")).alias("model"), error(F.lit(mean or 0.0)).alias("training_mean"),
                        error(F.col("latest")).alias("latest_temperature")).where("model is not null")
    return scored.select("station_id", "hour", "actual", "predicted"), errors
