"""How well four-day outlooks foretell each day's range of temperature and humidity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlake.functions.json_values import is_finite, local_date

PARAMETERS = ["temperature", "humidity"]


def outlook_accuracy(outlooks: DataFrame, measurements: DataFrame) -> DataFrame:
    """Forecast and observed bounds, and how far apart they are, by parameter and days ahead.

    The observed bounds are the least and greatest reading of any station on the
    feed-local day that an outlook speaks of.  Each outlook with both bounds counts
    once, if that day has readings.  Readings are reduced to one row a day before
    they meet the outlooks.
    """
    day = local_date(F.col("forecast_date"))
    said = outlooks.select(
        day.alias("day"), F.date_diff(day, local_date(F.col("timestamp"))).alias("lead_days"),
        F.inline(F.array(*[F.struct(F.lit(p).alias("parameter"), F.col(f"{p}_low").alias("low"),
                                    F.col(f"{p}_high").alias("high")) for p in PARAMETERS]))).dropna()
    seen = (measurements.where(F.col("parameter").isin(PARAMETERS) & is_finite(F.col("value")))
            .groupBy("parameter", local_date(F.col("timestamp")).alias("day"))
            .agg(F.min("value").alias("least"), F.max("value").alias("most")))
    return said.join(seen, ["parameter", "day"]).groupBy("parameter", "lead_days").agg(
        F.count("*").alias("forecasts"), F.avg("low").alias("forecast_low"), F.avg("high").alias("forecast_high"),
        F.avg("least").alias("observed_low"), F.avg("most").alias("observed_high"),
        F.avg(F.abs(F.col("low") - F.col("least"))).alias("low_error"),
        F.avg(F.abs(F.col("high") - F.col("most"))).alias("high_error"))
