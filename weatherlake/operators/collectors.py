"""One measurement series from the files of all collectors.

Collectors land the same feeds side by side and their gauges overlap, while the
raw table keeps one collector's document per feed and day.  Here every valid
file counts, so no gauge is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlake.feeds import STATION_FEEDS
from weatherlake.functions.json_values import as_double, is_finite, iso_instant, local_date
from weatherlake.operators.validate import check_documents, routed_files
from weatherlake.sources.landing import file_date

READINGS = ("reading_unit string, "
            "readings array<struct<timestamp:string,data:array<struct<stationId:string,value:string>>>>")


def checked_station_files(scan: DataFrame, registry: DataFrame) -> DataFrame:
    """Station-feed files whose name holds a day: path, parameter, modification_time, reason, validated_data."""
    files = scan.where(F.col("parameter").isin(STATION_FEEDS) & file_date(F.col("file_name")).isNotNull())
    return check_documents(routed_files(files, registry)).join(files.select("path", "modification_time"), "path")


def collector_readings(files: DataFrame) -> DataFrame:
    """Every reading of the accepted files, with the ``reason`` it is left out for, if any."""
    readings = (files.where("accepted")
                .select("path", "parameter", "modification_time", F.from_json("validated_data", READINGS).alias("doc"))
                .select("path", "parameter", "modification_time", F.col("doc.reading_unit").alias("units"),
                        F.posexplode("doc.readings").alias("reading_no", "reading"))
                .select("path", "parameter", "modification_time", "units", "reading_no", "reading.timestamp",
                        F.posexplode("reading.data").alias("entry_no", "entry")))
    values = readings.select(
        "path", "parameter", "modification_time", "units", "reading_no", "entry_no",
        iso_instant(F.col("timestamp")).alias("timestamp"), F.col("entry.stationId").alias("station_id"),
        as_double(F.col("entry.value")).alias("value"))
    return values.withColumn("reason", F.when(F.col("timestamp").isNull(), "no valid time")
                             .when(F.col("station_id").isNull(), "no station")
                             .when(~is_finite(F.col("value")), "no valid value"))


def merge_collectors(readings: DataFrame) -> DataFrame:
    """One row per time, station and feed, from the newest file, then the greatest path, then the last in it.

    ``collectors`` counts those that report the reading and ``disputed`` tells whether
    their values differ.  A collector is the folder that holds its feed folders.
    """
    order = F.struct("modification_time", "path", "reading_no", "entry_no")
    collector = F.regexp_replace("path", "/[^/]*/[^/]*$", "")
    return (readings.where("reason is null").groupBy("timestamp", "station_id", "parameter")
            .agg(F.max_by(F.struct("value", "units"), order).alias("newest"),
                 F.count_distinct(collector).alias("collectors"),
                 (F.min("value") < F.max("value")).alias("disputed"))
            .select("timestamp", "station_id", "parameter", "newest.value", "newest.units", "collectors", "disputed",
                    local_date(F.col("timestamp")).alias("event_date")))
