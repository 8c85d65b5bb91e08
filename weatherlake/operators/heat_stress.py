"""Heat-stress readings: landed ``wbgt`` documents as one clean series.

These documents have no fixed shape, so single readings are rejected rather than
whole files; a file is rejected only if its records can't be read at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherlake.functions.json_values import as_double, iso_instant, local_date
from weatherlake.operators.validate import parse_document, spread

FEED = "wbgt"
COLUMNS = ["timestamp", "station_id", "station_name", "town_center", "wbgt", "heat_stress"]


def _text(value: str, path: str) -> Column:
    return F.try_variant_get(F.col(value), f"$.{path}", "string")


def parsed_files(scan: DataFrame) -> DataFrame:
    """(path, modification_time, records, reason) of each heat-stress file; ``reason`` is NULL if it can be read."""
    files = (spread(scan.where(F.col("parameter") == FEED).select("path", "modification_time", "content"))
             .withColumn("document", parse_document(F.col("content"))))
    records = F.try_variant_get("document", "$.records", "array<variant>")
    is_object = lambda v: F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    return files.select("path", "modification_time", "document", records.alias("records")).select(
        "path", "modification_time", "records",
        F.when(F.col("document").isNull(), "not valid JSON")
        .when(~is_object(F.col("document")), "not a JSON object")
        .when(F.col("records").isNull(), "no list of records")
        .when(~F.forall("records", is_object), "a record is not an object").alias("reason"))


def candidate_readings(files: DataFrame) -> DataFrame:
    """Every reading of the readable files with its place in them and the ``reason`` it is left out for, if any."""
    readings = (files.where("reason is null")
                .select("path", "modification_time", F.posexplode("records").alias("record_no", "record"))
                .select("path", "modification_time", "record_no", _text("record", "datetime").alias("time"),
                        F.posexplode(F.try_variant_get("record", "$.item.readings", "array<variant>"))
                        .alias("reading_no", "reading")))
    values = readings.select(
        "path", "modification_time", "record_no", "reading_no", iso_instant(F.col("time")).alias("timestamp"),
        _text("reading", "station.id").alias("station_id"), _text("reading", "station.name").alias("station_name"),
        _text("reading", "station.townCenter").alias("town_center"),
        as_double(_text("reading", "wbgt")).alias("wbgt"), _text("reading", "heatStress").alias("heat_stress"))
    return values.withColumn("reason", F.when(F.col("timestamp").isNull(), "no valid time")
                             .when(F.col("station_id").isNull(), "no station")
                             .when(F.col("wbgt").isNull(), "no valid temperature"))


def heat_stress_series(readings: DataFrame) -> DataFrame:
    """One row per time and station; the newest file wins, then the greatest path, then the last in the file."""
    order = ["modification_time", "path", "record_no", "reading_no"]
    return (readings.where("reason is null").groupBy("timestamp", "station_id")
            .agg(F.max_by(F.struct(*COLUMNS[2:]), F.struct(*order)).alias("newest"))
            .select("timestamp", "station_id", "newest.*")
            .withColumn("event_date", local_date(F.col("timestamp"))))
