"""Flattening: current raw documents -> long measurement and forecast rows.

Each transform parses only the fields it needs (a pruned ``from_json`` schema
with text leaves), expands lists with inner ``explode`` (an empty, missing or
non-array list gives no rows) and converts leaves with ``try`` casts, so one
bad value yields NULL in its row instead of failing the job.  The NULLs are
then caught per day by ``constraints.enforce_constraints``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherlake.feeds import PSI_METRIC_NAMES, REGIONS, STATION_FEEDS
from weatherlake.functions.json_values import as_double, iso_instant, local_date

MEASUREMENT_COLUMNS = ["timestamp", "station_id", "parameter", "value", "units",
                       "source_date", "event_date"]
NATIONAL_COLUMNS = ["timestamp", "parameter", "value", "units", "source_date", "event_date"]
OUTLOOK_COLUMNS = ["temperature_low", "temperature_high", "humidity_low", "humidity_high",
                   "wind_direction", "wind_speed_low", "wind_speed_high",
                   "forecast_text", "forecast_code"]
TWO_HOUR_COLUMNS = ["timestamp", "valid_from", "valid_to", "area", "forecast_text",
                    "forecast_code", "source_date", "event_date"]
REGIONAL_COLUMNS = ["timestamp", "period_start", "period_end", "region", "forecast_text",
                    "forecast_code", "source_date", "event_date"]
GENERAL_COLUMNS = ["timestamp", "period_start", "period_end", *OUTLOOK_COLUMNS,
                   "source_date", "event_date"]
FOUR_DAY_COLUMNS = ["timestamp", "forecast_date", "day_of_week", *OUTLOOK_COLUMNS,
                    "source_date", "event_date"]

_RANGE = "struct<low:string,high:string>"
_OUTLOOK = (f"temperature:{_RANGE},relative_humidity:{_RANGE},"
            "wind:struct<speed:struct<low:string,high:string>,direction:string>,"
            "forecast:struct<code:string,text:string>")


def _parsed(docs: DataFrame, feeds: list[str], schema: str) -> DataFrame:
    return (docs.where(F.col("parameter").isin(feeds))
            .select("parameter", "source_date",
                    F.from_json("validated_data", schema).alias("doc")))


def _with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", local_date(F.col("timestamp")))


def _outlook(o: Column) -> list[Column]:
    return [
        as_double(o["temperature"]["low"]).alias("temperature_low"),
        as_double(o["temperature"]["high"]).alias("temperature_high"),
        as_double(o["relative_humidity"]["low"]).alias("humidity_low"),
        as_double(o["relative_humidity"]["high"]).alias("humidity_high"),
        o["wind"]["direction"].alias("wind_direction"),
        as_double(o["wind"]["speed"]["low"]).alias("wind_speed_low"),
        as_double(o["wind"]["speed"]["high"]).alias("wind_speed_high"),
        o["forecast"]["text"].alias("forecast_text"),
        o["forecast"]["code"].alias("forecast_code"),
    ]


def station_measurements(docs: DataFrame) -> DataFrame:
    """One row per readings[] x data[] of the five station feeds."""
    schema = ("readings array<struct<timestamp:string,"
              "data:array<struct<stationId:string,value:string>>>>, reading_unit string")
    readings = _parsed(docs, STATION_FEEDS, schema).select(
        "parameter", "source_date", F.col("doc.reading_unit").alias("units"),
        F.explode("doc.readings").alias("r"))
    entries = readings.select(
        "parameter", "source_date", "units", F.col("r.timestamp").alias("ts"),
        F.explode("r.data").alias("e"))
    return _with_event_date(entries.select(
        iso_instant(F.col("ts")).alias("timestamp"),
        F.col("e.stationId").alias("station_id"),
        "parameter",
        as_double(F.col("e.value")).alias("value"),
        "units", "source_date")).select(*MEASUREMENT_COLUMNS)


def pm25_measurements(docs: DataFrame) -> DataFrame:
    """One row per hourly item x region of pm25 documents; the region stands in station_id."""
    schema = "items array<struct<timestamp:string,readings:struct<pm25_one_hourly:map<string,string>>>>"
    items = _parsed(docs, ["pm25"], schema).select(
        "source_date", F.explode("doc.items").alias("i"))
    regions = items.select(
        "source_date", F.col("i.timestamp").alias("ts"),
        F.explode("i.readings.pm25_one_hourly").alias("region", "reading"))
    return _with_event_date(regions.select(
        iso_instant(F.col("ts")).alias("timestamp"),
        F.col("region").alias("station_id"),
        F.lit("pm25").alias("parameter"),
        as_double(F.col("reading")).alias("value"),
        F.lit("mcg/m3").alias("units"),
        "source_date")).select(*MEASUREMENT_COLUMNS)


def psi_metric_name(metric: Column) -> Column:
    """Stored name of a PSI metric (shortened where the table uses a short name)."""
    names = F.create_map(*[F.lit(x) for pair in PSI_METRIC_NAMES.items() for x in pair])
    return F.coalesce(F.try_element_at(names, metric), metric)


def psi_measurements(docs: DataFrame) -> DataFrame:
    """One row per item x metric x region of psi documents; units are always 'index'."""
    schema = "items array<struct<timestamp:string,readings:map<string,map<string,string>>>>"
    items = _parsed(docs, ["psi"], schema).select(
        "source_date", F.explode("doc.items").alias("i"))
    metrics = items.select(
        "source_date", F.col("i.timestamp").alias("ts"),
        F.explode("i.readings").alias("metric", "by_region"))
    regions = metrics.select(
        "source_date", "ts", "metric",
        F.explode("by_region").alias("region", "reading"))
    return _with_event_date(regions.select(
        iso_instant(F.col("ts")).alias("timestamp"),
        F.col("region").alias("station_id"),
        psi_metric_name(F.col("metric")).alias("parameter"),
        as_double(F.col("reading")).alias("value"),
        F.lit("index").alias("units"),
        "source_date")).select(*MEASUREMENT_COLUMNS)


def weather_measurements(docs: DataFrame) -> DataFrame:
    """Station, PM2.5 and PSI rows in one long series, nothing merged or removed."""
    return (station_measurements(docs)
            .unionByName(pm25_measurements(docs))
            .unionByName(psi_measurements(docs)))


def uv_measurements(docs: DataFrame) -> DataFrame:
    """National UV series: element 0 of each record's index list, identical rows once."""
    schema = "records array<struct<index:array<struct<hour:string,value:string>>>>"
    records = _parsed(docs, ["uv-index"], schema).select(
        "source_date", F.explode("doc.records").alias("rec"))
    first = records.select("source_date", F.get(F.col("rec.index"), 0).alias("f"))
    return _with_event_date(first.select(
        iso_instant(F.col("f.hour")).alias("timestamp"),
        F.lit("uv_index").alias("parameter"),
        as_double(F.col("f.value")).alias("value"),
        F.lit("index").alias("units"),
        "source_date")).select(*NATIONAL_COLUMNS).distinct()


def two_hour_forecasts(docs: DataFrame) -> DataFrame:
    """One row per items[] x forecasts[]; forecast_code is always NULL."""
    schema = ("items array<struct<timestamp:string,valid_period:struct<start:string,end:string>,"
              "forecasts:array<struct<area:string,forecast:string>>>>")
    items = _parsed(docs, ["two-hour-forecast"], schema).select(
        "source_date", F.explode("doc.items").alias("i"))
    areas = items.select(
        "source_date", F.col("i.timestamp").alias("ts"),
        F.col("i.valid_period").alias("vp"), F.explode("i.forecasts").alias("f"))
    return _with_event_date(areas.select(
        iso_instant(F.col("ts")).alias("timestamp"),
        iso_instant(F.col("vp.start")).alias("valid_from"),
        iso_instant(F.col("vp.end")).alias("valid_to"),
        F.col("f.area").alias("area"),
        F.col("f.forecast").alias("forecast_text"),
        F.lit(None).cast("string").alias("forecast_code"),
        "source_date")).select(*TWO_HOUR_COLUMNS)


def regional_forecasts_24h(docs: DataFrame) -> DataFrame:
    """One row per records[] x periods[] x the five regions, paired by name."""
    region_struct = ",".join(f"{r}:struct<code:string,text:string>" for r in REGIONS)
    schema = ("records array<struct<timestamp:string,periods:array<struct<"
              f"time_period:struct<start:string,end:string>,regions:struct<{region_struct}>>>>>")
    records = _parsed(docs, ["twenty-four-hour-forecast"], schema).select(
        "source_date", F.explode("doc.records").alias("rec"))
    periods = records.select(
        "source_date", F.col("rec.timestamp").alias("ts"), F.explode("rec.periods").alias("p"))
    by_region = F.array(*[
        F.struct(F.lit(r).alias("region"),
                 F.col("p.regions")[r]["text"].alias("forecast_text"),
                 F.col("p.regions")[r]["code"].alias("forecast_code"))
        for r in REGIONS])
    regions = periods.select(
        "source_date", "ts", F.col("p.time_period").alias("tp"),
        F.inline(by_region))
    return _with_event_date(regions.select(
        iso_instant(F.col("ts")).alias("timestamp"),
        iso_instant(F.col("tp.start")).alias("period_start"),
        iso_instant(F.col("tp.end")).alias("period_end"),
        "region", "forecast_text", "forecast_code", "source_date")).select(*REGIONAL_COLUMNS)


def general_forecasts_24h(docs: DataFrame) -> DataFrame:
    """One row per records[] from its general outlook and validity."""
    schema = (f"records array<struct<timestamp:string,general:struct<{_OUTLOOK},"
              "valid_period:struct<start:string,end:string>>>>")
    records = _parsed(docs, ["twenty-four-hour-forecast"], schema).select(
        "source_date", F.explode("doc.records").alias("rec"))
    g = F.col("rec.general")
    return _with_event_date(records.select(
        iso_instant(F.col("rec.timestamp")).alias("timestamp"),
        iso_instant(g["valid_period"]["start"]).alias("period_start"),
        iso_instant(g["valid_period"]["end"]).alias("period_end"),
        *_outlook(g), "source_date")).select(*GENERAL_COLUMNS)


def four_day_forecasts(docs: DataFrame) -> DataFrame:
    """One row per records[] x forecasts[]; day_of_week is copied, not computed."""
    schema = (f"records array<struct<timestamp:string,forecasts:array<struct<"
              f"timestamp:string,day:string,{_OUTLOOK}>>>>")
    records = _parsed(docs, ["four-day-forecast"], schema).select(
        "source_date", F.explode("doc.records").alias("rec"))
    days = records.select(
        "source_date", F.col("rec.timestamp").alias("ts"), F.explode("rec.forecasts").alias("f"))
    return _with_event_date(days.select(
        iso_instant(F.col("ts")).alias("timestamp"),
        iso_instant(F.col("f.timestamp")).alias("forecast_date"),
        F.col("f.day").alias("day_of_week"),
        *_outlook(F.col("f")), "source_date")).select(*FOUR_DAY_COLUMNS)


# Fact table name -> the flattening that feeds it.
FACT_SOURCES = {
    "weather_measurements": weather_measurements,
    "national_measurements": uv_measurements,
    "two_hour_forecasts": two_hour_forecasts,
    "twentyfour_hour_regional_forecasts": regional_forecasts_24h,
    "twentyfour_hour_general_forecasts": general_forecasts_24h,
    "four_day_forecasts": four_day_forecasts,
}
