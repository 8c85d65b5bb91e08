"""Analyses of the stored measurements, each over a folder of tables.

Like ``snapshot_jobs``, they read the folder and keep results in a lake of their
own under the session's shared folder.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from weatherlake.analysis import areas, cleaning, clusters, forecast, hourly, outlook, rain, storms as rainfall
from weatherlake.feeds import STATION_FEEDS
from weatherlake.lake import Lake
from weatherlake.operators import audit, collectors, dimensions, documents, heat_stress
from weatherlake.plans import corrections, retention, transform
from weatherlake.plans.config import RUN_2024_12_09 as RUN
from weatherlake.plans.download import logged_pages
from weatherlake.sources.landing import landing_scan

log = logging.getLogger(__name__)

# Hours from this instant on, a feed-local midnight, are predicted; those before are for training.
FIRST_FORECAST = dt.datetime(2024, 12, 2, 16, tzinfo=dt.timezone.utc)
KEEP_FROM = dt.date(2024, 12, 1)       # measurements of earlier days are kept as daily figures only


def _current(lake: Lake) -> DataFrame:
    return documents.current_documents(lake.read("raw_documents"))


def _hours(lake: Lake) -> DataFrame:
    """The hourly table, built from the stored measurements where the lake has none of its own."""
    if not lake.owns("hourly_weather"):
        lake.write(hourly.hourly_weather(lake.read(transform.LEGACY_MEASUREMENT_TABLE)), "hourly_weather")
    return lake.read("hourly_weather")


def hourly_weather(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _hours(Lake.scratch(spark, lake_dir, "hourly"))


def heat_profiles(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.scratch(spark, lake_dir, "heat")
    docs = _current(lake)
    return hourly.heat_profiles(_hours(lake), dimensions.stations(docs), dimensions.areas(docs))


def station_clusters(spark: SparkSession, lake_dir: str) -> DataFrame:
    return clusters.station_clusters(heat_profiles(spark, lake_dir))


def temperature_forecast(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.scratch(spark, lake_dir, "forecast")
    predicted, errors = forecast.temperature_forecast(_hours(lake), FIRST_FORECAST, f"{lake.root}/temperature_model")
    lake.write(errors, "forecast_errors")
    for row in lake.read("forecast_errors").collect():
        log.info("root mean square errors: %s", row.asDict())
    return predicted


def rain_forecast_skill(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake(spark, lake_dir)
    docs = _current(lake)
    return rain.rain_forecast_skill(dimensions.areas(docs), dimensions.stations(docs),
                                    transform.fact_tables_from(docs)["two_hour_forecasts"],
                                    lake.read(transform.LEGACY_MEASUREMENT_TABLE))


def heat_stress_table(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Writes the series by day, and rejected files and readings with reasons."""
    lake = Lake.scratch(spark, lake_dir, "heat-stress")
    files = heat_stress.parsed_files(landing_scan(lake.read("landing_files"))).checkpoint(eager=True)
    readings = heat_stress.candidate_readings(files)
    lake.write(heat_stress.heat_stress_series(readings), "heat_stress", partition_by=["event_date"])
    lake.write(files.where("reason is not null").select("path", "reason"), "heat_stress_rejected_files")
    lake.write(readings.where("reason is not null"), "heat_stress_rejected_readings")
    return lake.read("heat_stress").select(*heat_stress.COLUMNS)


def merge_collectors(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Writes the series by day, and rejected files and readings with reasons."""
    lake = Lake.scratch(spark, lake_dir, "collectors")
    files = collectors.checked_station_files(landing_scan(lake.read("landing_files")),
                                             lake.read("feed_registry")).checkpoint(eager=True)
    readings = collectors.collector_readings(files)
    lake.write(collectors.merge_collectors(readings), "collector_measurements", partition_by=["event_date"])
    lake.write(files.where("not accepted").select("path", "reason"), "collector_rejected_files")
    lake.write(readings.where("reason is not null"), "collector_rejected_readings")
    return lake.read("collector_measurements").drop("event_date")


def outlook_accuracy(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake(spark, lake_dir)
    return outlook.outlook_accuracy(transform.fact_tables_from(_current(lake))["four_day_forecasts"],
                                    lake.read(transform.LEGACY_MEASUREMENT_TABLE))


def lake_audit(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake(spark, lake_dir)
    return audit.lake_audit(lake.read("download_ledger"), landing_scan(lake.read("landing_files")),
                            lake.read("file_ledger"), lake.read("raw_documents"), lake.read("transform_status"))


def refetch_feeds(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.scratch(spark, lake_dir, "refetch")
    return corrections.refetch_feeds(lake, ["temperature", "rainfall"], RUN.download_start, RUN.download_end,
                                     RUN.download_ts, logged_pages(lake))


def restore_from_landing(spark: SparkSession, lake_dir: str) -> DataFrame:
    return corrections.restore_from_landing(Lake.scratch(spark, lake_dir, "restore"), STATION_FEEDS, RUN.load_ts)


def clean_measurements(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Writes rows without a fault as a table by day and the others, with their fault, as another."""
    lake = Lake.scratch(spark, lake_dir, "clean")
    checked = cleaning.with_faults(lake.read(transform.LEGACY_MEASUREMENT_TABLE)).checkpoint(eager=True)
    lake.write(checked.where("fault is null").drop("fault"), "clean_measurements", partition_by=["event_date"])
    lake.write(checked.where("fault is not null"), "faulty_measurements")
    return checked.select("measurement_id", "timestamp", "station_id", "parameter", "value", "fault")


def area_temperatures(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.scratch(spark, lake_dir, "areas")
    docs = _current(lake)
    lake.write(areas.area_temperatures(_hours(lake), dimensions.stations(docs), dimensions.areas(docs)),
               "area_temperatures")
    return lake.read("area_temperatures")


def air_quality_drivers(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.scratch(spark, lake_dir, "air")
    docs = _current(lake)
    return areas.air_quality_drivers(transform.fact_tables_from(docs)["weather_measurements"], _hours(lake),
                                     dimensions.stations(docs), dimensions.regions(docs))


def storms(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake(spark, lake_dir)
    return rainfall.storms(lake.read(transform.LEGACY_MEASUREMENT_TABLE), dimensions.stations(_current(lake)))


def retire_measurements(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = Lake.scratch(spark, lake_dir, "retention")
    return retention.retire_measurements(lake, transform.LEGACY_MEASUREMENT_TABLE, KEEP_FROM)
