"""Putting the tables right after the source, or the lake itself, let them down."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from weatherlake.lake import Lake
from weatherlake.operators import facts
from weatherlake.plans import load, transform
from weatherlake.plans.download import PageFetch, download_period

MEASUREMENTS = "weather_measurements"


def _measurements(lake: Lake) -> DataFrame:
    id_col, columns = facts.FACT_LAYOUT[MEASUREMENTS]
    return lake.read(MEASUREMENTS, transform.table_schema(MEASUREMENTS)).select(id_col, *columns)


def refetch_feeds(lake: Lake, feeds: list[str], start: dt.date, end: dt.date, run_ts: dt.datetime,
                  fetch: PageFetch, landing_root: str | None = None) -> DataFrame:
    """Fetch the feeds' days again and bring the measurement table up to date; returns that table.

    Days without a complete fetch keep their document and are logged.  The table is
    built anew from all current documents: a revised document may lack readings
    that the former one had, and older days may hold a value for them.
    """
    landing_root = landing_root or f"{lake.root}/landing"
    download_period(lake, start, end, feeds, True, run_ts, fetch, landing_root)
    load.load_raw_files(lake, start, end, run_ts, feeds, landing_root)
    lake.write(transform.fact_tables_from(transform.current(lake))[MEASUREMENTS], MEASUREMENTS,
               partition_by=["event_date"])
    return _measurements(lake)


def restore_from_landing(lake: Lake, feeds: list[str], run_ts: dt.datetime,
                         landing_root: str | None = None) -> DataFrame:
    """Rebuild raw documents, ledgers and output tables of the feeds from landed files; returns the measurements.

    Whatever the tables still hold is dropped first, so every file counts as new.
    """
    load.clear_raw(lake)
    transform.full_refresh(lake)
    load.load_raw_files(lake, None, None, run_ts, feeds, landing_root)
    transform.transform_dates(lake, None, None, run_ts, run_ts)
    return _measurements(lake)
