"""Whole runs: the scheduled incremental run and the one-year backfill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from weatherlake.feeds import DEFAULT_FEEDS, FACT_TABLES
from weatherlake.lake import Lake
from weatherlake.plans import download as dl
from weatherlake.plans import load, reports, transform
from weatherlake.plans.config import UTC
from weatherlake.plans.download import PageFetch


def _at(day: dt.date, hour: int) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=UTC)


def incremental_elt(lake: Lake, run_day: dt.date, fetch: PageFetch, landing_root: str | None = None,
                    feeds: list[str] | None = None) -> DataFrame:
    """Download the eight days ending yesterday, load landed files, transform, log metrics.

    Only files of the chosen feeds' folders are read, and of these only new and
    changed ones are validated.  Returns the run's metrics record.
    """
    landing_root = landing_root or f"{lake.root}/landing"
    feeds = feeds or list(DEFAULT_FEEDS)
    end = run_day - dt.timedelta(days=1)
    start = end - dt.timedelta(days=7)
    _, dcounts = dl.download_period(lake, start, end, feeds, False, _at(run_day, 0), fetch, landing_root)
    load.load_raw_files(lake, start, end, _at(run_day, 1), feeds, landing_root)
    transform.transform_dates(lake, start, end, _at(run_day, 2), _at(run_day, 2))
    tables = {name: lake.read(name, transform.table_schema(name)) if lake.has(name)
              else lake.spark.createDataFrame([], transform.table_schema(name)) for name in FACT_TABLES}
    counts = reports.table_counts(lake.spark, tables, start, end)
    load_counts = {r["outcome"]: r["count"] for r in lake.read("load_report").collect()}
    stage = lake.spark.createDataFrame([
        ("download", "new", dcounts["new"]), ("download", "skipped", dcounts["skipped"]),
        ("load", "processed", load_counts.get("loaded", 0)),
        ("load", "skipped", load_counts.get("unchanged", 0) + load_counts.get("superseded", 0)),
        ("load", "failed", load_counts.get("invalid", 0) + load_counts.get("unsupported_feed", 0)),
    ], "stage string, outcome string, count bigint")
    record = reports.run_metrics(stage, counts, f"run-{run_day:%Y%m%d}", _at(run_day, 3)).checkpoint(eager=True)
    lake.append(record, "run_metrics")
    return record


def backfill(lake: Lake, run_day: dt.date, fetch: PageFetch, landing_root: str | None = None) -> DataFrame:
    """Fetch yesterday and the 365 days before it for every feed, then load every landed file.

    No day filter on the load and no transform.  Returns one row per loaded file.
    """
    landing_root = landing_root or f"{lake.root}/landing"
    end = run_day - dt.timedelta(days=1)
    start = end - dt.timedelta(days=365)
    feeds = [r[0] for r in lake.read("feed_registry").select("parameter").collect()]
    dl.download_period(lake, start, end, feeds, False, _at(run_day, 0), fetch, landing_root)
    return load.load_raw_files(lake, None, None, _at(run_day, 1), landing_root=landing_root)
