"""Keeping old measurements as daily figures only.

A run first sets the rows to retire aside under a name of its own, then adds their
daily figures to the history under that name, then removes the rows from the table and
last notes that it is done.  A run that finds an unfinished one completes it first.
Each step can be repeated without changing its result, so a stop at any point
loses no row and counts none twice.  One run works on a table at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlake.functions.json_values import is_finite
from weatherlake.lake import Lake

HISTORY, LEAVING, DONE = "daily_history_parts", "leaving_measurements", "finished_retirements"
KEY = ["station_id", "parameter", "event_date"]
PART_SCHEMA = ("station_id string, parameter string, event_date date, readings bigint, total double, "
               "minimum double, maximum double, run string")


def daily_figures(rows: DataFrame) -> DataFrame:
    """Number, sum, least and greatest of the finite values by station, feed and day."""
    value = F.when(is_finite(F.col("value")), F.col("value"))
    return rows.groupBy(*KEY).agg(F.count(value).alias("readings"), F.sum(value).alias("total"),
                                  F.min(value).alias("minimum"), F.max(value).alias("maximum"))


def daily_history(lake: Lake) -> DataFrame:
    """One row per station, feed and day with retired measurements, over all runs."""
    return lake.read(HISTORY, PART_SCHEMA).groupBy(*KEY).agg(
        F.sum("readings").alias("readings"), F.sum("total").alias("total"),
        F.min("minimum").alias("minimum"), F.max("maximum").alias("maximum"))


def _unfinished(lake: Lake) -> str | None:
    """The name of a run whose rows were set aside whole but that did not finish."""
    run = lake.read(LEAVING).select("run").first() if lake.complete(LEAVING) else None
    if run and lake.owns(DONE) and not lake.read(DONE, "run string").where(F.col("run") == run[0]).isEmpty():
        return None
    return run and run[0]


def _finish(lake: Lake, table: str, run: str) -> None:
    leaving = lake.read(LEAVING)
    lake.replace_partitions(daily_figures(leaving).withColumn("run", F.lit(run)), HISTORY, "run",
                            leaving.select("run").limit(1))
    stored = lake.read(table)
    days = leaving.select("event_date").distinct()
    rest = (stored.join(F.broadcast(days), "event_date", "left_semi").select(*stored.columns)
            .exceptAll(leaving.select(*stored.columns)))
    lake.replace_partitions(rest, table, "event_date", days)
    lake.append(lake.spark.range(1).select(F.lit(run).alias("run")), DONE)


def retire_measurements(lake: Lake, table: str, keep_from: dt.date) -> DataFrame:
    """Move rows with an ``event_date`` before ``keep_from`` from the table into the daily history; returns that.

    Rows that arrive later for a retired day are added to its figures by the next run.
    """
    run = _unfinished(lake)
    if run:
        _finish(lake, table, run)
    old = lake.read(table).where(F.col("event_date") < F.lit(keep_from))
    if not old.isEmpty():
        run = uuid.uuid4().hex
        lake.write(old.withColumn("run", F.lit(run)), LEAVING)
        _finish(lake, table, run)
    return daily_history(lake)
