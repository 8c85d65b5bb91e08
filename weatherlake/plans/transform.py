"""The transform stage: current raw documents -> dimensions and fact tables.

One plan per table covers all pending days at once (no loop over days on the
driver).  Days whose rows break a table rule are failed whole and contribute
nothing; the others are merged into the fact tables by key, newer source days
winning.  Facts are partitioned by event_date and only touched partitions are
rewritten.  The status ledger is written 'started' before any table and
'completed'/'failed' after all of them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherlake.feeds import DIMENSION_TABLES, FACT_TABLES, STATUS_TABLE
from weatherlake.lake import Lake
from weatherlake.operators import constraints, dimensions, documents, facts, ledgers
from weatherlake.operators.constraints import TABLE_RULES
from weatherlake.session import shared_dir

# Work tables that let a run update the dimensions from changed days alone.
DAILY_DIMENSIONS = "dimension_days"      # the winning occurrences of each day
SEEN_DAYS = "dimension_days_seen"        # the state of each raw day when they were taken from it
STATUS_SCHEMA = ("status_date date, parameters array<string>, started_at timestamp, "
                 "completed_at timestamp, status string")
# The stored measurement table as it stood before this library managed it.
LEGACY_MEASUREMENT_TABLE = "stored_measurements"


def current(lake: Lake) -> DataFrame:
    return documents.current_documents(lake.read("raw_documents"))


def fact_tables_from(docs: DataFrame) -> dict[str, DataFrame]:
    """The six fact tables built from empty over the given documents' good days.

    Flattened rows feed both the checks and the merges, so they are
    checkpointed instead of parsing every document twice.
    """
    flat = {k: v.checkpoint(eager=True) for k, v in constraints.flattened_facts(docs).items()}
    bad = constraints.failed_days(constraints.enforce_constraints(flat)).checkpoint(eager=True)
    return {name: facts.merge_newest(constraints.usable_rows(rows, bad), name)
            for name, rows in flat.items()}


def table_schema(name: str) -> str:
    id_col, columns = facts.FACT_LAYOUT[name]
    types = {"timestamp": "timestamp", "valid_from": "timestamp", "valid_to": "timestamp",
             "period_start": "timestamp", "period_end": "timestamp",
             "forecast_date": "timestamp", "source_date": "date", "event_date": "date",
             "value": "double"}
    doubles = {"temperature_low", "temperature_high", "humidity_low", "humidity_high",
               "wind_speed_low", "wind_speed_high"}
    parts = [f"{id_col} bigint"] + [
        f"{c} {types.get(c, 'double' if c in doubles else 'string')}" for c in columns]
    return ", ".join(parts)


DIMENSION_SCHEMAS = {
    "stations": ("station_id string, name string, latitude double, longitude double, "
                 "region string, device_id string, source_date date"),
    "regions": "region_id string, latitude double, longitude double, source_date date",
    "areas": "name string, latitude double, longitude double, source_date date",
}


def existing_fact_table(lake: Lake, name: str) -> DataFrame:
    if lake.has(name):
        return lake.read(name, table_schema(name))
    if name == "weather_measurements" and lake.has(LEGACY_MEASUREMENT_TABLE):
        return lake.read(LEGACY_MEASUREMENT_TABLE)
    return lake.spark.createDataFrame([], table_schema(name))


def merge_into(existing: DataFrame, usable: DataFrame, name: str, days: DataFrame) -> DataFrame:
    """Existing table rows of the touched partitions merged with new usable rows.

    Rows with a NULL in their key never merge, so those that came from the
    processed ``days`` (column ``source_date``) earlier give way to the new ones.
    """
    if name == "weather_measurements":
        # one row per key first: units come from the first day that has the key, as in a build from empty
        return facts.keyed_upsert(existing, facts.merge_newest(usable, name))
    loose = reduce(Column.__or__, [F.col(c).isNull() for c in TABLE_RULES[name][1]])
    again = F.broadcast(days.select("source_date").distinct().withColumn("again", F.lit(True)))
    existing = existing.join(again, "source_date", "left").where(~loose | F.col("again").isNull())
    id_col, columns = facts.FACT_LAYOUT[name]
    both = (existing.select(*columns).withColumn("_new", F.lit(0))
            .unionByName(usable.select(*columns).withColumn("_new", F.lit(1))))
    # the same day reprocessed replaces its earlier rows: order by (source_date, new)
    both = both.withColumn("source_date_rank", F.struct("source_date", "_new"))
    merged = facts.merge_newest(both.drop("_new"), name, order_by="source_date_rank")
    return merged


def touched_partitions(existing: DataFrame, usable: DataFrame) -> DataFrame:
    """Rows of ``existing`` in the event_date partitions the new rows fall in.

    The set of touched days is bounded by the calendar, so it is broadcast and
    the filter prunes the table's partitions.
    """
    days = usable.select("event_date").distinct()
    return existing.join(F.broadcast(days), "event_date", "left_semi")


def keep_rejects(lake: Lake, violations: DataFrame, run_ts: dt.datetime) -> None:
    """Add broken table rules and the time of the run to the rejects table."""
    lake.append(violations.withColumn("run_ts", F.lit(run_ts).cast("timestamp")), "rejects")


def changed_days(lake: Lake, marks: DataFrame) -> list[dt.date]:
    """Raw days whose documents changed since the dimensions last took them in; all days at first."""
    days = marks.select("source_date", "versions", "mark")
    if lake.owns(SEEN_DAYS) and lake.owns(DAILY_DIMENSIONS):
        seen = lake.read(SEEN_DAYS, days.schema)
        days = days.exceptAll(seen).unionByName(seen.exceptAll(days))
    changed = sorted({r.source_date for r in days.select("source_date").distinct().collect()})
    return documents.days_sharing_keys(lake.read("raw_documents"), changed)


def update_dimensions(lake: Lake, docs: DataFrame, days: list[dt.date], marks: DataFrame) -> None:
    """Replace what ``days`` say about stations, regions and areas, then pick the newest of all days.

    ``docs`` holds the current documents of at least these days.
    """
    spark = lake.spark
    if days or not lake.owns(DAILY_DIMENSIONS):
        touched = spark.createDataFrame([(d,) for d in days], "source_date date")
        daily = dimensions.daily_winners(docs.where(F.col("source_date").isin(days)))
        lake.replace_partitions(daily, DAILY_DIMENSIONS, "source_date", touched)
    if days or not all(lake.owns(name) for name in DIMENSION_TABLES):
        daily = lake.read(DAILY_DIMENSIONS, dimensions.DAILY_SCHEMA)
        for name in DIMENSION_TABLES:
            lake.write(dimensions.from_daily(daily, name), name)
    lake.write(marks, SEEN_DAYS)


def transform_days(lake: Lake, days: DataFrame, started: dt.datetime, finished: dt.datetime,
                   rebuild: bool = False) -> tuple[DataFrame, DataFrame]:
    """Transform the given days (a frame of ``status_date``); return (status ledger, counts).

    Reads the documents of these days and of those that changed since the
    dimensions were last brought up to date; of all others only narrow columns.
    """
    spark = lake.spark
    shared_dir(spark)
    days = days.select("status_date").distinct().checkpoint(eager=True)
    wanted = [r[0] for r in days.collect()]          # one row per calendar day
    raw = lake.read("raw_documents")
    marks = documents.day_marks(raw).checkpoint(eager=True)
    changed = changed_days(lake, marks)
    docs = documents.documents_of_days(raw, sorted({*wanted, *changed})).persist()
    day_docs = docs.where(F.col("source_date").isin(wanted))
    params = documents.parameters_per_date(day_docs)
    status = (spark.createDataFrame([], STATUS_SCHEMA) if rebuild
              else lake.read(STATUS_TABLE).select(*ledgers.STATUS_COLUMNS))
    # 1. mark the days started, in one ledger write
    lake.write(ledgers.upsert_statuses(status, ledgers.started_statuses(days, params, started)),
               STATUS_TABLE)
    # 2. dimensions over all raw days
    update_dimensions(lake, docs, changed, marks)
    # 3. flatten the processed days, check them, merge good days
    flat = {k: v.persist() for k, v in constraints.flattened_facts(day_docs).items()}
    violations = constraints.enforce_constraints(flat).checkpoint(eager=True)
    keep_rejects(lake, violations, started)
    bad = constraints.failed_days(violations)
    counts = []
    for name in FACT_TABLES:
        usable = constraints.usable_rows(flat[name], bad)
        existing = (spark.createDataFrame([], table_schema(name)) if rebuild
                    else existing_fact_table(lake, name))
        processed = days.select(F.col("status_date").alias("source_date"))
        merged = merge_into(touched_partitions(existing, usable), usable, name, processed)
        if rebuild:
            lake.write(merged, name, partition_by=["event_date"])
        else:
            lake.replace_partitions(merged, name, "event_date", usable, existing)
        counts.append(usable.groupBy(F.col("source_date").alias("status_date")).count()
                      .select("status_date", F.lit(name).alias("table_name"),
                              F.col("count").alias("rows")))
    # 4. final statuses, in one ledger write
    final = ledgers.upsert_statuses(lake.read(STATUS_TABLE),
                                    ledgers.day_statuses(days, params, bad, started, finished))
    lake.write(final, STATUS_TABLE)
    result = reduce(DataFrame.unionByName, counts).checkpoint(eager=True)
    for v in flat.values():
        v.unpersist()
    docs.unpersist()
    return lake.read(STATUS_TABLE), result


def processed_days(lake: Lake, start: dt.date, end: dt.date) -> DataFrame:
    """Pending days of [start, end] plus completed days whose documents changed since.

    Whether a late document is the current one is looked up only on days that
    have any version from after their completion.
    """
    status, raw = lake.read(STATUS_TABLE), lake.read("raw_documents")
    late = [r[0] for r in ledgers.reopened_days(status, raw).select("status_date").collect()]
    reopened = ledgers.reopened_days(status, documents.documents_of_days(raw, late))
    pending = ledgers.pending_dates(lake.spark, status, start, end)
    return pending.unionByName(reopened.select("status_date")).distinct()


def transform_dates(lake: Lake, start: dt.date | None, end: dt.date | None, started: dt.datetime,
                    finished: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The incremental transform of [start, end]: (status ledger, per-day table counts).

    A bound that is not given is the first or last raw day.
    """
    if start is None or end is None:
        bounds = documents.date_bounds(lake.read("raw_documents"), start, end).first()
        # without documents there is nothing to do: an empty range
        start, end = bounds or (dt.date(1970, 1, 2), dt.date(1970, 1, 1))
    return transform_days(lake, processed_days(lake, start, end), started, finished)


def full_refresh(lake: Lake) -> DataFrame:
    """Empty the nine output tables and the status ledger, keeping their declared columns."""
    spark = lake.spark
    schemas = {**DIMENSION_SCHEMAS, **{n: table_schema(n) for n in FACT_TABLES},
               STATUS_TABLE: STATUS_SCHEMA}
    for name, schema in schemas.items():
        lake.write(spark.createDataFrame([], schema), name)
    if lake.owns(SEEN_DAYS):   # no day counts as taken in any more
        lake.write(lake.read(SEEN_DAYS).limit(0), SEEN_DAYS)
    rows = [(name, lake.read(name).count()) for name in schemas]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def full_refresh_rebuild(lake: Lake, started: dt.datetime, finished: dt.datetime) -> DataFrame:
    """Empty everything, then transform every day from the first to the last raw day."""
    full_refresh(lake)
    bounds = documents.date_bounds(current(lake))
    days = bounds.select(F.explode(F.sequence("start_date", "end_date")).alias("status_date"))
    ledger, _ = transform_days(lake, days, started, finished, rebuild=True)
    return ledger
