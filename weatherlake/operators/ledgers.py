"""The three ledgers: downloads, loaded files and per-day transform status.

They decide what a run skips.  All lookups are anti or left joins on the
ledger keys; ledgers hold one row per (feed, day), file or day, so AQE turns
them into broadcast joins while they are small and keeps shuffle joins when
they are not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherlake.feeds import registry_lookup
from weatherlake.functions.json_values import day_start_utc


def day_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "day") -> DataFrame:
    """One row per day of [start, end]; none when start is after end."""
    days = F.when(F.lit(start) <= F.lit(end), F.sequence(F.lit(start), F.lit(end))) \
            .otherwise(F.array().cast("array<date>"))
    return spark.range(1).select(F.explode(days).alias(name))


def requested_feeds(spark: SparkSession, registry: DataFrame,
                    feeds: list[str] | None) -> DataFrame:
    """The requested feed names (the default feeds when none are given), once each."""
    if feeds is None:
        return registry.where(F.col("default_feed")).select("parameter")
    schema = T.StructType([T.StructField("parameter", T.StringType())])
    return spark.createDataFrame([(f,) for f in feeds], schema).distinct()


def request_grid(spark: SparkSession, registry: DataFrame, start: dt.date, end: dt.date,
                 feeds: list[str] | None = None) -> DataFrame:
    """(parameter, source_date) for every day of [start, end] and every known requested feed."""
    known = requested_feeds(spark, registry, feeds).join(
        registry_lookup(registry).select("parameter"), "parameter", "left_semi")
    days = F.when(F.lit(start) <= F.lit(end), F.sequence(F.lit(start), F.lit(end))) \
            .otherwise(F.array().cast("array<date>"))
    return known.select("parameter", F.explode(days).alias("source_date"))


def unknown_feeds(spark: SparkSession, registry: DataFrame, feeds: list[str] | None) -> DataFrame:
    """Requested names that match no registry feed exactly; they are reported and dropped."""
    return requested_feeds(spark, registry, feeds).join(
        registry_lookup(registry).select("parameter"), "parameter", "left_anti")


def pending_requests(grid: DataFrame, download_ledger: DataFrame, force: bool = False) -> DataFrame:
    """Grid pairs not yet recorded as downloaded (every pair when forced)."""
    if force:
        return grid
    return grid.join(download_ledger.select("parameter", "source_date"),
                     ["parameter", "source_date"], "left_anti")


def download_ledger_upsert(download_ledger: DataFrame, landed: DataFrame,
                           run_ts: dt.datetime) -> DataFrame:
    """One row per (parameter, source_date): landed pairs get run_ts, the rest keep their latest time."""
    kept = download_ledger.groupBy("parameter", "source_date").agg(
        F.max("downloaded_at").alias("downloaded_at"))
    new = landed.select("parameter", "source_date").distinct().withColumn(
        "downloaded_at", F.lit(run_ts).cast("timestamp"))
    return (kept.join(new.select("parameter", "source_date"), ["parameter", "source_date"], "left_anti")
            .unionByName(new))


def changed_files(hashes: DataFrame, file_ledger: DataFrame) -> DataFrame:
    """(path, file_hash, status): 'unchanged', 'changed' or 'new' against the file ledger."""
    same = (file_ledger.select(F.col("file_path").alias("path"), "file_hash").distinct()
            .withColumn("same", F.lit(True)))
    known = (file_ledger.select(F.col("file_path").alias("path")).distinct()
             .withColumn("known", F.lit(True)))
    j = hashes.join(same, ["path", "file_hash"], "left").join(known, "path", "left")
    return j.select("path", "file_hash",
                    F.when(F.col("same"), "unchanged").when(F.col("known"), "changed")
                    .otherwise("new").alias("status"))


def raw_key_columns(file_date, data_type) -> list:
    return [day_start_utc(file_date).alias("data_timestamp"), data_type.alias("data_type")]


def winning_files(loadable: DataFrame) -> DataFrame:
    """Per raw key (data_timestamp, data_type, parameter) the file with the latest
    modification_time, then the greatest path."""
    key = ["data_timestamp", "data_type", "parameter"]
    payload = [c for c in loadable.columns if c not in key]
    best = F.max(F.struct("modification_time", "path",
                          *[F.col(c).alias(f"_{c}") for c in payload if c not in
                            ("modification_time", "path")])).alias("w")
    out = loadable.groupBy(*key).agg(best)
    return out.select(*key, "w.modification_time", "w.path",
                      *[F.col(f"w._{c}").alias(c) for c in payload
                        if c not in ("modification_time", "path")])


def raw_upsert(docs: DataFrame, winners: DataFrame, run_ts) -> DataFrame:
    """Current raw documents with each winning file's document inserted or replacing its key."""
    key = ["data_timestamp", "data_type", "parameter"]
    new = new_raw_rows(winners, run_ts)
    kept = docs.join(new.select(*key), key, "left_anti")
    return kept.unionByName(new.select(*kept.columns))


def new_raw_rows(winners: DataFrame, run_ts) -> DataFrame:
    """Raw table rows for winning files: their document, stamped with the load time."""
    return winners.select("data_timestamp", "data_type", "parameter", "validated_data",
                          F.lit(run_ts).cast("timestamp").alias("ingestion_timestamp"),
                          F.col("file_date").alias("source_date"))


def raw_log_update(raw: DataFrame, winners: DataFrame, run_ts) -> tuple[DataFrame, DataFrame]:
    """(rows to write, source days they replace) for upserting winners into the raw log.

    The raw table is an append log partitioned by source_date; readers take the
    current version per key.  Every stored version of a replaced key is
    removed, so the new document is current whatever the stored times were.
    Only the source days holding such a version, or receiving a new document,
    are rewritten: the lookup reads just the key and day columns of the log.
    """
    key = ["data_timestamp", "data_type", "parameter"]
    new = new_raw_rows(winners, run_ts)
    replaced = new.select(*key).distinct()
    days = (raw.select(*key, "source_date").join(replaced, key, "left_semi").select("source_date")
            .unionByName(new.select("source_date")).distinct())
    # one row per touched calendar day: bounded by the calendar, so broadcast
    kept = (raw.join(F.broadcast(days), "source_date", "left_semi")
            .join(replaced, key, "left_anti"))
    return kept.select(*new.columns).unionByName(new), days


def file_ledger_upsert(file_ledger: DataFrame, winners: DataFrame, run_ts) -> DataFrame:
    """Ledger rows of written keys are replaced by the winner's row; all others stay, repeats included."""
    key = ["data_timestamp", "data_type", "parameter"]
    new = winners.select(*key, F.col("path").alias("file_path"), "file_hash",
                         F.lit(run_ts).cast("timestamp").alias("load_timestamp"))
    kept = file_ledger.join(new.select(*key).distinct(), key, "left_anti")
    return kept.select(*new.columns).unionByName(new)


def pending_dates(spark: SparkSession, status: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Days of [start, end] with no status row or a status other than exactly 'completed'."""
    done = status.where(F.col("status") == "completed").select(F.col("status_date"))
    return day_spine(spark, start, end, "status_date").join(done, "status_date", "left_anti")


def reopened_days(status: DataFrame, docs: DataFrame) -> DataFrame:
    """Completed days with a current document ingested after completion."""
    done = status.where(F.col("status") == "completed").select("status_date", "completed_at")
    later = (docs.where(F.col("ingestion_timestamp").isNotNull())
             .select(F.col("source_date").alias("status_date"), "ingestion_timestamp"))
    j = done.join(later, "status_date").where(
        F.col("completed_at").isNull() | (F.col("ingestion_timestamp") > F.col("completed_at")))
    return j.groupBy("status_date", "completed_at").agg(
        F.max("ingestion_timestamp").alias("latest_ingestion"))


STATUS_COLUMNS = ["status_date", "parameters", "started_at", "completed_at", "status"]


def day_statuses(days: DataFrame, params: DataFrame, bad_days: DataFrame,
                 started, finished) -> DataFrame:
    """Status rows of processed days: their feeds, the run times, 'failed' or 'completed'."""
    bad = bad_days.select(F.col("source_date").alias("status_date"), F.lit(True).alias("bad"))
    p = params.select(F.col("source_date").alias("status_date"), "parameters")
    return (days.select("status_date").distinct()
            .join(p, "status_date", "left").join(bad, "status_date", "left")
            .select("status_date",
                    F.coalesce(F.col("parameters"), F.array().cast("array<string>")).alias("parameters"),
                    F.lit(started).cast("timestamp").alias("started_at"),
                    F.lit(finished).cast("timestamp").alias("completed_at"),
                    F.when(F.col("bad"), "failed").otherwise("completed").alias("status")))


def started_statuses(days: DataFrame, params: DataFrame, started) -> DataFrame:
    """Status rows marking processed days 'started' (completed_at cleared)."""
    p = params.select(F.col("source_date").alias("status_date"), "parameters")
    return (days.select("status_date").distinct().join(p, "status_date", "left")
            .select("status_date",
                    F.coalesce(F.col("parameters"), F.array().cast("array<string>")).alias("parameters"),
                    F.lit(started).cast("timestamp").alias("started_at"),
                    F.lit(None).cast("timestamp").alias("completed_at"),
                    F.lit("started").alias("status")))


def upsert_statuses(status: DataFrame, updates: DataFrame) -> DataFrame:
    """The status ledger with the given days replaced, other rows unchanged."""
    kept = status.join(updates.select("status_date"), "status_date", "left_anti")
    return kept.select(*STATUS_COLUMNS).unionByName(updates.select(*STATUS_COLUMNS))


def feed_coverage_gaps(spark: SparkSession, raw: DataFrame, registry: DataFrame,
                       start: dt.date, end: dt.date) -> DataFrame:
    """(source_date, parameter) of default feeds with no raw document on that day."""
    grid = request_grid(spark, registry, start, end, None)
    have = raw.select("parameter", "source_date").distinct()
    return grid.join(have, ["parameter", "source_date"], "left_anti").select("source_date", "parameter")
