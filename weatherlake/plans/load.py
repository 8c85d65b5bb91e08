"""The load stage: landed files -> raw document table and file ledger.

Per file: parse the day from its name, route it to its feed schema, hash its
bytes and skip it when the ledger already holds that hash, then validate and
normalise it.  Hashing before parsing spares unchanged files the parse.  Per
raw key the newest file wins; the raw table is written first and the file
ledger after it, so a crash in between only causes a harmless reload.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.lake import Lake
from weatherlake.operators import documents, ledgers
from weatherlake.feeds import registry_lookup
from weatherlake.operators.validate import check_documents, spread
from weatherlake.session import shared_dir
from weatherlake.sources.landing import file_date, landing_scan, read_landing_folder
from weatherlake.functions.json_values import day_start_utc

log = logging.getLogger(__name__)

OUTCOME_COLUMNS = ["path", "parameter", "outcome"]


def assess_files(scan: DataFrame, registry: DataFrame, file_ledger: DataFrame,
                 start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Every scanned file with the load's verdict on it.

    Columns: path, parameter, modification_time, length, file_date,
    date_status, schema_name, data_type, supported, file_hash, change,
    accepted, reason, validated_data, loadable, data_timestamp.  With no range
    every parsed day is in range.

    Names, routes and hashes are decided on a narrow projection (no file
    bytes), and only files that reach validation are joined back to their
    bytes and parsed, so unchanged or skipped files never move their content
    through a shuffle.
    """
    d = file_date(F.col("file_name"))
    in_range = F.lit(True) if start is None else d.between(F.lit(start), F.lit(end))
    reg = registry_lookup(registry).select("parameter", "schema_name", "data_type")
    slim = (scan.select("path", "parameter", "file_name", "modification_time", "length",
                        F.sha2(F.col("content"), 256).alias("file_hash"))
            .withColumn("file_date", d)
            .withColumn("date_status", F.when(d.isNull(), "unparsable")
                        .when(in_range, "in_range").otherwise("out_of_range"))
            .join(reg, "parameter", "left")
            .withColumn("supported", F.col("schema_name").isNotNull() & F.col("data_type").isNotNull()))
    changes = (ledgers.changed_files(slim.select("path", "file_hash"), file_ledger)
               .select("path", F.col("status").alias("change")))
    files = slim.join(changes, "path")
    to_check = ((F.col("date_status") == "in_range") & F.col("supported")
                & (F.col("change") != "unchanged"))
    pending = files.where(to_check)
    with_bytes = spread(scan.select("path", "content").join(pending, "path"))
    checked = check_documents(with_bytes)
    unchecked = (files.where(~to_check)
                 .withColumn("accepted", F.lit(None).cast("boolean"))
                 .withColumn("reason", F.lit(None).cast("string"))
                 .withColumn("validated_data", F.lit(None).cast("string")))
    cols = ["path", "parameter", "modification_time", "length", "file_date", "date_status",
            "schema_name", "data_type", "supported", "file_hash", "change",
            "accepted", "reason", "validated_data"]
    out = checked.select(*cols).unionByName(unchecked.select(*cols))
    return (out.withColumn("loadable", F.coalesce(F.col("accepted"), F.lit(False)))
            .withColumn("data_timestamp", day_start_utc(F.col("file_date"))))


def winners(assessed: DataFrame) -> DataFrame:
    """Per raw key, the loadable file that wins (latest modification_time, then greatest path)."""
    loadable = assessed.where("loadable").select(
        "data_timestamp", "data_type", "parameter", "modification_time", "path",
        "file_date", "file_hash", "validated_data")
    return ledgers.winning_files(loadable)


def file_outcomes_of(assessed: DataFrame, won: DataFrame) -> DataFrame:
    """(path, parameter, outcome, reason): the first verdict that applies to each file."""
    w = won.select("path", F.lit(True).alias("won"))
    j = assessed.join(w, "path", "left")
    outcome = (F.when(F.col("date_status") == "unparsable", "unparsable_name")
               .when(F.col("date_status") == "out_of_range", "out_of_range")
               .when(~F.col("supported"), "unsupported_feed")
               .when(F.col("change") == "unchanged", "unchanged")
               .when(~F.col("accepted"), "invalid")
               .when(F.col("won"), "loaded")
               .otherwise("superseded"))
    reason = (F.when(~F.col("supported"), F.lit("feed is unknown or landing-only"))
              .when(~F.coalesce(F.col("accepted"), F.lit(True)), F.col("reason")))
    return j.select("path", "parameter", outcome.alias("outcome"), reason.alias("reason"))


def assessed_files(lake: Lake, start: dt.date | None = None, end: dt.date | None = None,
                   feeds: list[str] | None = None, landing_root: str | None = None) -> DataFrame:
    """The load's verdict on every landed file of the chosen feeds, computed once and kept.

    Files come from the feed folders under ``landing_root``, or else from the
    table ``landing_files``.  The result is needed for the documents, the
    outcomes and the ledger, so it is checkpointed.
    """
    files = read_landing_folder(lake.spark, landing_root, feeds) if landing_root else lake.read("landing_files")
    scan = landing_scan(files)
    if feeds is not None:
        scan = scan.where(F.col("parameter").isin(feeds))
    shared_dir(lake.spark)
    return assess_files(scan, lake.read("feed_registry"), lake.read("file_ledger"), start, end).checkpoint(eager=True)


def quarantine(lake: Lake, outcomes: DataFrame, run_ts: dt.datetime) -> None:
    """Add the rejected files, the reasons and the time of the run to the quarantine table."""
    lake.append(outcomes.where(F.col("outcome").isin("invalid", "unsupported_feed"))
                .withColumn("run_ts", F.lit(run_ts).cast("timestamp")), "quarantine")


def file_outcomes(lake: Lake, start: dt.date, end: dt.date, run_ts: dt.datetime | None = None) -> DataFrame:
    """What a load of [start, end] makes of each file; with ``run_ts`` rejected files are put in quarantine."""
    assessed = assessed_files(lake, start, end)
    outcomes = file_outcomes_of(assessed, winners(assessed))
    if run_ts is not None:
        quarantine(lake, outcomes, run_ts)
    return outcomes.select(*OUTCOME_COLUMNS)


def write_raw_upsert(lake: Lake, won: DataFrame, run_ts) -> None:
    """Upsert winning files into the raw log, rewriting only the source days involved."""
    rows, days = ledgers.raw_log_update(lake.read("raw_documents"), won, run_ts)
    lake.replace_partitions(rows, "raw_documents", "source_date", days)


def current_raw(lake: Lake) -> DataFrame:
    """The raw table's current documents, one per (parameter, data_timestamp)."""
    return documents.current_documents(lake.read("raw_documents")).select(*documents.RAW_COLUMNS)


def report_load(lake: Lake, outcomes: DataFrame, run_ts: dt.datetime) -> None:
    """Keep what a load did: rejected files, files left out by their names, and counts by outcome."""
    quarantine(lake, outcomes, run_ts)
    lake.append(outcomes.where(F.col("outcome").isin("unparsable_name", "out_of_range"))
                .select("path", "outcome", F.lit(run_ts).cast("timestamp").alias("run_ts")), "skipped_names")
    lake.write(outcomes.groupBy("outcome").count(), "load_report")
    counts = {r["outcome"]: r["count"] for r in lake.read("load_report").collect()}
    log.info("load outcomes: %s", counts)
    if counts.get("unparsable_name"):
        log.warning("%d file names hold no valid day; table skipped_names lists them", counts["unparsable_name"])


def load_raw_files(lake: Lake, start: dt.date | None, end: dt.date | None, run_ts: dt.datetime,
                   feeds: list[str] | None = None, landing_root: str | None = None) -> DataFrame:
    """Load landed files of the given days and feeds (all when None); return one row per loaded file.

    Writes, in order: the raw table, the file ledger, and the report tables.
    """
    assessed = assessed_files(lake, start, end, feeds, landing_root)
    won = winners(assessed).checkpoint(eager=True)
    new_ledger = ledgers.file_ledger_upsert(lake.read("file_ledger"), won, run_ts)
    write_raw_upsert(lake, won, run_ts)
    lake.write(new_ledger, "file_ledger")
    report_load(lake, file_outcomes_of(assessed, won).checkpoint(eager=True), run_ts)
    return won.select("data_timestamp", "data_type", "parameter",
                      F.col("file_date").alias("source_date"),
                      F.col("path").alias("file_path"), "file_hash", "validated_data")


def clear_raw(lake: Lake) -> DataFrame:
    """Empty the raw table and the file ledger, keeping their columns; report the rows each held."""
    spark: SparkSession = lake.spark
    counts = []
    for name in ("raw_documents", "file_ledger"):
        table = lake.read(name)
        counts.append((name, table.count()))
        lake.write(table.limit(0), name)
    log.info("rows removed: %s", dict(counts))
    return spark.createDataFrame(counts, "table_name string, rows_removed bigint")
