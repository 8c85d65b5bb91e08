"""Load landed files as they arrive.

A file stream (``binaryFile`` over the landing folder, or any stream of
landing-file rows) is processed in micro-batches; each batch runs the load
rules (route, hash, skip unchanged, validate, normalise, upsert).  The result does
not depend on how files fall into batches: a file is unchanged if the ledger held
its hash before the stream began, and a later batch replaces a document only by
one from a newer file.  Progress lives in the stream's checkpoint, so a restart
processes only new files, and a batch that is re-run after a failure rewrites the
same keys (no duplicates).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.lake import Lake
from weatherlake.operators import ledgers
from weatherlake.plans import load
from weatherlake.sources.landing import landing_scan


LEDGER_BEFORE = "stream_ledger_before"   # the file ledger as it stood when the stream began
NEWEST_FILES = "stream_newest_files"     # the file that each key was last loaded from by the stream
KEY = ["data_timestamp", "data_type", "parameter"]


class StopRequested(RuntimeError):
    """Raised inside a micro-batch to stop a stream part-way."""


def landing_file_stream(spark: SparkSession, root: str, max_files_per_batch: int = 1000) -> DataFrame:
    """Landed files under ``<root>/<feed>/`` as a stream, oldest first."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return (spark.readStream.format("binaryFile").schema(schema)
            .option("pathGlobFilter", "*.json").option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", max_files_per_batch).load(root)
            .withColumnRenamed("modificationTime", "modification_time"))


def load_batch(lake: Lake, files: DataFrame, batch_id: int) -> None:
    """Apply the load rules to one batch of landing-file rows."""
    spark = lake.spark
    run_ts = spark.range(1).select(F.current_timestamp()).first()[0]
    scan = landing_scan(files.select("path", "modification_time", "length", "content"))
    if not lake.owns(LEDGER_BEFORE):
        lake.write(lake.read("file_ledger"), LEDGER_BEFORE)
    assessed = load.assess_files(scan, lake.read("feed_registry"),
                                 lake.read(LEDGER_BEFORE)).checkpoint(eager=True)
    won = load.winners(assessed).select("*", F.struct("modification_time", "path").alias("version"))
    newest = won.select(*KEY, "version")
    if lake.owns(NEWEST_FILES):
        earlier = lake.read(NEWEST_FILES)
        won = (won.join(earlier.withColumnRenamed("version", "earlier"), KEY, "left")
               .where("earlier is null or version >= earlier").drop("earlier"))
        newest = earlier.unionByName(newest).groupBy(*KEY).agg(F.max("version").alias("version"))
    won = won.drop("version").checkpoint(eager=True)
    outcomes = load.file_outcomes_of(assessed, won).checkpoint(eager=True)
    load.write_raw_upsert(lake, won, run_ts)
    lake.write(ledgers.file_ledger_upsert(lake.read("file_ledger"), won, run_ts), "file_ledger")
    load.quarantine(lake, outcomes, run_ts)
    lake.write(newest, NEWEST_FILES)


def run_load_stream(lake: Lake, files: DataFrame, checkpoint: str,
                    stop_after_batches: int | None = None) -> None:
    """Process ``files`` until caught up (``availableNow``), then stop.

    With ``stop_after_batches`` the stream stops before its next batch once that
    many have completed in this run, as an interrupted run would.
    """
    done = {"n": 0}

    def batch(df: DataFrame, batch_id: int) -> None:
        if stop_after_batches is not None and done["n"] >= stop_after_batches:
            raise StopRequested(f"stopped before batch {batch_id}")
        load_batch(lake, df, batch_id)
        done["n"] += 1

    query = (files.writeStream.foreachBatch(batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    except Exception as err:
        if stop_after_batches is None or "stopped before batch" not in str(err):
            raise
