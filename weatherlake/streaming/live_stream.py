"""The newest reading of every station and feed, kept current while API pages arrive.

Each micro-batch is merged into the stored table by the greatest (time, fetch, page,
place in the page), so neither the order of arrival nor the batches matter, late or
repeated pages change nothing, and a batch that runs again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlake.feeds import STATION_FEEDS
from weatherlake.functions.docspec import NUMERIC_TYPES
from weatherlake.functions.json_values import as_double, is_finite, iso_instant, whole_json
from weatherlake.lake import Lake

TABLE = "live_conditions"
COLUMNS = ["station_id", "parameter", "timestamp", "value", "units", "fetched_at"]
ORDER = ["timestamp", "fetched_at", "page_id", "reading_no", "entry_no"]


def page_readings(pages: DataFrame) -> DataFrame:
    """The usable readings of each successful page of a station feed, whatever became of its request.

    Taking pages apart costs far more than reading them, and a batch may come in few
    files, so its pages are first spread over the cluster's parallelism.
    """
    get = F.try_variant_get
    code = get(F.col("v"), "$.code", "variant")
    readings = (pages.where(F.col("parameter").isin(STATION_FEEDS) & (F.col("http_status") == 200))
                .select("page_id", "parameter", "fetched_at", "body")
                .repartition(pages.sparkSession.sparkContext.defaultParallelism, "page_id")
                .select("page_id", "parameter", "fetched_at", F.explode(F.array(whole_json(F.col("body")))).alias("v"))
                .where(F.schema_of_variant(code).rlike(NUMERIC_TYPES) & (get(code, "$", "double") == 0))
                .select("page_id", "parameter", "fetched_at", get("v", "$.data.readingUnit", "string").alias("units"),
                        F.posexplode(get("v", "$.data.readings", "array<variant>")).alias("reading_no", "reading")))
    entries = readings.select(
        "page_id", "parameter", "fetched_at", "units", "reading_no",
        iso_instant(get("reading", "$.timestamp", "string")).alias("timestamp"),
        F.posexplode(get("reading", "$.data", "array<variant>")).alias("entry_no", "entry"))
    return (entries.withColumn("station_id", get("entry", "$.stationId", "string"))
            .withColumn("value", as_double(get("entry", "$.value", "string"))).drop("entry")
            .where(F.col("timestamp").isNotNull() & F.col("station_id").isNotNull() & is_finite(F.col("value"))))


def newest_readings(readings: DataFrame) -> DataFrame:
    return (readings.groupBy("station_id", "parameter")
            .agg(F.max_by(F.struct(*ORDER, "value", "units"), F.struct(*ORDER)).alias("newest"))
            .select("station_id", "parameter", "newest.*"))


def merge_pages_in(lake: Lake, pages: DataFrame) -> None:
    """Bring the stored table up to date with more pages.

    The new state is written under another name first: if the job stops while it
    replaces the table, the next batch starts from that copy.
    """
    newest = newest_readings(page_readings(pages))
    stored = next((name for name in (TABLE, f"{TABLE}_next") if lake.complete(name)), None)
    if stored:
        newest = newest_readings(lake.read(stored).unionByName(newest))
    lake.write(newest, f"{TABLE}_next")
    lake.write(lake.read(f"{TABLE}_next"), TABLE)


def run_live_stream(lake: Lake, pages: DataFrame, checkpoint: str) -> DataFrame:
    """Process a stream of API pages until caught up, then stop; returns the table.  A restart reads only new pages."""
    (pages.writeStream.foreachBatch(lambda batch, _: merge_pages_in(lake, batch))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    return lake.read(TABLE).select(*COLUMNS)
