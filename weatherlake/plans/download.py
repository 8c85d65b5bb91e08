"""The download stage: (feed, day) requests -> landed documents and download ledger.

The grid of requested days and feeds is reduced to pairs not yet recorded.
These are fetched, their pages are merged into one document per fetch, checked
against the feed's shape, and the newest complete fetch is landed as
``<feed>/<YYYYMMDD>_<feed>.json``.  Only then is the ledger written, so an
interrupted run leaves pairs pending rather than wrongly recorded.  Truncated
or failed fetches are never landed and stay pending.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weatherlake.lake import Lake
from weatherlake.operators import ledgers
from weatherlake.operators.validate import check_documents
from weatherlake.feeds import registry_lookup
from weatherlake.session import shared_dir
from weatherlake.sources.api import fetch_pages
from weatherlake.sources.files import write_documents, written_count
from weatherlake.sources.landing import landing_path
from weatherlake.sources.pages import merged_requests

log = logging.getLogger(__name__)


def landing_documents(pages: DataFrame, registry: DataFrame) -> DataFrame:
    """Per (parameter, source_date): the document to land, from the newest complete valid fetch.

    Columns: parameter, source_date, path, request_id, content (wire spelling,
    restricted to the feed's shape, no continuation token).

    A document can hold many pages, so each is put together and checked once: no
    filter looks at it before the check, and the newest is ranked, not looked up again.
    """
    merged = merged_requests(pages, registry).where(F.col("complete") & F.col("source_date").isNotNull())
    reg = registry_lookup(registry).select("parameter", "schema_name")
    checked = check_documents(merged.join(reg, "parameter"), content="document",
                              naming="wire", is_text=True)
    newest_first = Window.partitionBy("parameter", "source_date").orderBy(
        F.desc("last_fetched_at"), F.desc("request_id"))
    chosen = (checked.where("accepted").withColumn("place", F.row_number().over(newest_first))
              .where("place = 1"))
    return chosen.select(
        "parameter", "source_date",
        landing_path(F.col("parameter"), F.col("source_date")).alias("path"),
        "request_id", F.col("validated_data").alias("content"))


# pending (parameter, source_date) pairs -> rows of the page log with their fetches
PageFetch = Callable[[DataFrame], DataFrame]


def logged_pages(lake: Lake) -> PageFetch:
    """Take the pages of earlier fetches from the page log instead of asking the API."""
    return lambda pending: lake.read("api_pages").join(pending, ["parameter", "source_date"], "left_semi")


def remote_api(lake: Lake, base_url: str, run_ts: dt.datetime, at_once: int | None = None) -> PageFetch:
    """Fetch pages from the API and add them to the page log.

    The pages are stored before anything reads them, so each is asked for once.
    """
    def fetch(pending: DataFrame) -> DataFrame:
        endpoints = F.broadcast(lake.read("feed_registry").select("parameter", "endpoint"))
        shared_dir(lake.spark)
        pages = fetch_pages(pending.join(endpoints, "parameter"), base_url, run_ts, at_once).checkpoint(eager=True)
        lake.append(pages, "api_pages")
        return pages
    return fetch


def landing_sink(lake: Lake, landing_root: str | None = None) -> DataFrame:
    """Land every (feed, day) with a complete valid fetch; return what was landed."""
    landed = landing_documents(lake.read("api_pages"), lake.read("feed_registry"))
    landed = landed.checkpoint(eager=True)
    written_count(write_documents(landed, landing_root or f"{lake.root}/landing"))
    return landed


def known_requests(spark: SparkSession, registry: DataFrame, start: dt.date, end: dt.date,
                   feeds: list[str] | None) -> tuple[DataFrame, list[str]]:
    """The (feed, day) grid to ask for, and the requested names that no feed has, which are logged."""
    unknown = sorted(r[0] for r in ledgers.unknown_feeds(spark, registry, feeds).collect())
    if unknown:
        log.warning("unknown feeds dropped: %s", ", ".join(unknown))
    return ledgers.request_grid(spark, registry, start, end, feeds), unknown


def download_period(lake: Lake, start: dt.date, end: dt.date, feeds: list[str] | None,
                    force: bool, run_ts: dt.datetime, fetch: PageFetch,
                    landing_root: str | None = None) -> tuple[DataFrame, dict[str, int]]:
    """Run the download; return (landed rows, counts of new, skipped and failed pairs).

    Only pending pairs are fetched.  One whose fetch broke off or whose document
    does not fit its feed lands nothing and stays pending.
    """
    spark = lake.spark
    registry = lake.read("feed_registry")
    ledger = lake.read("download_ledger")
    grid, unknown = known_requests(spark, registry, start, end, feeds)
    pending = ledgers.pending_requests(grid, ledger, force).checkpoint(eager=True)
    landed = landing_documents(fetch(pending), registry).checkpoint(eager=True)
    written_count(write_documents(landed, landing_root or f"{lake.root}/landing"))
    lake.write(ledgers.download_ledger_upsert(ledger, landed, run_ts), "download_ledger")
    failed = (pending.join(landed, ["parameter", "source_date"], "left_anti")
              .groupBy("parameter").agg(F.count("*").alias("days"), F.min("source_date").alias("first")).collect())
    for r in failed:
        log.warning("%s: no complete fetch for %d days from %s on; they stay pending", r.parameter, r.days, r.first)
    n_grid, n_pending, n_failed = grid.count(), pending.count(), sum(r.days for r in failed)
    counts = {"new": n_pending - n_failed, "skipped": n_grid - n_pending, "failed": n_failed,
              "unknown_feeds": len(unknown)}
    log.info("download counts: %s", counts)
    return landed.select("parameter", "source_date", "path", "content"), counts
