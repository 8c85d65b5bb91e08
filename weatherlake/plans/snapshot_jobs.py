"""Every job and operator as a function of (spark, lake_dir).

``lake_dir`` is a folder of Parquet tables as the collection service keeps
them (feed_registry, api_pages, landing_files, raw_documents, file_ledger,
download_ledger, transform_status, stored_measurements).  Read-only
operators read it directly; jobs that write open a scratch lake seeded from it
under the session's shared checkpoint folder, so the snapshot itself is
never modified.  Parameters are those of the 2024-12-09 nightly run
(``weatherlake.plans.config.RUN_2024_12_09``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.lake import Lake
from weatherlake.operators import constraints, dimensions, documents, facts, flatten, ledgers
from weatherlake.operators import validate as validation
from weatherlake.plans import download as dl
from weatherlake.plans import load, reports, transform
from weatherlake.plans.config import RUN_2024_12_09 as RUN, RUN_2024_12_09_REQUEST
from weatherlake.sources import landing, pages

# -- helpers -----------------------------------------------------------------


def _snapshot(spark: SparkSession, lake_dir: str) -> Lake:
    """Read-only view of the snapshot."""
    return Lake(spark, lake_dir)


def _work(spark: SparkSession, lake_dir: str, label: str) -> Lake:
    """A scratch lake seeded from the snapshot, for jobs that write."""
    return Lake.scratch(spark, seed=lake_dir, label=label)


def _docs(spark: SparkSession, lake_dir: str) -> DataFrame:
    return documents.current_documents(_snapshot(spark, lake_dir).read("raw_documents"))


def _scan(spark: SparkSession, lake_dir: str) -> DataFrame:
    return landing.landing_scan(_snapshot(spark, lake_dir).read("landing_files"))


# -- download ----------------------------------------------------------------


def request_grid(spark: SparkSession, lake_dir: str) -> DataFrame:
    registry = _snapshot(spark, lake_dir).read("feed_registry")
    return dl.known_requests(spark, registry, RUN.download_start, RUN.download_end,
                             RUN_2024_12_09_REQUEST)[0]


def pending_requests(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = _snapshot(spark, lake_dir)
    grid = ledgers.request_grid(spark, lake.read("feed_registry"), RUN.watch_start, RUN.watch_end)
    return ledgers.pending_requests(grid, lake.read("download_ledger"), RUN.force_download)


def merge_pages(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = _snapshot(spark, lake_dir)
    return pages.merge_pages(lake.read("api_pages"), lake.read("feed_registry"))


def request_status(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = _snapshot(spark, lake_dir)
    return pages.request_status(lake.read("api_pages"), lake.read("feed_registry"))


def page_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = _snapshot(spark, lake_dir)
    return pages.page_summary(lake.read("api_pages"), lake.read("feed_registry"))


def landing_sink(spark: SparkSession, lake_dir: str) -> DataFrame:
    return dl.landing_sink(_work(spark, lake_dir, "landing"))


def download_period(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = _work(spark, lake_dir, "download")
    landed, _ = dl.download_period(lake, RUN.download_start, RUN.download_end, RUN.download_feeds,
                                   RUN.force_download, RUN.download_ts, dl.logged_pages(lake))
    return landed


def download_ledger_upsert(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = _work(spark, lake_dir, "download-ledger")
    dl.download_period(lake, RUN.watch_start, RUN.watch_end, None, RUN.force_download,
                       RUN.download_ts, dl.logged_pages(lake))
    return lake.read("download_ledger")


# -- load --------------------------------------------------------------------


def landing_scan(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _scan(spark, lake_dir)


def file_date_filter(spark: SparkSession, lake_dir: str) -> DataFrame:
    return landing.file_date_filter(_scan(spark, lake_dir), RUN.load_start, RUN.load_end)


def route_feed(spark: SparkSession, lake_dir: str) -> DataFrame:
    return validation.route_feed(_scan(spark, lake_dir),
                                 _snapshot(spark, lake_dir).read("feed_registry"))


def content_hash(spark: SparkSession, lake_dir: str) -> DataFrame:
    return landing.content_hash(_scan(spark, lake_dir))


def changed_files(spark: SparkSession, lake_dir: str) -> DataFrame:
    hashes = landing.content_hash(_scan(spark, lake_dir))
    return ledgers.changed_files(hashes, _snapshot(spark, lake_dir).read("file_ledger"))


def validate_documents(spark: SparkSession, lake_dir: str) -> DataFrame:
    return validation.validate_documents(_scan(spark, lake_dir),
                                         _snapshot(spark, lake_dir).read("feed_registry"))


def normalize_documents(spark: SparkSession, lake_dir: str) -> DataFrame:
    return validation.normalize_documents(_scan(spark, lake_dir),
                                          _snapshot(spark, lake_dir).read("feed_registry"))


def raw_upsert(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = _work(spark, lake_dir, "raw-upsert")
    load.load_raw_files(lake, None, None, RUN.load_ts)
    return load.current_raw(lake)


def file_ledger_upsert(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = _work(spark, lake_dir, "file-ledger")
    load.load_raw_files(lake, None, None, RUN.load_ts)
    return lake.read("file_ledger")


def file_outcomes(spark: SparkSession, lake_dir: str) -> DataFrame:
    return load.file_outcomes(_work(spark, lake_dir, "outcomes"), RUN.load_start, RUN.load_end, RUN.load_ts)


def load_raw_files(spark: SparkSession, lake_dir: str) -> DataFrame:
    return load.load_raw_files(_work(spark, lake_dir, "load"), RUN.load_start, RUN.load_end,
                               RUN.load_ts)


def clear_raw(spark: SparkSession, lake_dir: str) -> DataFrame:
    return load.clear_raw(_work(spark, lake_dir, "clear"))


# -- raw documents -----------------------------------------------------------


def current_documents(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _docs(spark, lake_dir)


def raw_slice(spark: SparkSession, lake_dir: str) -> DataFrame:
    from weatherlake.feeds import STATION_FEEDS
    return documents.raw_slice(_docs(spark, lake_dir), STATION_FEEDS,
                               RUN.download_start, RUN.download_end)


def date_bounds(spark: SparkSession, lake_dir: str) -> DataFrame:
    return documents.date_bounds(_docs(spark, lake_dir))


def parameters_per_date(spark: SparkSession, lake_dir: str) -> DataFrame:
    return documents.parameters_per_date(_docs(spark, lake_dir))


def feed_coverage_gaps(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = _snapshot(spark, lake_dir)
    return ledgers.feed_coverage_gaps(spark, lake.read("raw_documents"), lake.read("feed_registry"),
                                      RUN.watch_start, RUN.watch_end)


# -- flattening ----------------------------------------------------------------


def station_measurements(spark: SparkSession, lake_dir: str) -> DataFrame:
    return flatten.station_measurements(_docs(spark, lake_dir))


def pm25_measurements(spark: SparkSession, lake_dir: str) -> DataFrame:
    return flatten.pm25_measurements(_docs(spark, lake_dir))


def psi_measurements(spark: SparkSession, lake_dir: str) -> DataFrame:
    return flatten.psi_measurements(_docs(spark, lake_dir))


def uv_measurements(spark: SparkSession, lake_dir: str) -> DataFrame:
    return flatten.uv_measurements(_docs(spark, lake_dir))


def two_hour_forecasts(spark: SparkSession, lake_dir: str) -> DataFrame:
    return flatten.two_hour_forecasts(_docs(spark, lake_dir))


def regional_forecasts_24h(spark: SparkSession, lake_dir: str) -> DataFrame:
    return flatten.regional_forecasts_24h(_docs(spark, lake_dir))


def general_forecasts_24h(spark: SparkSession, lake_dir: str) -> DataFrame:
    return flatten.general_forecasts_24h(_docs(spark, lake_dir))


def four_day_forecasts(spark: SparkSession, lake_dir: str) -> DataFrame:
    return flatten.four_day_forecasts(_docs(spark, lake_dir))


def weather_measurements(spark: SparkSession, lake_dir: str) -> DataFrame:
    return flatten.weather_measurements(_docs(spark, lake_dir))


def stations(spark: SparkSession, lake_dir: str) -> DataFrame:
    return dimensions.stations(_docs(spark, lake_dir))


def regions(spark: SparkSession, lake_dir: str) -> DataFrame:
    return dimensions.regions(_docs(spark, lake_dir))


def areas(spark: SparkSession, lake_dir: str) -> DataFrame:
    return dimensions.areas(_docs(spark, lake_dir))


# -- checks, keys and merges ---------------------------------------------------


def enforce_constraints(spark: SparkSession, lake_dir: str) -> DataFrame:
    violations = constraints.enforce_constraints(
        constraints.flattened_facts(_docs(spark, lake_dir))).checkpoint(eager=True)
    transform.keep_rejects(_work(spark, lake_dir, "constraints"), violations, RUN.transform_started)
    return violations


def surrogate_key(spark: SparkSession, lake_dir: str) -> DataFrame:
    return facts.surrogate_keys(flatten.weather_measurements(_docs(spark, lake_dir)))


def keyed_upsert(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = _work(spark, lake_dir, "keyed-upsert")
    docs = _docs(spark, lake_dir)
    flat = {k: v.checkpoint(eager=True) for k, v in constraints.flattened_facts(docs).items()}
    bad = constraints.failed_days(constraints.enforce_constraints(flat)).checkpoint(eager=True)
    usable = constraints.usable_rows(flat["weather_measurements"], bad)
    stored = lake.read(transform.LEGACY_MEASUREMENT_TABLE)
    merged = facts.keyed_upsert(transform.touched_partitions(stored, usable), usable)
    lake.replace_partitions(merged, transform.LEGACY_MEASUREMENT_TABLE, "event_date", usable)
    return lake.read(transform.LEGACY_MEASUREMENT_TABLE).select(*facts.STORED_MEASUREMENT_COLUMNS)


def _fact_table(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    lake = _work(spark, lake_dir, name.replace("_", "-"))
    table = transform.fact_tables_from(_docs(spark, lake_dir))[name]
    lake.write(table, name, partition_by=["event_date"])
    id_col, columns = facts.FACT_LAYOUT[name]
    return lake.read(name).select(id_col, *columns)


def weather_measurements_table(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _fact_table(spark, lake_dir, "weather_measurements")


def national_measurements_table(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _fact_table(spark, lake_dir, "national_measurements")


def two_hour_forecasts_table(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _fact_table(spark, lake_dir, "two_hour_forecasts")


def regional_forecasts_24h_table(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _fact_table(spark, lake_dir, "twentyfour_hour_regional_forecasts")


def general_forecasts_24h_table(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _fact_table(spark, lake_dir, "twentyfour_hour_general_forecasts")


def four_day_forecasts_table(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _fact_table(spark, lake_dir, "four_day_forecasts")


# -- transform and status ------------------------------------------------------


def pending_dates(spark: SparkSession, lake_dir: str) -> DataFrame:
    status = _snapshot(spark, lake_dir).read("transform_status")
    return ledgers.pending_dates(spark, status, RUN.transform_start, RUN.transform_end)


def reopened_days(spark: SparkSession, lake_dir: str) -> DataFrame:
    status = _snapshot(spark, lake_dir).read("transform_status")
    return ledgers.reopened_days(status, _docs(spark, lake_dir))


def transform_dates(spark: SparkSession, lake_dir: str) -> DataFrame:
    _, counts = transform.transform_dates(_work(spark, lake_dir, "transform"),
                                          RUN.transform_start, RUN.transform_end,
                                          RUN.transform_started, RUN.transform_finished)
    return counts


def date_status(spark: SparkSession, lake_dir: str) -> DataFrame:
    ledger, _ = transform.transform_dates(_work(spark, lake_dir, "status"),
                                          RUN.transform_start, RUN.transform_end,
                                          RUN.transform_started, RUN.transform_finished)
    return ledger


def full_refresh(spark: SparkSession, lake_dir: str) -> DataFrame:
    return transform.full_refresh(_work(spark, lake_dir, "refresh"))


def full_refresh_rebuild(spark: SparkSession, lake_dir: str) -> DataFrame:
    return transform.full_refresh_rebuild(_work(spark, lake_dir, "rebuild"),
                                          RUN.rebuild_started, RUN.rebuild_finished)


# -- reports -------------------------------------------------------------------


def table_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    tables = transform.fact_tables_from(_docs(spark, lake_dir))
    return reports.table_counts(spark, tables, RUN.report_start, RUN.report_end)


def outcome_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    download = _work(spark, lake_dir, "outcomes-download")
    _, download_counts = dl.download_period(
        download, RUN.download_start, RUN.download_end, RUN.download_feeds, RUN.force_download,
        RUN.download_ts, dl.logged_pages(download))
    outcomes = load.file_outcomes(_snapshot(spark, lake_dir), RUN.load_start, RUN.load_end)
    work = _work(spark, lake_dir, "outcomes-transform")
    days = transform.processed_days(work, RUN.transform_start, RUN.transform_end).checkpoint(eager=True)
    ledger, _ = transform.transform_days(work, days, RUN.transform_started, RUN.transform_finished)
    processed = ledger.join(days, "status_date", "left_semi")
    range_days = (RUN.transform_end - RUN.transform_start).days + 1
    in_range = days.where(F.col("status_date").between(F.lit(RUN.transform_start),
                                                       F.lit(RUN.transform_end))).count()
    return reports.outcome_counts(spark, download_counts, outcomes, processed,
                                  range_days, in_range)


def run_metrics(spark: SparkSession, lake_dir: str) -> DataFrame:
    lake = _work(spark, lake_dir, "metrics")
    outcomes = outcome_counts(spark, lake_dir)
    counts = table_counts(spark, lake_dir)
    record = reports.run_metrics(outcomes, counts, RUN.run_id, RUN.metrics_ts)
    lake.append(record, "run_metrics")
    return lake.read("run_metrics")
