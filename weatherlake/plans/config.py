"""Run parameters of the scheduled jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from weatherlake.feeds import DEFAULT_FEEDS

UTC = dt.timezone.utc


@dataclass(frozen=True)
class RunConfig:
    """When a nightly run happens and which days and feeds each stage covers.

    Stages run in sequence on the run day: download, load, transform, metrics,
    and (on request) a full rebuild.  Times are UTC instants.
    """
    run_id: str
    # download stage: the requested days and feeds, and whether to refetch recorded pairs
    download_start: dt.date
    download_end: dt.date
    download_feeds: list[str] | None
    force_download: bool
    download_ts: dt.datetime
    # the window watched for missing downloads and raw documents
    watch_start: dt.date
    watch_end: dt.date
    # load stage: file days to load
    load_start: dt.date
    load_end: dt.date
    load_ts: dt.datetime
    # transform stage: days considered, and the run's start and finish times
    transform_start: dt.date
    transform_end: dt.date
    transform_started: dt.datetime
    transform_finished: dt.datetime
    metrics_ts: dt.datetime
    rebuild_started: dt.datetime
    rebuild_finished: dt.datetime
    # days counted in the run report
    report_start: dt.date | None = None
    report_end: dt.date | None = None


def nightly(run_day: dt.date, week_end: dt.date | None = None) -> RunConfig:
    """The standard nightly schedule for ``run_day``.

    Downloads and loads cover the week ending ``week_end`` (default: two days
    before the run); the watch and transform window is the fortnight ending
    the day before the run.
    """
    d = run_day
    week_end = week_end or d - dt.timedelta(days=2)
    week_start = week_end - dt.timedelta(days=6)

    def at(hour: int, minute: int = 0) -> dt.datetime:
        return dt.datetime(d.year, d.month, d.day, hour, minute, tzinfo=UTC)

    return RunConfig(
        run_id=f"run-{d:%Y%m%d}",
        download_start=week_start, download_end=week_end,
        download_feeds=list(DEFAULT_FEEDS), force_download=False, download_ts=at(0),
        watch_start=d - dt.timedelta(days=14), watch_end=d - dt.timedelta(days=1),
        load_start=week_start, load_end=week_end, load_ts=at(1),
        transform_start=d - dt.timedelta(days=14), transform_end=d - dt.timedelta(days=1),
        transform_started=at(2), transform_finished=at(2, 30),
        metrics_ts=at(3), rebuild_started=at(4), rebuild_finished=at(4, 30),
        report_start=week_start, report_end=week_end,
    )


# The run of 2024-12-09, after the week 2024-12-01..07 that the deployment's
# smoke checks use; its request list also carries a name the registry lacks.
RUN_2024_12_09 = nightly(dt.date(2024, 12, 9))
RUN_2024_12_09_REQUEST = RUN_2024_12_09.download_feeds + ["wet-bulb"]
