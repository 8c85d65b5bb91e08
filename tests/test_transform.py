"""The transform job: a rerun changes nothing; a rebuild equals the tables built from empty."""

import datetime as dt

from weatherlake.lake import Lake
from weatherlake.plans import transform

from compare import assert_same, spark_rows

UTC = dt.timezone.utc
START, END = dt.date(2024, 11, 25), dt.date(2024, 12, 8)
T0 = dt.datetime(2024, 12, 9, 2, tzinfo=UTC)


def test_rerun_changes_nothing(spark, data_dir):
    lake = Lake.scratch(spark, seed=str(data_dir / "sf0.01"), label="test-rerun")
    ledger, counts = transform.transform_dates(lake, START, END, T0, T0 + dt.timedelta(minutes=30))
    assert counts.count() > 0
    before = {name: spark_rows(lake.read(name)) for name in ("weather_measurements", "areas")}
    status_before = spark_rows(ledger.select("status_date", "parameters", "status"))
    failed = {r.status_date for r in ledger.where("status = 'failed'").collect()}
    # failed days stay pending; nothing else is reprocessed
    assert {r.status_date for r in transform.processed_days(lake, START, END).collect()} == failed
    ledger2, counts2 = transform.transform_dates(lake, START, END, T0 + dt.timedelta(days=1),
                                                 T0 + dt.timedelta(days=1, minutes=30))
    assert counts2.count() == 0
    assert_same(spark_rows(ledger2.select("status_date", "parameters", "status")), status_before)
    for name, rows in before.items():
        assert_same(spark_rows(lake.read(name)), rows)


def test_rebuild_equals_tables_from_empty(spark, data_dir):
    lake = Lake.scratch(spark, seed=str(data_dir / "sf0.01"), label="test-rebuild")
    expected = transform.fact_tables_from(transform.current(lake))
    ledger = transform.full_refresh_rebuild(lake, T0, T0 + dt.timedelta(minutes=30))
    assert ledger.where("status = 'failed'").count() > 0
    for name in ("weather_measurements", "two_hour_forecasts", "four_day_forecasts"):
        cols = list(expected[name].columns)
        assert_same(spark_rows(lake.read(name).select(*cols)), spark_rows(expected[name]))
