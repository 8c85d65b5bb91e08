"""What jobs note beside their result: unknown feeds, rejected files, broken rules, removed rows."""

import datetime as dt
import logging

from weatherlake.lake import Lake
from weatherlake.plans import download, load, transform

RUN = dt.datetime(2024, 12, 9, 1, tzinfo=dt.timezone.utc)
DAY = dt.date(2024, 12, 1)


def test_unknown_feeds_are_named(spark, data_dir, caplog):
    registry = spark.read.parquet(f"{data_dir}/sf0.001/feed_registry.parquet")
    grid, unknown = download.known_requests(spark, registry, DAY, DAY, ["rainfall", "wet-bulb"])
    assert [r.parameter for r in grid.collect()] == ["rainfall"]
    assert unknown == ["wet-bulb"] and "wet-bulb" in caplog.text


def test_each_run_adds_its_rejected_files(spark, data_dir):
    lake = Lake.scratch(spark, seed=f"{data_dir}/sf0.001", label="test-quarantine")
    for n in (1, 2):
        found = load.file_outcomes(lake, DAY, dt.date(2024, 12, 7), RUN + dt.timedelta(days=n))
        rejected = found.where("outcome in ('invalid', 'unsupported_feed')").count()
        kept = lake.read("quarantine")
        assert rejected > 0 and kept.count() == n * rejected
        assert kept.where("reason is null").count() == 0


def test_each_run_adds_its_broken_rules(spark):
    lake = Lake.scratch(spark, label="test-rejects")
    broken = spark.createDataFrame([(DAY, "stations", "null_required", 2)],
                                   "source_date date, table_name string, violation string, rows bigint")
    for n in (1, 2):
        transform.keep_rejects(lake, broken, RUN)
        assert lake.read("rejects").count() == n


def test_clearing_notes_and_returns_removed_rows(spark, data_dir, caplog):
    caplog.set_level(logging.INFO)
    lake = Lake.scratch(spark, seed=f"{data_dir}/sf0.001", label="test-clear")
    held = {name: lake.read(name).count() for name in ("raw_documents", "file_ledger")}
    assert dict(load.clear_raw(lake).collect()) == held
    assert str(held) in caplog.text
    assert all(lake.read(name).count() == 0 for name in held)
