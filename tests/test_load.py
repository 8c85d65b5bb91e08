"""The load job over a scratch lake seeded from the sf0.01 tables."""

import datetime as dt

from pyspark.sql import functions as F

from weatherlake.lake import Lake
from weatherlake.operators import documents, ledgers
from weatherlake.plans import load

from compare import assert_same, spark_rows

UTC = dt.timezone.utc
RUN = dt.datetime(2024, 12, 9, 1, tzinfo=UTC)
START, END = dt.date(2024, 12, 1), dt.date(2024, 12, 7)


def test_raw_log_matches_upsert_and_rerun_is_a_no_op(spark, data_dir):
    lake = Lake.scratch(spark, seed=str(data_dir / "sf0.01"), label="test-load")
    docs = documents.current_documents(lake.read("raw_documents"))
    won = load.winners(load.assessed_files(lake, START, END))
    expected = spark_rows(ledgers.raw_upsert(docs, won, RUN))
    loaded = load.load_raw_files(lake, START, END, RUN)
    assert loaded.count() > 0
    assert_same(spark_rows(load.current_raw(lake)), expected)
    again = load.load_raw_files(lake, START, END, RUN + dt.timedelta(days=1))
    assert again.count() == 0
    assert_same(spark_rows(load.current_raw(lake)), expected)
    outcomes = {r.outcome: r["count"] for r in lake.read("load_report").collect()}
    assert outcomes.get("loaded", 0) == 0 and outcomes["unchanged"] > 0


def test_edited_file_reloads(spark, data_dir):
    lake = Lake.scratch(spark, seed=str(data_dir / "sf0.01"), label="test-edit")
    load.load_raw_files(lake, START, END, RUN)
    files = lake.read("landing_files")
    target = (load.file_outcomes(lake, START, END).where("outcome = 'unchanged'")
              .where(F.col("path").contains("/uv-index/")).first().path)
    # the same document with one more byte of white space
    edited = files.withColumn("content", F.when(F.col("path") == target,
                                                F.concat(F.col("content"), F.lit(b" ")))
                              .otherwise(F.col("content")))
    lake.write(edited, "landing_files")
    outcomes = {r.path: r.outcome for r in load.file_outcomes(lake, START, END).collect()}
    assert outcomes[target] == "loaded"
    loaded = load.load_raw_files(lake, START, END, RUN + dt.timedelta(hours=1))
    assert [r.file_path for r in loaded.collect()] == [target]


def test_files_left_out_by_name_are_listed(spark, data_dir):
    lake = Lake.scratch(spark, seed=str(data_dir / "sf0.001"), label="test-names")
    load.load_raw_files(lake, START, END, RUN)
    listed = {(r.path, r.outcome) for r in lake.read("skipped_names").collect()}
    names = {p.rsplit("/", 1)[1]: o for p, o in listed}
    assert names["notes.json"] == names["latest_temperature.json"] == "unparsable_name"
    wanted = load.file_outcomes(lake, START, END).where("outcome in ('unparsable_name', 'out_of_range')")
    assert listed == {(r.path, r.outcome) for r in wanted.collect()}
