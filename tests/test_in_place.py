"""Jobs on a lake that owns its tables, in whatever layout: rows of days that a job does not touch stay."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from weatherlake.functions.json_values import as_double, whole_json
from weatherlake.lake import Lake
from weatherlake.operators import documents
from weatherlake.plans import load, transform
from weatherlake.streaming.load_stream import load_batch
from weatherlake.streaming.transform_stream import transform_batch

UTC = dt.timezone.utc
RUN = dt.datetime(2024, 12, 9, 2, tzinfo=UTC)
START, END = dt.date(2024, 12, 1), dt.date(2024, 12, 4)
TABLES = ("feed_registry", "landing_files", "raw_documents", "file_ledger", "transform_status", "stored_measurements")


@pytest.fixture()
def owned(spark, data_dir):
    """A lake with plain-file copies of the tables."""
    lake = Lake.scratch(spark, label="test-owned")
    for name in TABLES:
        lake.write(spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet"), name)
    return lake


def per_day(df, column):
    return {r[0]: r[1] for r in df.groupBy(column).count().collect()}


def test_load_keeps_untouched_days(owned):
    before = per_day(owned.read("raw_documents"), "source_date")
    for _ in range(2):   # the first run turns plain files into day folders, the second finds them
        load.load_raw_files(owned, START, END, RUN)
        after = per_day(owned.read("raw_documents"), "source_date")
        assert {d: n for d, n in after.items() if d > END} == {d: n for d, n in before.items() if d > END}
        assert set(before) <= set(after)


def test_append_follows_the_layout(owned):
    load.load_raw_files(owned, START, END, RUN)
    raw = owned.read("raw_documents")
    n, more = raw.count(), raw.limit(7).checkpoint()
    owned.append(more.select(*documents.RAW_COLUMNS), "raw_documents")
    assert owned.read("raw_documents").count() == n + 7


def test_transform_keeps_stored_measurements(owned):
    stored = owned.read("stored_measurements").select("measurement_id", "timestamp", "station_id", "parameter")
    transform.transform_dates(owned, START, END, RUN, RUN)
    table = owned.read("weather_measurements")
    assert stored.exceptAll(table.select(*stored.columns)).count() == 0


def test_transform_runs_again_over_empty_tables(owned):
    owned.write(owned.read("raw_documents").where("parameter = 'rainfall'"), "raw_documents")
    for _ in range(2):
        days = owned.spark.createDataFrame([(START,), (END,)], "status_date date")
        transform.transform_days(owned, days, RUN, RUN)
    assert owned.read("four_day_forecasts", transform.table_schema("four_day_forecasts")).count() == 0


def test_stream_batch_after_a_load_is_seen(owned):
    load.load_raw_files(owned, START, END, RUN)
    raw = owned.read("raw_documents").select(*documents.RAW_COLUMNS)
    batch = (raw.where("parameter = 'rainfall'").limit(1)
             .withColumn("data_timestamp", F.lit("2025-01-04 16:00:00").cast("timestamp"))
             .withColumn("source_date", F.lit("2025-01-05").cast("date")).checkpoint())
    transform_batch(owned, batch, 0)
    assert owned.read("raw_documents").where("source_date = '2025-01-05'").count() == 1
    assert owned.read("transform_status").where("status_date = '2025-01-05'").count() == 1


def test_batch_boundaries_do_not_change_a_stream_load(spark, data_dir):
    """Files loaded newest first, in two batches, give the raw table of one batch."""
    files = spark.read.parquet(f"{data_dir}/sf0.001/landing_files.parquet")
    middle = files.selectExpr("percentile_approx(unix_micros(modification_time), 0.5)").first()[0]
    late = F.unix_micros("modification_time") > middle
    found = []
    for batches in ([files], [files.where(late), files.where(~late)]):
        lake = Lake.scratch(spark, seed=f"{data_dir}/sf0.001", label="test-batches")
        for i, batch in enumerate(batches):
            load_batch(lake, batch, i)
        found.append((load.current_raw(lake).drop("ingestion_timestamp"),
                      lake.read("file_ledger").drop("load_timestamp")))
    for one, two in zip(*found):
        assert one.exceptAll(two).count() == two.exceptAll(one).count() == 0


def test_an_emptied_partition_is_cleared(spark):
    lake = Lake.scratch(spark, label="test-emptied")
    rows = spark.sql("select id, date_add(date'2024-12-01', cast(id as int)) as day from range(3)")
    lake.replace_partitions(rows, "t", "day", rows)
    lake.replace_partitions(rows.where("id = 0"), "t", "day", rows.where("id < 2"))
    assert sorted(r.id for r in lake.read("t").collect()) == [0, 2]


def test_reprocessed_days_replace_rows_without_a_full_key(spark):
    name = "twentyfour_hour_regional_forecasts"
    row = spark.createDataFrame([{"source_date": START, "event_date": START}], transform.table_schema(name))
    days = spark.createDataFrame([(START,)], "source_date date")
    assert transform.merge_into(row, row, name, days).count() == 1
    assert transform.merge_into(row, row, name, days.limit(0)).count() == 2


def test_only_whole_json_and_decimal_text_are_read(spark):
    texts = ['{"a": 1}', ' {"a": 1}\n', '{"a": 1} x', '{"a": 1}{"a": 2}', '{"a": 1}, {}', '{"a": 1}]', '{"a": 1}, "end"] x', "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(F.to_json(whole_json(F.col("t")))).collect()] == ['{"a":1}'] * 2 + [None] * 7
    numbers = ["12", "-1.5", " 3 ", ".5", "1e3", "12d", "12f", "0x1p3", "NaN", "Infinity", "n/a", None]
    rows = spark.createDataFrame([(t,) for t in numbers], "t string")
    assert [r[0] for r in rows.select(as_double(F.col("t"))).collect()] == [12, -1.5, 3, .5, 1000] + [None] * 7
