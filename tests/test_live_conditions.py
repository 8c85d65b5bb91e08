"""The table of newest readings, kept from a stream of made-up API pages."""

import datetime as dt
import json

from weatherlake.lake import Lake
from weatherlake.streaming.live_stream import page_readings, run_live_stream

SCHEMA = "page_id bigint, parameter string, fetched_at timestamp, http_status int, body string"


def _page(number, *readings, feed="rainfall", status=200, code=0, unit="mm", end=""):
    data = {"readings": [{"timestamp": f"2024-12-01T{t}:00+08:00", "data": [{"stationId": s, "value": v} for s, v in entries]}
                         for t, entries in readings]}
    body = json.dumps({"code": code, "data": data | ({"readingUnit": unit} if unit else {})}) + end
    return number, feed, dt.datetime(2024, 12, 1, 10, number, tzinfo=dt.timezone.utc), status, body


def test_newest_readings_do_not_depend_on_batches(spark):
    pages = [_page(1, ("12:00", [("A", 1), ("B", "2.5"), ("C", "n/a")]), ("11:00", [("A", 9), ("C", 3)])),
             _page(2, ("12:00", [("A", 4), ("A", 5), (7, 1)]), unit=None), _page(3, ("10:00", [("B", 8)])),
             _page(4, ("13:00", [("A", 6)]), status=500), _page(5, ("13:00", [("A", 6)]), code="0"),
             _page(6, ("13:00", [("A", 6)]), end=" x"), _page(7, ("13:00", [("A", 6)]), feed="psi"),
             _page(8, ("9:00", [("A", 6), (None, 1)])), (9, "rainfall", dt.datetime(2024, 12, 2), 200, None),
             (10, "rainfall", dt.datetime(2024, 12, 2), 200, '{"code": 0, "data": {"readings": {}}}')]
    wanted = {("A", 5.0, None), ("B", 2.5, "mm"), ("C", 3.0, "mm"), ("7", 1.0, None)}
    for order in (pages, pages[::-1]):
        lake = Lake.scratch(spark, label="live")
        for part in (order[:5], order[5:], order[:2]):      # each run starts again from the checkpoint
            spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(f"{lake.root}/pages")
            stream = spark.readStream.schema(SCHEMA).parquet(f"{lake.root}/pages")
            found = run_live_stream(lake, stream, f"{lake.root}/_stream")
        assert {(r.station_id, r.value, r.units) for r in found.collect()} == wanted and found.count() == 4


def test_pages_of_one_file_are_read_by_all_tasks(spark):
    pages = spark.createDataFrame([_page(k, ("12:00", [(f"g{k}", k)])) for k in range(40)], SCHEMA).coalesce(1)
    found = page_readings(pages)
    assert found.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism > 1
    assert {(r.station_id, r.value) for r in found.collect()} == {(f"g{k}", float(k)) for k in range(40)}
