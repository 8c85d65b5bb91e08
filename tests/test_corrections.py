"""Refetching revised feeds and restoring lost tables, on documents made up for the tests."""

import datetime as dt
import json

import pytest

from weatherlake.lake import Lake
from weatherlake.plans import corrections, transform
from weatherlake.plans.download import logged_pages

DAY = dt.date(2024, 12, 1)
RUN = dt.datetime(2024, 12, 9, tzinfo=dt.timezone.utc)
START = dt.datetime(2024, 11, 30, 16, tzinfo=dt.timezone.utc)    # of the feed-local day


def readings(values):
    return [{"timestamp": f"2024-12-01T10:{m}:00+08:00", "data": [{"stationId": "S1", "value": v}]}
            for m, v in values.items()]


def stored(feed, values, day=DAY):
    stations = [{"id": "S1", "device_id": "S1", "name": "Gauge", "location": {"latitude": 1.0, "longitude": 2.0}}]
    text = json.dumps({"stations": stations, "readings": readings(values), "reading_type": "x", "reading_unit": "u"})
    return START + (day - DAY), "reading", feed, text, START, day


def page(number, feed, values, status=200):
    stations = [{"id": "S1", "deviceId": "S1", "name": "Gauge", "location": {"latitude": 1.0, "longitude": 2.0}}]
    data = {"stations": stations, "readings": readings(values), "readingType": "x", "readingUnit": "u"}
    return number, number, feed, DAY, 1, None, RUN, status, json.dumps({"code": 0, "errorMsg": None, "data": data})


@pytest.fixture()
def lake(spark):
    lake = Lake.scratch(spark, label="test-corrections")
    feeds = [(f, f"/{f}", "readings", "reading", "station_readings", True) for f in ("temperature", "rainfall", "humidity")]
    raw = [stored("temperature", {10: 30, 20: 31}), stored("rainfall", {10: 1}), stored("humidity", {10: 80}),
           stored("temperature", {20: 28}, DAY - dt.timedelta(1))]
    pages = [page(1, "temperature", {10: 29}), page(2, "rainfall", {10: 2}, 500), page(3, "humidity", {10: 90})]
    for name, rows, columns in (
            ("feed_registry", feeds, "parameter string, endpoint string, list_key string, data_type string, "
                                     "schema_name string, default_feed boolean"),
            ("raw_documents", raw, "data_timestamp timestamp, data_type string, parameter string, validated_data string, "
                                   "ingestion_timestamp timestamp, source_date date"),
            ("api_pages", pages, "page_id bigint, request_id bigint, parameter string, source_date date, page_no int, "
                                 "request_token string, fetched_at timestamp, http_status int, body string"),
            ("download_ledger", [("temperature", DAY, RUN)], "parameter string, source_date date, downloaded_at timestamp"),
            ("file_ledger", [], "data_timestamp timestamp, data_type string, parameter string, file_path string, "
                                "file_hash string, load_timestamp timestamp"),
            ("transform_status", [], transform.STATUS_SCHEMA)):
        lake.write(spark.createDataFrame(rows, columns), name)
    return lake


def values(table):
    return sorted((r.parameter, r.timestamp.minute, r.value) for r in table.collect())


def test_revised_documents_retract_their_readings(lake):
    # 10:20 falls back to what the day before says; rainfall could not be fetched and humidity wasn't asked for
    wanted = [("humidity", 10, 80), ("rainfall", 10, 1), ("temperature", 10, 29), ("temperature", 20, 28)]
    for _ in range(2):
        table = corrections.refetch_feeds(lake, ["temperature", "rainfall"], DAY, DAY, RUN, logged_pages(lake))
        assert values(table) == wanted
    assert {r.parameter for r in lake.read("file_ledger").collect()} == {"temperature"}


def test_tables_are_restored_from_the_landing_folder(lake):
    corrections.refetch_feeds(lake, ["temperature", "humidity"], DAY, DAY, RUN, logged_pages(lake))
    for _ in range(2):
        table = corrections.restore_from_landing(lake, ["temperature"], RUN, f"{lake.root}/landing")
        assert values(table) == [("temperature", 10, 29)]
    assert [r.station_id for r in lake.read("stations").collect()] == ["S1"]
    assert [(r.status_date, r.status) for r in lake.read("transform_status").collect()] == [(DAY, "completed")]
