"""A day whose rows break a table rule fails whole; the other days still land."""

import datetime as dt
import json

from weatherlake.lake import Lake
from weatherlake.plans import transform

UTC = dt.timezone.utc


def doc(day: str, readings):
    # a made-up station document of one feed-local day
    return json.dumps({
        "stations": [{"id": "S1", "device_id": "S1", "name": "Harbour",
                      "location": {"latitude": 1.28, "longitude": 103.85}}],
        "readings": [{"timestamp": f"{day}T{hh}:00:00+08:00",
                      "data": [{"stationId": sid, "value": v} for sid, v in entries]}
                     for hh, entries in readings],
        "reading_type": "dry bulb", "reading_unit": "deg C", "pagination_token": None})


def test_bad_day_isolated(spark):
    rows = [
        (dt.datetime(2024, 11, 30, 16), "reading", "temperature",
         doc("2024-12-01", [("01", [("S1", 27.0)]), ("02", [("S1", 28.0)])]),
         dt.datetime(2024, 12, 2), dt.date(2024, 12, 1)),
        # the same station twice at one time: a repeated key
        (dt.datetime(2024, 12, 1, 16), "reading", "temperature",
         doc("2024-12-02", [("01", [("S1", 27.0), ("S1", 27.5)])]),
         dt.datetime(2024, 12, 3), dt.date(2024, 12, 2)),
        # a value that is not a number: a NULL in a required column
        (dt.datetime(2024, 12, 2, 16), "reading", "rainfall",
         doc("2024-12-03", [("01", [("S1", "n/a")])]),
         dt.datetime(2024, 12, 4), dt.date(2024, 12, 3)),
    ]
    raw = spark.createDataFrame(rows, "data_timestamp timestamp, data_type string, parameter string, "
                                      "validated_data string, ingestion_timestamp timestamp, source_date date")
    lake = Lake.scratch(spark, label="test-bad-day")
    lake.write(raw, "raw_documents")
    t0 = dt.datetime(2024, 12, 9, 2, tzinfo=UTC)
    lake.write(spark.createDataFrame([], transform.STATUS_SCHEMA), "transform_status")
    ledger, counts = transform.transform_dates(lake, dt.date(2024, 12, 1), dt.date(2024, 12, 3),
                                               t0, t0 + dt.timedelta(minutes=5))
    status = {r.status_date.day: r.status for r in ledger.collect()}
    assert status == {1: "completed", 2: "failed", 3: "failed"}
    facts = lake.read("weather_measurements").collect()
    assert sorted(r.value for r in facts) == [27.0, 28.0]
    assert {r.source_date.day for r in facts} == {1}
    rejects = {(r.source_date.day, r.violation) for r in lake.read("rejects").collect()}
    assert rejects == {(2, "duplicate_key"), (3, "null_required")}
    assert [(r.status_date.day, r.rows) for r in counts.where("table_name = 'weather_measurements'").collect()] == [(1, 2)]
    assert lake.read("stations").count() == 1
