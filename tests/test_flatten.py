"""Flattening and dimensions on small documents written for these tests."""

import datetime as dt
import json

from weatherlake.operators import dimensions, flatten, documents

UTC = dt.timezone.utc


def raw(spark, parameter, doc, day="2024-12-01", ingested="2024-12-02 00:00:00"):
    rows = [(dt.datetime.fromisoformat(day + " 00:00:00") - dt.timedelta(hours=8),
             "reading", parameter, json.dumps(doc),
             dt.datetime.fromisoformat(ingested) if ingested else None,
             dt.date.fromisoformat(day))]
    schema = ("data_timestamp timestamp, data_type string, parameter string, validated_data string, "
              "ingestion_timestamp timestamp, source_date date")
    return spark.createDataFrame(rows, schema)


STATION_DOC = {
    "stations": [
        {"id": "S1", "device_id": "D1", "name": "Harbour", "location": {"latitude": 1.28, "longitude": 103.85}},
        {"id": "S2", "device_id": "D2", "name": "Ridge", "location": {"latitude": "1.35", "longitude": 103.77}}],
    "readings": [
        {"timestamp": "2024-12-01T00:05:00+08:00",
         "data": [{"stationId": "S1", "value": 27.5}, {"stationId": "S2", "value": 26}]},
        {"timestamp": "2024-12-01T00:10:00+08:00", "data": [{"stationId": "S1", "value": "n/a"}]},
        {"timestamp": "2024-12-01T00:15:00+08:00", "data": []},
        {"timestamp": "not a time", "data": "not a list"}],
    "reading_type": "dry bulb", "reading_unit": "deg C", "pagination_token": None}


def test_station_rows(spark):
    rows = flatten.station_measurements(raw(spark, "temperature", STATION_DOC)).collect()
    assert len(rows) == 3
    s2 = [r for r in rows if r.station_id == "S2"][0]
    assert s2.timestamp == dt.datetime(2024, 11, 30, 16, 5)
    assert (s2.parameter, s2.value, s2.units) == ("temperature", 26.0, "deg C")
    assert s2.event_date == dt.date(2024, 12, 1)
    assert [r.value for r in rows if r.station_id == "S1" and r.timestamp.minute == 10] == [None]


def test_station_dimension_newest_wins(spark):
    moved = json.loads(json.dumps(STATION_DOC))
    moved["stations"][0]["location"]["latitude"] = 1.30
    docs = raw(spark, "temperature", STATION_DOC).unionByName(
        raw(spark, "rainfall", moved, day="2024-12-02"))
    out = {r.station_id: r for r in dimensions.stations(docs).collect()}
    assert set(out) == {"S1", "S2"}
    assert out["S1"].latitude == 1.30 and out["S1"].source_date == dt.date(2024, 12, 2)
    assert out["S2"].latitude == 1.35 and out["S2"].region is None


def test_pm25_and_psi(spark):
    pm = {"region_metadata": [{"name": "west", "location": {"latitude": 1.36, "longitude": 103.7}}],
          "items": [{"timestamp": "2024-12-01T09:00:00+08:00",
                     "readings": {"pm25_one_hourly": {"west": 8, "east": 11, "central": 14,
                                                      "south": 9, "north": 7}}}]}
    rows = flatten.pm25_measurements(raw(spark, "pm25", pm)).collect()
    assert len(rows) == 5
    west = [r for r in rows if r.station_id == "west"][0]
    assert (west.timestamp, west.value, west.units) == (dt.datetime(2024, 12, 1, 1), 8.0, "mcg/m3")
    metrics = ["co_sub_index", "so2_twenty_four_hourly", "psi_twenty_four_hourly"]
    regions = ["west", "east", "central", "south", "north"]
    psi = {"items": [{"timestamp": "2024-12-01T09:00:00+08:00",
                      "readings": {m: {r: 10 * i + j for j, r in enumerate(regions)}
                                   for i, m in enumerate(metrics)}}]}
    got = {(r.station_id, r.parameter): r.value
           for r in flatten.psi_measurements(raw(spark, "psi", psi)).collect()}
    assert len(got) == 15
    assert got[("east", "so2_twenty_four_hourly")] == 11.0
    assert got[("west", "psi_24h")] == 20.0 and got[("north", "co_subindex")] == 4.0


def test_uv_first_entry_only(spark):
    uv = {"records": [
        {"index": [{"hour": "2024-12-01T09:00:00+08:00", "value": 2},
                   {"hour": "2024-12-01T08:00:00+08:00", "value": 1}]},
        {"index": [{"hour": "2024-12-01T09:00:00+08:00", "value": 2}]},
        {"index": [{"hour": "2024-12-01T10:00:00+08:00", "value": 4}]},
        {"index": []}]}
    rows = flatten.uv_measurements(raw(spark, "uv-index", uv)).collect()
    got = sorted((r.timestamp, r.value) for r in rows if r.timestamp)
    assert got == [(dt.datetime(2024, 12, 1, 1), 2.0), (dt.datetime(2024, 12, 1, 2), 4.0)]
    assert sum(1 for r in rows if r.timestamp is None) == 1


def test_forecasts(spark):
    two = {"area_metadata": [], "items": [{
        "timestamp": "2024-12-01T09:00:00+08:00",
        "valid_period": {"start": "2024-12-01T09:00:00+08:00", "end": "2024-12-01T11:00:00+08:00"},
        "forecasts": [{"area": "Harbour", "forecast": "Cloudy"}, {"area": "Ridge", "forecast": " Showers"}]}]}
    rows = flatten.two_hour_forecasts(raw(spark, "two-hour-forecast", two)).collect()
    assert sorted(r.forecast_text for r in rows) == [" Showers", "Cloudy"]
    assert all(r.forecast_code is None for r in rows)
    rng = {"low": 24, "high": 32, "unit": "C"}
    period = {"start": "2024-12-01T06:00:00+08:00", "end": "2024-12-01T12:00:00+08:00", "text": "m"}
    regions = {r: {"code": "SH", "text": "Showers"} for r in ["west", "east", "south", "north"]}
    regions["central"] = {"text": "Fair"}
    day = {"timestamp": "2024-12-01T05:30:00+08:00", "date": "2024-12-01",
           "updated_timestamp": "2024-12-01T05:40:00+08:00",
           "general": {"temperature": rng, "relative_humidity": {"low": 60, "high": 95, "unit": "%"},
                       "forecast": {"code": "SH", "text": "Showers"},
                       "valid_period": {**period, "end": "2024-12-02T06:00:00+08:00"},
                       "wind": {"speed": {"low": 10, "high": 20}, "direction": "NE"}},
           "periods": [{"time_period": period, "regions": regions}]}
    docs = raw(spark, "twenty-four-hour-forecast", {"records": [day]})
    reg = flatten.regional_forecasts_24h(docs).collect()
    assert len(reg) == 5
    central = [r for r in reg if r.region == "central"][0]
    assert central.forecast_text == "Fair" and central.forecast_code is None
    gen = flatten.general_forecasts_24h(docs).collect()
    assert len(gen) == 1 and gen[0].humidity_high == 95.0 and gen[0].wind_direction == "NE"
    four = {"records": [{"timestamp": "2024-12-01T05:30:00+08:00", "forecasts": [
        {"timestamp": "2024-12-02T00:00:00+08:00", "day": "Monday", "temperature": rng,
         "relative_humidity": {"low": 55, "high": 90, "unit": "%"},
         "wind": {"speed": {"low": 5, "high": 15}, "direction": "N"},
         "forecast": {"code": "SH", "text": "Showers"}}]}]}
    fd = flatten.four_day_forecasts(raw(spark, "four-day-forecast", four)).collect()
    assert len(fd) == 1
    assert fd[0].forecast_date == dt.datetime(2024, 12, 1, 16) and fd[0].day_of_week == "Monday"


def test_current_documents_prefers_latest_ingestion(spark):
    old = raw(spark, "pm25", {"items": []}, ingested="2024-12-02 00:00:00")
    new = raw(spark, "pm25", {"items": [1]}, ingested="2024-12-03 00:00:00")
    none = raw(spark, "pm25", {"items": [2]}, ingested=None)
    cur = documents.current_documents(old.unionByName(new).unionByName(none).unionByName(new)).collect()
    assert len(cur) == 1 and json.loads(cur[0].validated_data) == {"items": [1]}
