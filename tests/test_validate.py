"""Validation and normalisation of landed documents (documents made up for the test)."""

import json

from weatherlake.operators.validate import check_documents


def station(**changes):
    doc = {"stations": [{"id": "S1", "deviceId": "D1", "name": "Harbour",
                         "location": {"latitude": 1.28, "longitude": 103.85}, "extra": 1}],
           "readings": [{"timestamp": "2024-12-01T00:05:00+08:00",
                         "data": [{"stationId": "S1", "value": "n/a", "note": "kept"}]}],
           "readingType": "dry bulb", "readingUnit": "deg C", "undeclared": True}
    doc.update(changes)
    return doc


def verdicts(spark, contents, schema="station_readings"):
    rows = [(i, c if isinstance(c, (bytes, bytearray)) else c.encode(), schema)
            for i, c in enumerate(contents)]
    df = spark.createDataFrame(rows, "i int, content binary, schema_name string")
    checked = check_documents(df).withColumnRenamed("validated_data", "text")
    return {r.i: r for r in checked.collect()}


def test_accepts_and_rejects(spark):
    text_lat = station()
    text_lat["stations"][0]["location"]["latitude"] = "1.28"
    numeric_id = station()
    numeric_id["stations"][0]["id"] = 7
    snake = station()
    snake["stations"][0]["device_id"] = snake["stations"][0].pop("deviceId")
    no_unit = station()
    no_unit.pop("readingUnit")
    envelope = {"code": 0, "errorMsg": None, "data": station()}
    contents = [json.dumps(station()), json.dumps(text_lat), json.dumps(numeric_id),
                json.dumps(snake), json.dumps(no_unit), json.dumps(station())[:50], "",
                json.dumps(envelope), b"\xff\xfe", "[1, 2]"]
    v = verdicts(spark, contents)
    assert [v[i].accepted for i in range(len(contents))] == [
        True, True, False, False, False, False, False, False, False, False]
    assert all(v[i].reason for i in range(2, len(contents)))
    assert v[0].reason is None


def test_normalized_spelling(spark):
    v = verdicts(spark, [json.dumps(station())])
    doc = json.loads(v[0].text)
    assert set(doc) == {"stations", "readings", "reading_type", "reading_unit", "pagination_token"}
    assert doc["pagination_token"] is None
    assert doc["stations"][0] == {"id": "S1", "device_id": "D1", "name": "Harbour",
                                  "location": {"latitude": 1.28, "longitude": 103.85}}
    assert doc["readings"][0]["data"][0] == {"stationId": "S1", "value": "n/a", "note": "kept"}


def test_pollution_needs_all_regions(spark):
    item = {"date": "2024-12-01", "updatedTimestamp": "t", "timestamp": "t",
            "readings": {"pm25_one_hourly": {"west": 1, "east": 2, "central": 3, "south": 4,
                                             "north": "5", "national": 9}}}
    meta = [{"name": "west", "labelLocation": {"latitude": 1, "longitude": 2}}]
    full = {"regionMetadata": meta, "items": [item]}
    short = json.loads(json.dumps(full))
    del short["items"][0]["readings"]["pm25_one_hourly"]["south"]
    v = verdicts(spark, [json.dumps(full), json.dumps(short)], schema="pm25")
    assert v[0].accepted and not v[1].accepted
    doc = json.loads(v[0].text)
    assert doc["items"][0]["readings"]["pm25_one_hourly"] == {
        "west": 1.0, "east": 2.0, "central": 3.0, "south": 4.0, "north": 5.0}
    assert doc["region_metadata"][0]["location"] == {"latitude": 1.0, "longitude": 2.0}
    assert doc["items"][0]["updated_timestamp"] == "t"


def test_four_day_record_values(spark):
    fc = {"timestamp": "t", "day": "Monday", "temperature": {"low": 1, "high": 2, "unit": "C"},
          "relativeHumidity": {"low": 1, "high": 2, "unit": "%"},
          "wind": {"speed": {"low": 1, "high": 2}, "direction": "N"}, "forecast": {"text": "Fair"}}
    good = {"records": [{"timestamp": "t", "updatedTimestamp": "u", "forecasts": [fc]}]}
    bad = {"records": [{"timestamp": 5, "forecasts": [fc]}]}
    v = verdicts(spark, [json.dumps(good), json.dumps(bad)], schema="four_day_forecast")
    assert v[0].accepted and not v[1].accepted
    rec = json.loads(v[0].text)["records"][0]
    assert rec["updatedTimestamp"] == "u"
    assert rec["forecasts"][0]["relative_humidity"] == {"low": 1.0, "high": 2.0, "unit": "%"}
    assert rec["forecasts"][0]["forecast"] == {"code": None, "text": "Fair"}
