"""Analyses of measurements against plain calculations on rows made up for the tests."""

import datetime as dt
import json
import math
import random
from collections import defaultdict
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from weatherlake.analysis import clusters, forecast, hourly, outlook, places, rain
from weatherlake.operators import collectors, heat_stress
from weatherlake.session import shared_dir

MEASURED = "timestamp timestamp, station_id string, parameter string, value double"
PLACED = "station_id string, latitude double, longitude double"
AREAS = "name string, latitude double, longitude double"
MIDNIGHT = dt.datetime(2024, 11, 30, 16, tzinfo=dt.timezone.utc)    # feed-local


def at(minutes):
    return MIDNIGHT + dt.timedelta(minutes=minutes)


def test_wind_directions_vote_on_a_circle(spark):
    votes = {"a": [350, 10, 180], "b": [22.5], "c": [360, 45], "d": [-45, 315, 90], "e": [337.4999], "f": [math.nan]}
    rows = [(at(k), s, "wind-direction", float(v)) for s, vs in votes.items() for k, v in enumerate(vs)]
    rows += [(at(5), "g", "rainfall", 0.2), (at(6), "g", "rainfall", 0.4), (at(7), "g", "pm25", 9.0),
             (at(61), "g", "humidity", 80.0), (at(62), "g", "rainfall", math.inf)]
    found = {(r.station_id, r.hour.replace(tzinfo=dt.timezone.utc)): r
             for r in hourly.hourly_weather(spark.createDataFrame(rows, MEASURED)).collect()}
    assert {s: r.wind_direction for (s, _), r in found.items() if s != "g"} == {
        "a": "N", "b": "NE", "c": "N", "d": "NW", "e": "NW"}
    first, second = found["g", at(0)], found["g", at(60)]
    assert (round(first.rainfall, 9), first.temperature, first.wind_direction) == (0.6, None, None)
    assert (second.rainfall, second.humidity) == (None, 80)


def test_profiles_compare_stations_over_the_same_hours(spark):
    # b reports on the hot second day only, c never beside another station
    heat = {("a", 10): 20, ("a", 34): 30, ("b", 34): 32, ("c", 12): 25}
    hours = spark.createDataFrame([(s, at(60 * h), float(t)) for (s, h), t in heat.items()] + [("d", at(60), None)],
                                  "station_id string, hour timestamp, temperature double")
    stations = spark.createDataFrame([("a", 1.3, 103.8), ("b", 1.4, 103.9), ("d", 0.0, 0.0)], PLACED)
    areas = spark.createDataFrame([("South", 1.29, 103.8), ("North", 1.41, 103.9), ("Away", None, None)], AREAS)
    found = {(r[0], r[1]): tuple(r)[2:] for r in hourly.heat_profiles(hours, stations, areas).collect()}
    assert found == {("a", 10): ("South", 2, 25, 25.5), ("b", 10): ("North", 1, 32, 31), ("c", 12): (None, 1, 25, 25)}
    nowhere = hourly.heat_profiles(hours, stations, areas.limit(0))
    assert {r.area for r in nowhere.collect()} == {None}


def test_nearest_place_matches_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(places, "BLOCK", 3)
    rng = random.Random(3)
    sites = [(f"s{k:02}", rng.uniform(-80, 80), rng.uniform(-180, 180)) for k in range(20)]
    sites += [("a-twin", *sites[4][1:]), ("lost", None, 1.0)]
    points = [(rng.uniform(-80, 80), rng.uniform(-180, 180)) for _ in range(50)] + [sites[4][1:], (None, None)]
    nearest = places.nearest_place(F.col("latitude"), F.col("longitude"), spark.createDataFrame(sites, AREAS), "name")

    def angle(a, b):   # by the spherical law of cosines
        (p, q), (r, s) = ((math.radians(x) for x in y) for y in (a, b))
        return math.acos(min(1, math.sin(p) * math.sin(r) + math.cos(p) * math.cos(r) * math.cos(q - s)))

    found = spark.createDataFrame(points, "latitude double, longitude double").select("latitude", "longitude", nearest)
    for lat, lon, name in found.collect():
        wanted = "a-twin" if lat is None else min((round(angle((lat, lon), s[1:]), 12), s[0]) for s in sites[:-1])[1]
        assert name == wanted


def test_rain_forecasts_are_judged_by_the_nearest_gauge(spark):
    rng = random.Random(5)
    stations = [("g1", 1.30, 103.7), ("g2", 1.40, 103.9), ("dry", 1.41, 103.9)]    # the last reports no rain
    areas = [("West", 1.31, 103.7), ("East", 1.41, 103.9), ("Quiet", 1.2, 103.7)]
    wet = [(at(rng.randrange(3000)), rng.choice(["g1", "g2"]), "rainfall", rng.choice([0.0, 0.0, 0.0, 0.4]))
           for _ in range(120)]
    other = [(at(1), "dry", "temperature", 30.0), (at(2), "dry", "rainfall", math.nan)]
    texts = ["Heavy Thundery SHOWERS", "Cloudy", "Light rain", "Drizzle", None, "Fair"]
    said = [(rng.choice(["West", "East", "Nowhere"]), at(a), at(a + rng.choice([0, 7, 120, 500])), rng.choice(texts))
            for a in (rng.randrange(3000) for _ in range(200))]
    found = rain.rain_forecast_skill(
        spark.createDataFrame(areas, AREAS), spark.createDataFrame(stations, PLACED),
        spark.createDataFrame(said + said[:5], "area string, valid_from timestamp, valid_to timestamp, forecast_text string"),
        spark.createDataFrame(wet + other, MEASURED))
    for area, gauge in (("West", "g1"), ("East", "g2"), ("Quiet", "g1")):
        counts = [0] * 5
        for place, start, end, text in said + said[:5]:
            fell = [v > 0 for t, s, _, v in wet if s == gauge and start <= t < end]
            if place == area and fell:
                rainy = any(w in (text or "").lower() for w in ("rain", "shower", "drizzle"))
                counts[0] += 1
                counts[{(1, 1): 1, (0, 1): 2, (1, 0): 3, (0, 0): 4}[rainy, any(fell)]] += 1
        assert tuple(found.where(F.col("area") == area).first()) == (area, gauge, *counts)
    assert found.count() == 3


@pytest.mark.parametrize("stations, different, seed", [(40, 40, 1), (30, 2, 2), (12, 12, 3), (1, 1, 4)])
def test_clusters_are_settled(spark, stations, different, seed):
    rng = random.Random(seed)
    courses = [[25 + 4 * (k % 4) * math.sin(h / 4) + rng.random() for h in range(24)] for k in range(different)]
    rows = [(f"s{k:02}", h, courses[k % different][h]) for k in range(stations) for h in range(23)
            if different < stations or (k + h) % 11 or stations == 1]      # hours are missing here and there
    found = {r.station_id: r for r in clusters.station_clusters(
        spark.createDataFrame(rows, "station_id string, hour_of_day int, temperature double")).collect()}
    by_hour, own = defaultdict(list), {(s, h): t for s, h, t in rows}
    for (_, h), t in own.items():
        by_hour[h].append(t)
    course = {s: np.array([own.get((s, h), mean(by_hour[h])) for h in range(23)]) for s in found}
    centres = {c: np.mean([course[s] for s, r in found.items() if r.cluster == c], axis=0)
               for c in {r.cluster for r in found.values()}}
    assert len(found) == stations and len(centres) == min(3, different)
    for s, r in found.items():
        far = {c: np.linalg.norm(course[s] - centre) for c, centre in centres.items()}
        assert r.distance == pytest.approx(far[r.cluster], abs=1e-6) and far[r.cluster] <= 1.01 * min(far.values()) + 1e-6


def test_forecasts_use_the_past_only(spark):
    rng = random.Random(1)
    rows = [(s, at(60 * h), 28 + 4 * math.sin(h * math.pi / 12) + rng.gauss(0, 0.5)) for s in ("a", "b")
            for h in range(240) if rng.random() < 0.8] + [("new", at(60 * h), 30.0) for h in range(200, 205)]
    schema, first = "station_id string, hour timestamp, temperature double", at(60 * 168)
    predict = lambda r: forecast.temperature_forecast(spark.createDataFrame(r, schema), first,
                                                      f"{shared_dir(spark)}/test-model-{rng.random()}")
    predicted, errors = predict(rows)
    table = {(r.station_id, r.hour): r.predicted for r in predicted.collect()}
    assert len(table) == sum(h >= first for _, h, _ in rows) and all(map(math.isfinite, table.values()))
    error = errors.first()
    assert error.model <= 1.2 * min(error.training_mean, error.latest_temperature)

    cut = at(60 * 202)
    changed, _ = predict([(s, h, t + 50 * (h >= cut)) for s, h, t in rows])
    for r in changed.collect():
        if r.hour.replace(tzinfo=dt.timezone.utc) <= cut:
            assert r.predicted == pytest.approx(table[r.station_id, r.hour])
    late, none = predict([r for r in rows if r[1] >= first])
    assert late.count() == none.count() == 0


def test_single_heat_stress_readings_are_rejected(spark):
    def reading(station, wbgt, **more):
        return {"station": {"id": station, "name": "Made-up", "townCenter": "Town"}, "wbgt": wbgt, **more}

    def record(time, *readings):
        return {"datetime": time, "item": {"readings": list(readings)}}

    noon, bad = "2024-12-01T12:00:00+08:00", "2024-12-01 12:00"
    old = {"records": [record(noon, reading("S1", "30.1"), reading("S2", 28, heatStress="Low"), reading("S2", "n/a")),
                       record(bad, reading("S1", 1)), record(noon, reading(None, 2)), {"datetime": noon}]}
    new = {"records": [record(noon, reading("S1", 31), reading("S1", "32.5", heatStress="High"))]}
    files = {"1": json.dumps(old), "2": json.dumps(new), "3": '{"records": {}}', "4": '{"records": [1]}', "5": "[]", "6": ""}
    scan = spark.createDataFrame([(f"/x/wbgt/{k}.json", "wbgt", at(int(k)), bytearray(t.encode())) for k, t in files.items()]
                                 + [("/x/psi/7.json", "psi", at(7), bytearray(b"{}"))],
                                 "path string, parameter string, modification_time timestamp, content binary")
    parsed = heat_stress.parsed_files(scan)
    assert {r.path[8]: r.reason for r in parsed.collect()} == {
        "1": None, "2": None, "3": "no list of records", "4": "a record is not an object", "5": "not a JSON object",
        "6": "not valid JSON"}
    readings = heat_stress.candidate_readings(parsed)
    assert sorted(r.reason for r in readings.where("reason is not null").collect()) == [
        "no station", "no valid temperature", "no valid time"]
    series = heat_stress.heat_stress_series(readings).select("station_id", "wbgt", "heat_stress", "town_center")
    assert sorted(map(tuple, series.collect())) == [("S1", 32.5, "High", "Town"), ("S2", 28.0, "Low", "Town")]


def test_outlooks_against_each_days_range(spark):
    day = 24 * 60
    said = [(at(30), at(day), 24.0, 33.0, 60.0, 95.0), (at(600), at(day + 60), 26.0, 35.0, None, 90.0),
            (at(30), at(2 * day), 25.0, 34.0, 55.0, 90.0), (at(30), at(9 * day), 25.0, 34.0, 55.0, 90.0)]
    seen = [(at(day), "a", "temperature", 25.0), (at(2 * day - 1), "b", "temperature", 32.0), (at(day + 5), "b", "humidity", 70.0),
            (at(day + 6), "b", "humidity", math.nan), (at(2 * day), "a", "temperature", 30.0), (at(day + 7), "a", "rainfall", 99.0)]
    found = outlook.outlook_accuracy(
        spark.createDataFrame(said, "timestamp timestamp, forecast_date timestamp, temperature_low double, "
                                    "temperature_high double, humidity_low double, humidity_high double"),
        spark.createDataFrame(seen, MEASURED))
    assert sorted(map(tuple, found.collect())) == [("humidity", 1, 1, 60, 95, 70, 70, 10, 25),
                                                   ("temperature", 1, 2, 25, 34, 25, 32, 1, 2),
                                                   ("temperature", 2, 1, 25, 34, 30, 30, 5, 4)]


def test_collectors_are_merged_reading_by_reading(spark):
    def document(*entries, unit="mm"):
        data = [{"stationId": s, "value": v} for s, v in entries]
        return json.dumps({"stations": [], "readingType": "rain", "readingUnit": unit,
                           "readings": [{"timestamp": "2024-12-01T10:00:00+08:00", "data": data}]})

    files = {"c1/rainfall/20241201_rainfall.json": document(("A", 1), ("B", 2), ("B", "n/a")),
             "c2/rainfall/20241201_rainfall.json": document(("A", 1.5), ("A", "3"), ("C", 0), unit="cm"),
             "c2/rainfall/20241202_rainfall.json": document(("C", 0)), "c3/rainfall/20241201_rainfall.json": "{}",
             "c4/rainfall/latest_rainfall.json": document(("D", 1)), "c4/psi/20241201_psi.json": document(("D", 1))}
    scan = spark.createDataFrame(
        [(f"/x/{p}", *p.split("/")[1:], at(k), bytearray(t.encode())) for k, (p, t) in enumerate(files.items())],
        "path string, parameter string, file_name string, modification_time timestamp, content binary")
    registry = spark.createDataFrame([("rainfall", "readings", "reading", "station_readings", True)],
                                     "parameter string, list_key string, data_type string, schema_name string, default_feed boolean")
    checked = collectors.checked_station_files(scan, registry)
    assert [r.path for r in checked.where("not accepted").collect()] == ["/x/c3/rainfall/20241201_rainfall.json"]
    readings = collectors.collector_readings(checked)
    assert [r.reason for r in readings.where("reason is not null").collect()] == ["no valid value"]
    found = collectors.merge_collectors(readings).drop("timestamp", "parameter", "event_date")
    assert sorted(map(tuple, found.collect())) == [("A", 3, "cm", 2, True), ("B", 2, "mm", 1, False), ("C", 0, "mm", 1, False)]
