"""Faulty readings, area temperatures, air quality, storms and retention against plain calculations on made-up rows."""

import datetime as dt
import math
import random
from collections import defaultdict
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from weatherlake.analysis import areas, cleaning, storms
from weatherlake.analysis.places import distance_km
from weatherlake.lake import Lake
from weatherlake.plans import retention

ROWS = "measurement_id bigint, timestamp timestamp, station_id string, parameter string, value double"
PLACED = "station_id string, latitude double, longitude double"
NAMED = "name string, latitude double, longitude double"
START = dt.datetime(2024, 11, 30, tzinfo=dt.timezone.utc)


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def _faults(rows):
    ranges = {"humidity": (0, 100), "rainfall": (0, math.inf), "wind-speed": (0, math.inf), "wind-direction": (0, 360)}
    wrong = lambda p, v: not math.isfinite(v) or not ranges.get(p, (-math.inf,))[0] <= v <= ranges.get(p, (0, math.inf))[1]
    found = {r[0]: "impossible" for r in rows if wrong(r[3], r[4])}
    good, series, hours = [r for r in rows if r[0] not in found], defaultdict(list), defaultdict(list)
    for r in sorted(good, key=lambda r: (r[1], r[0])):
        series[r[2], r[3]].append(r)
        hours[r[3], (r[1].hour + 8) % 24].append(r[4])
    for (_, feed), listed in series.items():
        runs = []
        for r in listed:
            if runs and runs[-1][-1][4] == r[4]:
                runs[-1].append(r)
            else:
                runs.append([r])
        for run in runs:
            if feed in ("temperature", "humidity") and len(run) > 2 and run[-1][1] - run[0][1] >= dt.timedelta(hours=12):
                found |= {r[0]: "stuck" for r in run}
    for r in good:
        values = hours[r[3], (r[1].hour + 8) % 24]
        usual = median(values)
        deviation = median(abs(v - usual) for v in values)
        if r[3] in ("temperature", "humidity", "wind-speed") and deviation and abs(r[4] - usual) > 10 * deviation + 0.001:
            found.setdefault(r[0], "outlier")
    return found


def test_faults_match_a_plain_search(spark):
    rng = random.Random(4)
    rows = []
    for station in "abc":
        for feed in ("temperature", "humidity", "wind-speed", "rainfall", "wind-direction", "pm25"):
            value = 20.0
            for minute in range(0, 6 * 1440, 180):
                value = value if rng.random() < 0.8 else float(rng.randrange(18, 24))
                odd = rng.random()
                shown = rng.choice([math.nan, -1.0, 101.0, 361.0, math.inf, 300.0]) if odd < 0.04 else value
                rows.append((len(rows), at(minute), station, feed, shown))
    rows += [(len(rows) + k, at(0), "d", "temperature", 5.0) for k in range(3)]
    found = cleaning.with_faults(spark.createDataFrame(rows + rows[:1], ROWS)).collect()
    wanted = _faults(rows)
    assert set(wanted.values()) == {"impossible", "stuck", "outlier"} and len(found) == len(rows) + 1
    assert {r.measurement_id: r.fault for r in found} == {r[0]: wanted.get(r[0]) for r in rows}


def test_areas_take_the_temperature_around_them(spark):
    stations = [("a", 1.30, 103.8), ("b", 1.40, 103.9), ("lost", None, 103.9)]
    places = [("At a", 1.30, 103.8), ("Between", 1.35, 103.84), ("Nowhere", None, None)]
    heat = [("a", at(0), 30.0), ("b", at(0), 26.0), ("lost", at(0), 99.0), ("b", at(60), 27.3), ("a", at(120), None)]
    found = {(r.area, r.hour.replace(tzinfo=dt.timezone.utc)): r for r in areas.area_temperatures(
        spark.createDataFrame(heat, "station_id string, hour timestamp, temperature double"),
        spark.createDataFrame(stations, PLACED), spark.createDataFrame(places, NAMED)).collect()}
    assert set(found) == {(a, at(m)) for a in ("At a", "Between") for m in (0, 60)}
    for name, *place in places[:2]:
        km = [float(distance_km(*place, *s[1:])) for s in stations[:2]]
        weights = [max(d, 0.1) ** -2 for d in km]
        row = found[name, at(0)]
        assert row.temperature == pytest.approx(np.average([30, 26], weights=weights))
        assert (row.stations, row.nearest_km) == (2, pytest.approx(min(km)))
        assert found[name, at(60)].temperature == found[name, at(60)].overall_temperature == 27.3
    assert found["At a", at(0)].overall_temperature == pytest.approx(mean(found[a, at(0)].temperature for a in ("At a", "Between")))


def test_air_quality_goes_with_the_weather_of_its_region(spark):
    rng = random.Random(2)
    air = [(k, at(60 * k + 5 * j), "west", "pm25", 10.0 + k + j) for k in range(8) for j in range(2)]
    air += [(90, at(0), "east", "pm25", 5.0), (91, at(60), "east", "pm25", 5.0), (92, at(0), "national", "pm25", 7.0)]
    hours = [(s, at(60 * k), 25 + rng.random(), None, 0.2 * k, 3.0) for s in ("w1", "w2", "e1") for k in range(10)]
    found = {(r.region, r.factor): r for r in areas.air_quality_drivers(
        spark.createDataFrame(air, ROWS), spark.createDataFrame(
            hours, "station_id string, hour timestamp, temperature double, humidity double, rainfall double, wind_speed double"),
        spark.createDataFrame([("w1", 1.3, 103.7), ("w2", 1.31, 103.7), ("e1", 1.3, 103.95)], PLACED),
        spark.createDataFrame([("west", 1.3, 103.7), ("east", 1.3, 103.94), ("national", 0.0, 0.0)],
                              "region_id string, latitude double, longitude double")).collect()}
    assert set(found) == {(r, f) for r in ("west", "east") for f in ("temperature", "rainfall", "wind_speed")}
    heat = [mean(h[2] for h in hours if h[0][0] == "w" and h[1] == at(60 * k)) for k in range(8)]
    west = found["west", "temperature"]
    assert (west.hours, west.pm25, west.factor_mean) == (8, pytest.approx(14), pytest.approx(mean(heat)))
    assert west.correlation == pytest.approx(np.corrcoef(range(8), heat)[0, 1])
    assert found["west", "rainfall"].correlation == pytest.approx(1)
    assert found["west", "wind_speed"].correlation is None and found["east", "rainfall"].correlation is None


@pytest.mark.parametrize("seed", [1, 2])
def test_storms_match_following_every_link(spark, seed):
    rng = random.Random(seed)
    gauges = {f"g{k}": (1.3 + rng.random() / 3, 103.7 + rng.random() / 3) for k in range(12)}
    rows = [(k, at(rng.randrange(0, 2400, 10)), rng.choice(list(gauges)), "rainfall", rng.choice([0.5, 1.0, 2.5])) for k in range(90)]
    rows += [rows[0], (91, at(3), "g1", "rainfall", 0.0), (92, at(3), "away", "rainfall", 9.0), (93, at(3), "g1", "humidity", 9.0)]
    found = storms.storms(spark.createDataFrame(rows, ROWS), spark.createDataFrame(
        [(g, *p) for g, p in gauges.items()] + [("away", None, None)], PLACED)).collect()
    wet, left, wanted = rows[:91], set(range(91)), {}
    while left:
        storm, edge = set(), [left.pop()]
        while edge:
            a = edge.pop()
            storm.add(a)
            near = {b for b in left if abs(wet[a][1] - wet[b][1]) <= dt.timedelta(minutes=30)
                    and distance_km(*gauges[wet[a][2]], *gauges[wet[b][2]]) <= 10}
            left -= near
            edge += near
        part = [wet[k] for k in storm]
        wanted[min((r[1], r[2]) for r in part)] = (max(r[1] for r in part), len({r[2] for r in part}), len(part),
                                                   sum(r[4] for r in part), max(r[4] for r in part))
    utc = lambda t: t.replace(tzinfo=dt.timezone.utc)
    assert {(utc(r[0]), r[1]): (utc(r[2]), *r[3:]) for r in found} == wanted and len(found) == len(wanted) > 5


def _stored(spark, rows):
    return spark.createDataFrame(rows, ROWS).withColumn("event_date", F.to_date("timestamp"))


def test_retirement_survives_stops_and_late_rows(spark, monkeypatch):
    rows = [(k, at(600 * k), "ab"[k % 2], "temperature", math.nan if k == 3 else float(k)) for k in range(12)]
    late, keep_from = [(50, at(5), "a", "temperature", -4.0), (51, at(7), "new", "humidity", math.inf)], dt.date(2024, 12, 3)
    lake, at_once = Lake.scratch(spark, label="stops"), Lake.scratch(spark, label="at-once")
    lake.write(_stored(spark, rows + rows[:1]), "measured")
    at_once.write(_stored(spark, rows + rows[:1] + late), "measured")
    wanted = set(map(tuple, retention.retire_measurements(at_once, "measured", keep_from).collect()))

    for step in ("replace_partitions", "append"):       # stops before the table is changed, then before the last note
        real = getattr(Lake, step)

        def stopping(self, df, name, *rest):
            if name != retention.HISTORY:
                raise RuntimeError("stopped")
            return real(self, df, name, *rest)

        monkeypatch.setattr(Lake, step, stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            retention.retire_measurements(lake, "measured", keep_from)
        monkeypatch.undo()
    lake.append(_stored(spark, late), "measured")
    for _ in range(2):
        found = retention.retire_measurements(lake, "measured", keep_from).collect()
        assert set(map(tuple, found)) == wanted and len(found) == len(wanted)
        kept = lake.read("measured")
        assert sorted(r.measurement_id for r in kept.collect()) == [r[0] for r in rows if r[1].date() >= keep_from]
