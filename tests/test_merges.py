"""Keyed merges: upsert laws, newest-day merges and surrogate ids."""

import datetime as dt

from weatherlake.operators import facts

D = dt.date
T = dt.datetime(2024, 12, 1, 1)
STORED = ("measurement_id bigint, timestamp timestamp, station_id string, parameter string, "
          "value double, units string, source_date date, event_date date")
SOURCE = ("timestamp timestamp, station_id string, parameter string, value double, units string, "
          "source_date date, event_date date")


def test_keyed_upsert_laws(spark):
    stored = spark.createDataFrame([
        (1, T, "S1", "temperature", 20.0, "degC", D(2024, 12, 1), D(2024, 12, 1)),
        (2, T, "S2", "temperature", 21.0, "deg C", D(2024, 12, 3), D(2024, 12, 1)),
        (3, T, "S3", "temperature", 22.0, "deg C", D(2024, 12, 1), D(2024, 12, 1)),
    ], STORED)
    source = spark.createDataFrame([
        (T, "S1", "temperature", 30.0, "deg C", D(2024, 12, 2), D(2024, 12, 1)),
        (T, "S2", "temperature", 31.0, "deg C", D(2024, 12, 2), D(2024, 12, 1)),
        (T, "S4", "temperature", 33.0, "deg C", D(2024, 12, 2), D(2024, 12, 1)),
        (T, "S4", "temperature", 34.0, "deg C", D(2024, 12, 4), D(2024, 12, 1)),
    ], SOURCE)
    out = {r.station_id: r for r in facts.keyed_upsert(stored, source).collect()}
    assert (out["S1"].value, out["S1"].units, out["S1"].measurement_id) == (30.0, "degC", 1)
    assert out["S1"].source_date == D(2024, 12, 2)
    assert (out["S2"].value, out["S2"].source_date) == (21.0, D(2024, 12, 3))
    assert out["S3"].value == 22.0
    assert out["S4"].value == 34.0 and out["S4"].measurement_id not in (1, 2, 3)
    again = facts.keyed_upsert(facts.keyed_upsert(stored, source), source).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, out.values()))


def test_merge_newest_units_first_and_null_keys(spark):
    rows = spark.createDataFrame([
        (T, "S1", "rainfall", 1.0, "mm", D(2024, 12, 1), D(2024, 12, 1)),
        (T, "S1", "rainfall", 2.0, "millimetre", D(2024, 12, 2), D(2024, 12, 1)),
        (None, "S1", "rainfall", 3.0, "mm", D(2024, 12, 2), None),
        (None, "S1", "rainfall", 3.0, "mm", D(2024, 12, 2), None),
    ], SOURCE)
    out = facts.merge_newest(rows, "weather_measurements").collect()
    keyed = [r for r in out if r.timestamp is not None]
    assert len(keyed) == 1 and keyed[0].value == 2.0 and keyed[0].units == "mm"
    assert len([r for r in out if r.timestamp is None]) == 2


def test_surrogate_ids_stable_and_distinct(spark):
    a = spark.createDataFrame([(T, "S1", "rainfall", 1.0, "mm", D(2024, 12, 1), D(2024, 12, 1)),
                               (T, "S2", "rainfall", 1.0, "mm", D(2024, 12, 1), D(2024, 12, 1))], SOURCE)
    b = spark.createDataFrame([(T, "S1", "rainfall", 9.0, "x", D(2024, 12, 5), D(2024, 12, 1))], SOURCE)
    ids_a = {r.station_id: r.measurement_id for r in facts.surrogate_keys(a).collect()}
    ids_b = {r.station_id: r.measurement_id for r in facts.surrogate_keys(b).collect()}
    assert ids_a["S1"] == ids_b["S1"] and ids_a["S1"] != ids_a["S2"]
