"""Grid, pending days and status upserts."""

import datetime as dt

from weatherlake.operators import ledgers

D = dt.date
REG = ("parameter string, endpoint string, list_key string, data_type string, "
       "schema_name string, default_feed boolean")


def registry(spark):
    return spark.createDataFrame([
        ("temperature", "/t", "readings", "reading", "station_readings", True),
        ("psi", "/p", "items", "reading", "psi", True),
        ("wbgt", "/w", "records", None, "open_records", False)], REG)


def test_request_grid(spark):
    reg = registry(spark)
    grid = ledgers.request_grid(spark, reg, D(2024, 12, 1), D(2024, 12, 3),
                                ["psi", "psi", "wet-bulb", "Temperature", "wbgt"])
    assert sorted((r.parameter, r.source_date.day) for r in grid.collect()) == [
        ("psi", 1), ("psi", 2), ("psi", 3), ("wbgt", 1), ("wbgt", 2), ("wbgt", 3)]
    unknown = sorted(r.parameter for r in ledgers.unknown_feeds(spark, reg, ["wet-bulb", "Temperature", "psi"]).collect())
    assert unknown == ["Temperature", "wet-bulb"]
    assert ledgers.request_grid(spark, reg, D(2024, 12, 3), D(2024, 12, 1)).count() == 0
    assert ledgers.request_grid(spark, reg, D(2024, 12, 1), D(2024, 12, 1)).count() == 2


def test_pending_dates_and_statuses(spark):
    status = spark.createDataFrame([
        (D(2024, 12, 1), ["psi"], dt.datetime(2024, 12, 2), dt.datetime(2024, 12, 2), "completed"),
        (D(2024, 12, 2), [], dt.datetime(2024, 12, 3), None, "started"),
        (D(2024, 12, 3), [], dt.datetime(2024, 12, 4), None, "Completed"),
    ], "status_date date, parameters array<string>, started_at timestamp, completed_at timestamp, status string")
    pending = sorted(r.status_date.day for r in ledgers.pending_dates(spark, status, D(2024, 12, 1), D(2024, 12, 4)).collect())
    assert pending == [2, 3, 4]
    assert ledgers.pending_dates(spark, status, D(2024, 12, 4), D(2024, 12, 1)).count() == 0
    days = spark.createDataFrame([(D(2024, 12, 2),), (D(2024, 12, 4),)], "status_date date")
    params = spark.createDataFrame([(D(2024, 12, 2), ["psi", "temperature"])], "source_date date, parameters array<string>")
    bad = spark.createDataFrame([(D(2024, 12, 4),)], "source_date date")
    done = ledgers.day_statuses(days, params, bad, dt.datetime(2024, 12, 9, 2), dt.datetime(2024, 12, 9, 3))
    out = {r.status_date.day: r for r in ledgers.upsert_statuses(status, done).collect()}
    assert out[2].status == "completed" and out[2].parameters == ["psi", "temperature"]
    assert out[4].status == "failed" and out[4].parameters == []
    assert out[1].status == "completed" and out[1].started_at == dt.datetime(2024, 12, 2)
