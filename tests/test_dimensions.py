"""Dimensions kept up to date from changed days against a full rebuild."""

import datetime as dt
import json

from weatherlake.lake import Lake
from weatherlake.operators import dimensions, documents
from weatherlake.plans import transform

from compare import assert_same, spark_rows

D1, D2, D3 = (dt.date(2024, 12, d) for d in (1, 2, 3))
RAW = ("data_timestamp timestamp, data_type string, parameter string, validated_data string, "
       "ingestion_timestamp timestamp, source_date date")


def at(day, hour=0):
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=dt.timezone.utc)


def document(day, names, ingested=None, key_day=None):
    """A made-up rainfall document that lists stations by id and name."""
    stations = [{"id": i, "device_id": i, "name": n, "location": {"latitude": 1, "longitude": 2}}
                for i, n in names.items()]
    return (at(key_day or day), "reading", "rainfall", json.dumps({"stations": stations, "readings": []}),
            ingested or at(day, 1), day)


def names(lake):
    return {r.station_id: r.name for r in lake.read("stations").collect()}


def run(lake, now):
    transform.transform_dates(lake, D1, D3, now, now)
    current = documents.current_documents(lake.read("raw_documents"))
    assert_same(spark_rows(lake.read("stations")), spark_rows(dimensions.stations(current)))


def test_replaced_and_withdrawn_attributes(spark):
    lake = Lake.scratch(spark, label="test-dimensions")
    lake.write(spark.createDataFrame([], transform.STATUS_SCHEMA), "transform_status")
    lake.write(spark.createDataFrame([document(D1, {"a": "old", "b": "old"}), document(D2, {"a": "new"})], RAW),
               "raw_documents")
    run(lake, at(D3, 2))
    assert names(lake) == {"a": "new", "b": "old"}
    # a later version of the second day no longer lists the station, so the first day's name is back
    lake.append(spark.createDataFrame([document(D2, {"c": "late"}, at(D3, 3))], RAW), "raw_documents")
    run(lake, at(D3, 4))
    assert names(lake) == {"a": "old", "b": "old", "c": "late"}
    # the first day's document moves to another source day
    lake.append(spark.createDataFrame([document(D3, {"b": "moved"}, at(D3, 5), key_day=D1)], RAW), "raw_documents")
    run(lake, at(D3, 6))
    assert names(lake) == {"b": "moved", "c": "late"}


def test_a_run_reads_documents_of_changed_days_only(spark, data_dir, monkeypatch):
    lake = Lake.scratch(spark, seed=str(data_dir / "sf0.001"), label="test-changed")
    later = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)    # after any document was ingested
    transform.full_refresh_rebuild(lake, later, later)
    read, plain = [], documents.documents_of_days
    monkeypatch.setattr(documents, "documents_of_days", lambda raw, days: read.append(days) or plain(raw, days))
    late = lake.read("raw_documents").where("parameter = 'rainfall' and source_date = '2024-12-02'").limit(1)
    lake.append(late.withColumn("ingestion_timestamp", late.ingestion_timestamp + dt.timedelta(30)).checkpoint(),
                "raw_documents")
    first, last = dt.date(2024, 11, 25), dt.date(2024, 12, 8)
    done = lake.read("transform_status").where("status = 'failed'").select("status_date").collect()
    transform.transform_dates(lake, first, last, later, later)
    assert {*read[-1]} <= {D2, *(r[0] for r in done), *documents.days_sharing_keys(lake.read("raw_documents"), [D2])}
