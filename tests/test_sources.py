"""Fetching from a recorded API, and the per-file document writer."""

import datetime as dt
import json
import os
import tempfile
from pathlib import Path

import pytest

from weatherlake.lake import Lake
from weatherlake.plans.download import download_period, remote_api
from weatherlake.sources import api
from weatherlake.sources.api import fetch_pages, recorded_path
from weatherlake.sources.files import write_documents, written_count
from weatherlake.sources.landing import read_landing_folder
from weatherlake.sources.pages import request_status


DAY, RUN = dt.date(2024, 12, 1), dt.datetime(2024, 12, 2, tzinfo=dt.timezone.utc)
STATION = {"id": "S1", "deviceId": "S1", "name": "Made-up gauge", "location": {"latitude": 1.3, "longitude": 103.8}}


def reading(minute, value):
    return {"timestamp": f"2024-12-01T10:{minute}:00+08:00", "data": [{"stationId": "S1", "value": value}]}


def record(root, endpoint, token, readings, following=None, code=0):
    """Record a made-up answer of the API."""
    page = {"stations": [STATION], "readingType": "rain", "readingUnit": "mm", "readings": readings,
            "paginationToken": following}
    path = Path(root, recorded_path(endpoint, str(DAY), token))
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(json.dumps({"code": code, "errorMsg": None, "data": page}))


@pytest.fixture()
def lake(spark):
    lake = Lake.scratch(spark, label="test-api")
    feeds = [(f, f"/feeds/{f}", "readings", "reading", "station_readings", True)
             for f in ("rainfall", "humidity", "temperature")]
    lake.write(spark.createDataFrame(feeds, "parameter string, endpoint string, list_key string, data_type string, "
                                            "schema_name string, default_feed boolean"), "feed_registry")
    lake.write(spark.createDataFrame([], "parameter string, source_date date, downloaded_at timestamp"),
               "download_ledger")
    return lake


def test_a_request_becomes_a_landed_file_and_a_ledger_row(spark, lake, tmp_path):
    record(tmp_path, "/feeds/rainfall", None, [reading(10, 0.2)], "t/1")
    record(tmp_path, "/feeds/rainfall", "t/1", [reading(20, 0.4)], "t2")
    record(tmp_path, "/feeds/rainfall", "t2", [reading(30, 0)])
    record(tmp_path, "/feeds/humidity", None, [reading(10, 80)], "lost")    # its next page can't be had
    fetch = remote_api(lake, tmp_path.as_uri(), RUN)
    landed, counts = download_period(lake, DAY, DAY, None, False, RUN, fetch)
    assert counts == {"new": 1, "skipped": 0, "failed": 2, "unknown_feeds": 0}
    assert [(r.parameter, r.source_date) for r in lake.read("download_ledger").collect()] == [("rainfall", DAY)]
    files = read_landing_folder(spark, f"{lake.root}/landing").collect()
    assert [f.path.rsplit("/", 1)[1] for f in files] == ["20241201_rainfall.json"]
    assert [r["data"][0]["value"] for r in json.loads(files[0].content)["readings"]] == [0.2, 0.4, 0]
    assert lake.read("api_pages").count() == 6

    # the next run asks for what is pending only, and adds to the log
    record(tmp_path, "/feeds/humidity", "lost", [reading(20, 81)])
    _, counts = download_period(lake, DAY, DAY, None, False, RUN + dt.timedelta(1),
                                remote_api(lake, tmp_path.as_uri(), RUN + dt.timedelta(1)))
    assert counts == {"new": 1, "skipped": 1, "failed": 1, "unknown_feeds": 0}
    assert lake.read("api_pages").count() == 9


@pytest.mark.parametrize("code", ["0", 0.4, False, None, 1])
def test_only_the_number_zero_is_a_good_code(spark, lake, tmp_path, code):
    record(tmp_path, "/feeds/rainfall", None, [reading(10, 0.2)], code=code)
    requests = spark.createDataFrame([("rainfall", DAY, "/feeds/rainfall")],
                                     "parameter string, source_date date, endpoint string")
    pages = fetch_pages(requests, tmp_path.as_uri(), RUN)
    assert request_status(pages, lake.read("feed_registry")).first().stop_reason == "error"
    assert fetch_pages(requests.limit(0), tmp_path.as_uri(), RUN).count() == 0


def test_a_busy_server_is_asked_again(monkeypatch):
    answers = [(503, None), (api.UNREACHABLE, None), (200, "{}")]
    monkeypatch.setattr(api, "_asked", lambda *_: answers.pop(0))
    monkeypatch.setattr(api.time, "sleep", lambda _: None)
    assert api.ask("https://api.example.invalid", "/rainfall", "2024-12-01", None) == (200, "{}")


def test_write_documents(spark):
    root = tempfile.mkdtemp(prefix="landing-test-")
    docs = spark.createDataFrame([("psi/20241201_psi.json", '{"a": 1}'),
                                  ("pm25/20241201_pm25.json", '{"b": "é"}')],
                                 "path string, content string")
    assert written_count(write_documents(docs, root)) == 2
    with open(os.path.join(root, "pm25", "20241201_pm25.json"), encoding="utf-8") as f:
        assert json.load(f) == {"b": "é"}
    # writing again replaces the file
    assert written_count(write_documents(docs.limit(1), root)) == 1
