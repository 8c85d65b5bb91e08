"""The page walk: hand-made chains and a brute-force walk over the pages table."""

import datetime as dt
import json

import pytest

from weatherlake.sources import pages as P

REGISTRY = [("pm25", "/pm25", "items", "reading", "pm25", True),
            ("rainfall", "/rainfall", "readings", "reading", "station_readings", True)]
REG_SCHEMA = ("parameter string, endpoint string, list_key string, data_type string, "
              "schema_name string, default_feed boolean")
PAGE_SCHEMA = ("page_id bigint, request_id bigint, parameter string, source_date date, page_no int, "
               "request_token string, fetched_at timestamp, http_status int, body string")


def body(items, token, extra=None):
    data = {"items": items, "paginationToken": token, **(extra or {})}
    return json.dumps({"code": 0, "errorMsg": None, "data": data})


def pages_df(spark, chains):
    rows, pid = [], 0
    t0 = dt.datetime(2024, 12, 1, 1)
    for rid, chain in chains.items():
        for no, (status, text) in enumerate(chain, start=1):
            pid += 1
            rows.append((pid, rid, "pm25", dt.date(2024, 12, 1), no, None,
                         t0 + dt.timedelta(minutes=pid), status, text))
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_walk_cases(spark):
    reg = spark.createDataFrame(REGISTRY, REG_SCHEMA)
    chains = {
        1: [(200, body([{"timestamp": "2024-12-01T01:00:00+08:00"}], "A", {"meta": 1})),
            (200, body([{"timestamp": "2024-12-01T02:00:00+08:00"}], "B")),
            (200, body([{"timestamp": "2024-12-01T03:00:00+08:00"}], "A"))],
        2: [(200, body([1], "A")), (500, None)],
        3: [(200, body([1], "A"))],
        4: [(200, json.dumps({"code": 0, "data": {"records": []}}))],
        5: [(200, body([1], "A")), (200, '{"code": 0, "data": {"items": [')],
        6: [(200, body([1, 2], None))],
    }
    status = {r.request_id: r for r in P.request_status(pages_df(spark, chains), reg).collect()}
    assert [(status[i].pages_taken, status[i].stop_reason, status[i].complete) for i in range(1, 7)] == [
        (2, "token_repeat", True), (1, "error", False), (1, "missing_page", False),
        (0, "missing_list", False), (1, "bad_body", False), (1, "end", True)]
    merged = {r.request_id: r for r in P.merge_pages(pages_df(spark, chains), reg).collect()}
    doc = json.loads(merged[1].document)
    assert doc == {"items": [{"timestamp": "2024-12-01T01:00:00+08:00"},
                             {"timestamp": "2024-12-01T02:00:00+08:00"}], "meta": 1}
    assert merged[4].document is None and merged[4].pages == 0
    summary = {r.request_id: r for r in P.page_summary(pages_df(spark, chains), reg).collect()}
    assert summary[1].items == 2 and summary[1].distinct_tokens == 2
    assert summary[1].last_item_time == dt.datetime(2024, 11, 30, 18)
    assert summary[4].items == 0 and summary[4].first_item_time is None


def brute_force_walk(rows, list_key):
    """Follow a request's pages one by one, as a client would."""
    by_no = {}
    for r in sorted(rows, key=lambda r: r["page_id"]):
        by_no.setdefault(r["page_no"], r)
    seen, taken, no = set(), 0, 1
    while True:
        page = by_no.get(no)
        if page is None:
            return taken, "missing_page"
        if page["http_status"] != 200 or page["body"] is None:
            return taken, "error"
        try:
            parsed = json.loads(page["body"])
        except ValueError:
            return taken, "bad_body"
        if not isinstance(parsed, dict):
            return taken, "bad_body"
        if parsed.get("code") != 0:
            return taken, "error"
        data = parsed.get("data")
        if not isinstance(data, dict) or not isinstance(data.get(list_key), list):
            return taken, "missing_list"
        token = data.get("paginationToken")
        if token is not None and token in seen:
            return taken, "token_repeat"
        taken += 1
        if token is None:
            return taken, "end"
        seen.add(token)
        no += 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_walk_matches_brute_force(spark, data_dir, folder):
    pages = spark.read.parquet(str(data_dir / folder / "api_pages.parquet"))
    reg = spark.read.parquet(str(data_dir / folder / "feed_registry.parquet"))
    keys = {r.parameter: r.list_key for r in reg.collect()}
    by_request = {}
    for r in pages.collect():
        by_request.setdefault(r.request_id, []).append(r.asDict())
    expected = {rid: brute_force_walk(rows, keys[rows[0]["parameter"]])
                for rid, rows in by_request.items()}
    got = {r.request_id: (r.pages_taken, r.stop_reason)
           for r in P.request_status(pages, reg).collect()}
    assert got == expected
