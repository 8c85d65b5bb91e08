"""Large documents are put together, checked and compared no more often than needed; rows are made up."""

import datetime as dt
import json
import re

from weatherlake.operators.documents import current_documents
from weatherlake.plans.download import landing_documents

DAY = dt.date(2024, 12, 1)


def _plan(df) -> list[str]:
    return df._jdf.queryExecution().optimizedPlan().toString().splitlines()


def test_each_landed_document_is_checked_once(spark):
    registry = spark.createDataFrame(
        [("uv", "uv", "records", "uv_index", "uv", True)],
        "parameter string, endpoint string, list_key string, schema_name string, data_type string, default_feed boolean")

    def page(request, number, records, token=None, **data):
        body = {"code": 0, "data": {"records": records, "paginationToken": token} | data}
        return (10 * request + number, request, "uv", DAY, number, dt.datetime(2024, 12, 2, request), 200, json.dumps(body))
    pages = spark.createDataFrame(
        [page(1, 1, [{"a": 1}]), page(2, 1, [{"a": 'x"'}], "t", more=[1.5]), page(2, 2, []), page(3, 1, [3]), page(4, 1, [{}], "t")],
        "page_id bigint, request_id bigint, parameter string, source_date date, page_no int, fetched_at timestamp, "
        "http_status int, body string")
    landed = landing_documents(pages, registry)
    assert "".join(_plan(landed)).count("parseJson") == 1
    row, = landed.collect()     # the third fetch does not fit the feed, the fourth broke off
    assert row.request_id == 2 and json.loads(row.content) == {"records": [{"a": 'x"'}], "paginationToken": None}


def test_only_versions_of_one_time_are_compared(spark):
    at = lambda hour: dt.datetime(2024, 12, 1, hour)
    rows = [(at(0), "s", "rain", "z", None, DAY), (at(0), "s", "rain", "b", at(1), DAY), (at(0), "s", "rain", "a", at(2), DAY),
            (at(1), "s", "rain", "c", at(3), DAY), (at(1), "s", "rain", "d", at(3), DAY), (at(2), "s", "rain", "e", None, DAY)]
    found = current_documents(spark.createDataFrame(
        rows, "data_timestamp timestamp, data_type string, parameter string, validated_data string, "
              "ingestion_timestamp timestamp, source_date date"))
    assert sorted(r.validated_data for r in found.collect()) == ["a", "d", "e"]
    plan = _plan(found)
    compared = [k for k, line in enumerate(plan) if "Aggregate" in line and "validated_data" in line]
    assert compared and all(any(re.search(r"versions(#\d+L?)? > 1", line) for line in plan[k:]) for k in compared)
