"""The remote feed API as a Spark data source.

``fetch_pages`` reads the pages of (feed, day) requests through the data source
``feed_api``.  Each request is a partition of its own: a task asks for the first
page, then for the one that ``data.paginationToken`` names, and so on.  Requests
run side by side, and a lost executor repeats only its own.  A page that fails
for good ends its request and is kept with its status, so the page walk
(``weatherlake.sources.pages``) sees that the fetch is incomplete.

A base URL that is not http(s) names a folder of recorded answers, one file per
page at ``recorded_path``, which replays an API without a network.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = ("parameter string, source_date date, page_no int, request_token string, "
               "fetched_at timestamp, http_status int, body string")
ATTEMPTS = 4                       # how often a page is asked for while the server is busy or unreachable
BUSY = (429, 500, 502, 503, 504)
UNREACHABLE = 599                  # status of a page for which no answer arrived

Answer = tuple[int, str | None]


def recorded_path(endpoint: str, day: str, token: str | None) -> str:
    """Where a recording keeps the answer to a request; tokens may hold any character, so their hash is used."""
    name = "first" if token is None else hashlib.sha256(token.encode()).hexdigest()
    return f"{endpoint.strip('/')}/{day}/{name}.json"


def _recorded(base: str, endpoint: str, day: str, token: str | None) -> Answer:
    from pyarrow import fs
    store, root = fs.FileSystem.from_uri(base)
    try:
        with store.open_input_stream(f"{root}/{recorded_path(endpoint, day, token)}") as file:
            return 200, file.read().decode()
    except FileNotFoundError:
        return 404, None


def _asked(base: str, endpoint: str, day: str, token: str | None) -> Answer:
    params = {"date": day} | ({"paginationToken": token} if token is not None else {})
    try:
        with urllib.request.urlopen(f"{base}{endpoint}?{urllib.parse.urlencode(params)}", timeout=30) as answer:
            return answer.status, answer.read().decode()
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, UnicodeDecodeError):
        return UNREACHABLE, None


def ask(base: str, endpoint: str, day: str, token: str | None) -> Answer:
    """(status, body) of a page; asks again, after longer and longer waits, while the server is busy."""
    if not base.startswith(("http://", "https://")):
        return _recorded(base, endpoint, day, token)
    for attempt in range(ATTEMPTS):
        status, body = _asked(base, endpoint, day, token)
        if status not in (*BUSY, UNREACHABLE):
            break
        if attempt < ATTEMPTS - 1:
            time.sleep(2 ** attempt)
    return status, body


def _next_token(body: str | None) -> str | None:
    try:
        return json.loads(body)["data"].get("paginationToken")
    except (TypeError, ValueError, KeyError, AttributeError):
        return None


class FeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.base = options["url"].rstrip("/")
        self.requests = json.loads(options["requests"])

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(request) for request in self.requests] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        if partition.value is None:
            return
        parameter, day, endpoint = partition.value
        token, seen, page_no = None, set(), 1
        while True:
            status, body = ask(self.base, endpoint, day, token)
            yield (parameter, dt.date.fromisoformat(day), page_no, token,
                   dt.datetime.now(dt.timezone.utc), status, body)
            token = _next_token(body) if status == 200 else None
            if not token or token in seen:
                return
            seen.add(token)
            page_no += 1


class FeedApi(DataSource):
    """Options: ``url`` of the API and ``requests``, a JSON list of [feed, day, endpoint]."""

    @classmethod
    def name(cls) -> str:
        return "feed_api"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return FeedReader(self.options)


def fetch_pages(requests: DataFrame, base_url: str, run_ts: dt.datetime, at_once: int | None = None) -> DataFrame:
    """The pages of every request (``parameter``, ``source_date``, ``endpoint``), as rows of the page log.

    ``run_ts`` makes the request ids, so fetching a day again in a later run is a
    new request.  ``at_once`` limits how many requests run side by side, by default
    to the number of cores.  The requests pass through the driver: there is one
    per feed and calendar day.
    Every evaluation of the result asks the API again, so store it first.
    """
    spark = requests.sparkSession
    spark.dataSource.register(FeedApi)
    asked = [[r.parameter, str(r.source_date), r.endpoint]
             for r in requests.select("parameter", "source_date", "endpoint").distinct().collect()]
    pages = spark.read.format("feed_api").options(url=base_url, requests=json.dumps(asked)).load()
    pages = pages.coalesce(at_once or spark.sparkContext.defaultParallelism)
    return (pages.withColumn("request_id", F.xxhash64("parameter", "source_date", F.lit(run_ts)))
            .withColumn("page_id", F.xxhash64("request_id", "page_no"))
            .select("page_id", "request_id", "parameter", "source_date", "page_no", "request_token",
                    "fetched_at", "http_status", "body"))
