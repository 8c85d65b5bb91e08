"""API pages -> one document per fetch request.

A fetch of one (feed, day) returns pages chained by ``data.paginationToken``.
The walk takes pages 1, 2, ... while each is usable, stopping before an error
page, a body that is not a JSON object, a page without the feed's list, a page
that brings back a token already seen, or a page number that was never logged.

The walk is computed with grouped aggregates (first bad page, first last page,
first gap), not by ordering each request's pages in one task, so a request
with very many pages is pre-reduced on the map side like any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from weatherlake.feeds import registry_lookup
from weatherlake.functions.docspec import NUMERIC_TYPES, is_object
from weatherlake.functions.json_values import iso_instant, whole_json

_LIST_KEYS = ["readings", "items", "records"]


def _list_of(v: Column, list_key: Column) -> Column:
    branch = None
    for key in _LIST_KEYS:
        value = F.try_variant_get(v, f"$.data.{key}", "array<variant>")
        branch = F.when(list_key == key, value) if branch is None else branch.when(list_key == key, value)
    return branch


def _item_time(item: Column, schema_name: Column) -> Column:
    ts = F.when(schema_name == "open_records", F.try_variant_get(item, "$.datetime", "string")) \
          .otherwise(F.try_variant_get(item, "$.timestamp", "string"))
    return iso_instant(ts)


def page_facts(pages: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per (request_id, page_no) with what the walk needs to know about it.

    Identical logged copies count once; should two different rows claim the
    same page number, the one with the smaller page_id is used.  Each body is
    parsed once here; the walk reads the result several times (stops, taken
    pages, document assembly), so it is checkpointed to the shared folder.
    """
    reg = registry_lookup(registry).select("parameter", "list_key", "schema_name")
    one = (pages.dropDuplicates(["page_id"])
           .withColumn("_n", F.row_number().over(
               Window.partitionBy("request_id", "page_no").orderBy("page_id")))
           .where(F.col("_n") == 1).drop("_n"))
    v = whole_json(F.col("body"))
    with_v = one.join(reg, "parameter", "left").withColumn("v", v)
    items = _list_of(F.col("v"), F.col("list_key"))
    code = F.try_variant_get(F.col("v"), "$.code", "variant")
    is_zero = F.schema_of_variant(code).rlike(NUMERIC_TYPES) & (F.try_variant_get(code, "$", "double") == 0)
    kind = (F.when((F.col("http_status") != 200) | F.col("body").isNull(), "error")
            .when(~is_object(F.col("v")), "bad_body")
            .when(~F.coalesce(is_zero, F.lit(False)), "error")
            .when(F.col("items").isNull(), "missing_list"))
    facts = with_v.withColumn("items", items).select(
        "request_id", "parameter", "source_date", "page_no", "fetched_at",
        "list_key", "schema_name", "v", "items",
        kind.alias("kind"),
        F.try_variant_get(F.col("v"), "$.data.paginationToken", "string").alias("token"))
    first_seen = F.min("page_no").over(Window.partitionBy("request_id", "token"))
    repeat = F.col("token").isNotNull() & (first_seen < F.col("page_no"))
    return facts.withColumn(
        "kind", F.coalesce(F.col("kind"), F.when(repeat, F.lit("token_repeat")))).checkpoint(eager=True)


def walk_stops(pages: DataFrame, facts: DataFrame) -> DataFrame:
    """Per request: stop_page (first page not taken), stop_reason, complete, last_fetched_at."""
    per_request = pages.groupBy("request_id").agg(
        F.max("parameter").alias("parameter"),
        F.max("source_date").alias("source_date"),
        F.max("fetched_at").alias("last_fetched_at"))
    numbers = facts.select("request_id", "page_no").distinct()
    successor_missing = (numbers.alias("a")
                         .join(numbers.select("request_id", (F.col("page_no") - 1).alias("page_no")),
                               ["request_id", "page_no"], "left_anti"))
    # the first page number that was never logged: 1 if page 1 is absent, else
    # one past the first logged page whose successor is absent
    gaps = (successor_missing.groupBy("request_id").agg((F.min("page_no") + 1).alias("after_gap"))
            .join(numbers.groupBy("request_id").agg(F.min("page_no").alias("lowest")),
                  "request_id")
            .select("request_id",
                    F.when(F.col("lowest") > 1, F.lit(1)).otherwise(F.col("after_gap"))
                    .alias("missing_page")))
    marks = facts.groupBy("request_id").agg(
        F.min(F.when(F.col("kind").isNotNull(),
                     F.struct(F.col("page_no"), F.col("kind")))).alias("first_bad"),
        F.min(F.when(F.col("kind").isNull() & F.col("token").isNull(),
                     F.col("page_no"))).alias("last_page"))
    candidates = F.array_compact(F.array(
        F.when(F.col("last_page").isNotNull(),
               F.struct((F.col("last_page") + 1).alias("page"), F.lit(0).alias("rank"),
                        F.lit("end").alias("reason"))),
        F.when(F.col("first_bad").isNotNull(),
               F.struct(F.col("first_bad.page_no").alias("page"), F.lit(1).alias("rank"),
                        F.col("first_bad.kind").alias("reason"))),
        F.struct(F.col("missing_page").alias("page"), F.lit(1).alias("rank"),
                 F.lit("missing_page").alias("reason"))))
    stop = F.array_min(candidates)
    return (per_request.join(gaps, "request_id", "left").join(marks, "request_id", "left")
            .withColumn("missing_page", F.coalesce(F.col("missing_page"), F.lit(1)))
            .withColumn("stop", stop)
            .select("request_id", "parameter", "source_date",
                    F.col("stop.page").alias("stop_page"),
                    F.col("stop.reason").alias("stop_reason"),
                    F.col("stop.reason").isin("end", "token_repeat").alias("complete"),
                    "last_fetched_at"))


def taken_pages(facts: DataFrame, stops: DataFrame) -> DataFrame:
    """The pages the walk takes (page_no before each request's stop page)."""
    return (facts.join(stops.select("request_id", "stop_page"), "request_id")
            .where(F.col("page_no") < F.col("stop_page")))


def request_status(pages: DataFrame, registry: DataFrame) -> DataFrame:
    """Per request: how paging ended, so truncated or failed downloads stay pending."""
    facts = page_facts(pages, registry)
    stops = walk_stops(pages, facts)
    return stops.select("request_id", "parameter", "source_date",
                        (F.col("stop_page") - 1).cast("int").alias("pages_taken"),
                        "stop_reason", "complete", "last_fetched_at")


def merge_pages(pages: DataFrame, registry: DataFrame) -> DataFrame:
    """One document per request: page 1's data with the lists of the taken pages
    concatenated in page order and the continuation token removed."""
    return merged_requests(pages, registry).drop("last_fetched_at")


def merged_requests(pages: DataFrame, registry: DataFrame) -> DataFrame:
    """``merge_pages`` rows with each request's last_fetched_at."""
    facts = page_facts(pages, registry)
    stops = walk_stops(pages, facts)
    taken = taken_pages(facts, stops)
    list_text = F.to_json(F.col("items"))
    inner = F.expr("substring(list_text, 2, length(list_text) - 2)")
    header = F.when(F.col("page_no") == 1, F.to_json(F.map_filter(
        F.try_variant_get(F.col("v"), "$.data", "map<string,variant>"),
        lambda k, _: (k != F.col("list_key")) & (k != F.lit("paginationToken")))))
    parts = (taken.withColumn("list_text", list_text)
             .select("request_id", "page_no", "list_key",
                     inner.alias("inner"), header.alias("header")))
    docs = parts.groupBy("request_id").agg(
        F.max("list_key").alias("list_key"),
        F.max("header").alias("header"),
        F.sort_array(F.collect_list(F.struct("page_no", "inner"))).alias("lists"))
    merged = F.concat(F.lit("["), F.array_join(
        F.filter(F.transform("lists", lambda x: x["inner"]), lambda s: s != F.lit("")), ","),
        F.lit("]"))
    # both parts are JSON text already, so the whole is put together as text and not parsed again
    head = F.expr("substring(header, 1, length(header) - 1)")
    document = F.concat(head, F.when(F.col("header") == "{}", "").otherwise(","),
                        F.lit('"'), "list_key", F.lit('":'), merged, F.lit("}"))
    out = stops.join(docs.select("request_id", document.alias("document")), "request_id", "left")
    return out.select("request_id", "parameter", "source_date",
                      (F.col("stop_page") - 1).cast("int").alias("pages"),
                      "complete", "document", "last_fetched_at")


def page_summary(pages: DataFrame, registry: DataFrame) -> DataFrame:
    """Per request: pages taken, list items, distinct tokens, first and last item time."""
    facts = page_facts(pages, registry)
    stops = walk_stops(pages, facts)
    taken = taken_pages(facts, stops).select(
        "request_id", "page_no", "token",
        F.size("items").alias("n"),
        _item_time(F.get(F.col("items"), 0), F.col("schema_name")).alias("first_t"),
        _item_time(F.get(F.col("items"), F.size("items") - 1), F.col("schema_name")).alias("last_t"))
    agg = taken.groupBy("request_id").agg(
        F.sum("n").alias("items"),
        F.count_distinct("token").alias("distinct_tokens"),
        F.min_by(F.when(F.col("n") > 0, F.col("first_t")),
                 F.when(F.col("n") > 0, F.col("page_no"))).alias("first_item_time"),
        F.max_by(F.when(F.col("n") > 0, F.col("last_t")),
                 F.when(F.col("n") > 0, F.col("page_no"))).alias("last_item_time"))
    return (stops.join(agg, "request_id", "left")
            .select("request_id", "parameter", "source_date",
                    (F.col("stop_page") - 1).cast("int").alias("pages"),
                    F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("items"),
                    F.coalesce(F.col("distinct_tokens"), F.lit(0)).cast("int").alias("distinct_tokens"),
                    "first_item_time", "last_item_time"))
