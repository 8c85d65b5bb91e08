"""The raw document table: current versions, slices and day summaries."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RAW_COLUMNS = ["data_timestamp", "data_type", "parameter", "validated_data",
               "ingestion_timestamp", "source_date"]


def current_documents(raw: DataFrame) -> DataFrame:
    """Collapse the raw append log to one document per (parameter, data_timestamp).

    The current version has the latest ingestion_timestamp (NULL is older than
    any time); among ties the greatest validated_data by binary order.

    Documents can be very large, so the latest time is found from the other columns;
    a key's single latest document is then passed on without being sorted or
    compared.  Only documents that tie are aggregated, which pre-reduces them in each
    map task.  The times are one row for each feed and day, small enough to broadcast.
    """
    keys, time = ["parameter", "data_timestamp"], "ingestion_timestamp"
    latest = (raw.groupBy(*keys, time).agg(F.count("*").alias("versions")).groupBy(*keys)
              .agg(F.max(F.struct(F.col(time).isNotNull().alias("known"), time, "versions")).alias("latest"))
              .select(*[F.col(k).alias(f"latest_{k}") for k in keys], F.col(f"latest.{time}").alias(f"latest_{time}"),
                      "latest.versions"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"latest_{c}")) for c in [*keys, time]])
    newest = raw.join(F.broadcast(latest), same)
    best = F.max(F.struct("validated_data", "data_type", "source_date")).alias("best")
    tied = newest.where("versions > 1").groupBy(*keys, time).agg(best).select("best.*", *keys, time)
    return (newest.where("versions = 1").select(*RAW_COLUMNS).repartition(*keys)
            .unionByName(tied.select(*RAW_COLUMNS)))


def days_sharing_keys(raw: DataFrame, days: list[dt.date]) -> list[dt.date]:
    """``days`` and every other source day that holds a version of one of their documents.

    Reads the key and day columns only.  The result has one entry per calendar
    day, so it can pass through the driver, which lets scans skip other days.
    """
    keys = raw.select("parameter", "data_timestamp", "source_date")
    wanted = keys.where(F.col("source_date").isin(days)).select("parameter", "data_timestamp").distinct()
    found = keys.join(wanted, ["parameter", "data_timestamp"], "left_semi").select("source_date").distinct()
    return sorted({*days, *(r[0] for r in found.collect())})


def documents_of_days(raw: DataFrame, days: list[dt.date]) -> DataFrame:
    """The current documents whose source day is one of ``days``, without reading the others' documents."""
    versions = raw.where(F.col("source_date").isin(days_sharing_keys(raw, days)))
    return current_documents(versions).where(F.col("source_date").isin(days))


def day_marks(raw: DataFrame) -> DataFrame:
    """(source_date, versions, mark) for each raw day; they change when documents are added or replaced."""
    return raw.groupBy("source_date").agg(
        F.count(F.lit(1)).alias("versions"),
        F.bit_xor(F.xxhash64("parameter", "data_timestamp", "ingestion_timestamp")).alias("mark"))


def raw_slice(docs: DataFrame, feeds: list[str], start: dt.date, end: dt.date) -> DataFrame:
    """Documents of the given feeds whose source_date lies in [start, end], all days at once."""
    return docs.where(F.col("parameter").isin(feeds)
                      & F.col("source_date").between(F.lit(start), F.lit(end)))


def parameters_per_date(docs: DataFrame) -> DataFrame:
    """The sorted, distinct feeds present on each source_date."""
    return docs.groupBy("source_date").agg(
        F.sort_array(F.collect_set("parameter")).alias("parameters"))


def date_bounds(docs: DataFrame, start: dt.date | None = None,
                end: dt.date | None = None) -> DataFrame:
    """First and last day of a transform run; the omitted bound comes from the data.

    One row, or none when there are no documents.
    """
    agg = docs.agg(F.count(F.lit(1)).alias("n"),
                   F.min("source_date").alias("lo"), F.max("source_date").alias("hi"))
    return agg.where(F.col("n") > 0).select(
        (F.lit(start).cast("date") if start else F.col("lo")).alias("start_date"),
        (F.lit(end).cast("date") if end else F.col("hi")).alias("end_date"))
