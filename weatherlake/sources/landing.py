"""The landing folder: one JSON document per feed and day, ``<feed>/<YYYYMMDD>_<feed>.json``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def read_landing_folder(spark: SparkSession, root: str, feeds: list[str] | None = None) -> DataFrame:
    """List landed files with their bytes, as (path, modification_time, length, content).

    Reads ``<root>/<feed>/*`` for the given feeds (all feed folders when None),
    so unselected feeds are never listed.  A folder that does not exist yet holds
    no files.  Spark's binaryFile source leaves out zero-length files.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    wanted = hadoop.Path(f"{root}/" + (f"{{{','.join(feeds)}}}" if feeds else "*"))
    folders = wanted.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(wanted) or []
    paths = [f.getPath().toString() for f in folders]
    if not paths:
        return spark.createDataFrame([], FILE_SCHEMA)
    df = spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(paths)
    return df.select("path", F.col("modificationTime").alias("modification_time"),
                     "length", "content")


def landing_scan(files: DataFrame) -> DataFrame:
    """JSON files (path ends with '.json'), the feed taken from the folder holding each."""
    parts = F.split(F.col("path"), "/")
    return (files.where(F.col("path").endswith(".json"))
            .select("path",
                    F.try_element_at(parts, F.lit(-2)).alias("parameter"),
                    F.try_element_at(parts, F.lit(-1)).alias("file_name"),
                    "modification_time", "length", "content"))


def file_date(file_name) -> F.Column:
    """The day before the first '_' of a file stem: exactly eight digits forming a valid yyyyMMdd."""
    stem = F.regexp_replace(file_name, r"\.json$", "")
    head = F.substring_index(stem, "_", 1)
    return F.when(head.rlike(r"^[0-9]{8}$"),
                  F.try_to_timestamp(head, F.lit("yyyyMMdd")).cast("date"))


def file_date_filter(scan: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """(path, file_date, status): 'unparsable', 'in_range' or 'out_of_range' for [start, end]."""
    d = file_date(F.col("file_name"))
    return scan.select(
        "path", d.alias("file_date"),
        F.when(d.isNull(), "unparsable")
         .when(d.between(F.lit(start), F.lit(end)), "in_range")
         .otherwise("out_of_range").alias("status"))


def content_hash(scan: DataFrame) -> DataFrame:
    """(path, file_hash): SHA-256 of the stored bytes as 64 lower-case hex digits."""
    return scan.select("path", F.sha2(F.col("content"), 256).alias("file_hash"))


def landing_path(parameter, source_date) -> F.Column:
    """Relative landing path ``<feed>/<YYYYMMDD>_<feed>.json`` of a (feed, day)."""
    return F.concat(parameter, F.lit("/"), F.date_format(source_date, "yyyyMMdd"),
                    F.lit("_"), parameter, F.lit(".json"))
