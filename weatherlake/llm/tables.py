"""Small helpers the corpus operators share: reading tables, learning folds and work tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.session import shared_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: Column | str, parts: int) -> Column:
    """A stable fold number from 0 to ``parts - 1`` (0 for a null id), the same on every run."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str)
                              else doc_id.cast("string")) % parts, F.lit(0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once for each row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def keep(df: DataFrame) -> DataFrame:
    """Write ``df`` as a work table in the cluster's shared folder and read it back.

    Later steps start from the files, so a lost executor costs only the tasks
    that ran on it and the plan does not grow.
    """
    path = f"{shared_dir(df.sparkSession)}/work-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each write in the block once it is done.

    Otherwise they stay until the driver collects its garbage, so a job of many
    steps holds those of all its steps on disk.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def broadcast_if_small(df: DataFrame, most: int = 500_000) -> DataFrame:
    """A narrow, already written table, marked for broadcast if it has at most ``most`` rows."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def row_keys(docs: DataFrame) -> DataFrame:
    """``text`` and, as ``doc_id``, a key of id and text, which tells apart rows that share an id."""
    return docs.select(_row_key().alias("doc_id"), "text")


def _row_key() -> Column:
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))


def split_off(docs: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` without and with a key in the column ``doc_id`` of ``keys``; all columns stay."""
    keys = broadcast_if_small(keep(keys.select(F.col("doc_id").alias("split off")).distinct()))
    found = _row_key().eqNullSafe(F.col("split off"))
    return docs.join(keys, found, "left_anti"), docs.join(keys, found, "left_semi")
