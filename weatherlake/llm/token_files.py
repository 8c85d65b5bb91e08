"""Token counts of the documents in flat token files.

A flat token file is nothing but token ids of a fixed width, one document after
the other, each closed by a separator id; there is no index.  Files are read in
blocks by many tasks.  Each task finds the separators of its blocks with one
vector comparison.  A prefix scan over the blocks then tells each of them where
the document that it starts in began, so documents may run across any number of
blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherlake.llm.tables import keep

BLOCK = 4 << 20      # tokens read at once
CHAPTER = 1000       # blocks scanned together before the chapters themselves are


def _separators(separator: int, width: int, block: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = FileSystem.from_uri(quote(row["path"], safe="/:"))
                first = row["block"] * block
                with store.open_input_file(path) as file:
                    data = file.read_at(min(block, row["tokens"] - first) * width, first * width)
                tokens = np.frombuffer(data, f"<u{width}")
                ends = first + np.flatnonzero(tokens == separator)
                if first + len(tokens) == row["tokens"] and tokens[-1] != separator:
                    ends = np.append(ends, row["tokens"])   # the file ends within a document
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["path"]]), pa.array([row["block"]]), pa.array([ends], pa.list_(pa.int64()))],
                    names=["path", "block", "ends"])
    return run


def count_tokens(files: DataFrame, separator: int, width: int = 2, block: int = BLOCK) -> DataFrame:
    """Every document of the files: ``path``, ``document`` (from 0), ``start`` and ``n_tokens``.

    ``files`` has ``path``, which all tasks can reach, and ``length`` in bytes, as
    the ``binaryFile`` source lists them.  Ids are little-endian and ``width``
    bytes wide.  The separator is not counted; two in a row enclose an empty
    document.  Tokens behind the last separator are a document too, and bytes
    that make no full token are ignored.  An empty file has no documents, and a
    file listed twice is read once.
    """
    files = (files.select("path", F.floor(F.col("length") / width).alias("tokens"))
             .where("tokens > 0").distinct())
    n_blocks = files.agg(F.coalesce(F.sum(F.ceil(F.col("tokens") / block)), F.lit(0))).first()[0]
    blocks = files.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(
        (F.col("tokens") - 1) / block))))
    tasks = int(n_blocks) // 32 + files.sparkSession.sparkContext.defaultParallelism
    found = keep(blocks.repartition(tasks, "path", "block").mapInArrow(
        _separators(separator, width, block), "path string, block bigint, ends array<bigint>"))

    last = found.where(F.size("ends") > 0).select(
        "path", "block", F.floor(F.col("block") / CHAPTER).alias("chapter"),
        F.element_at("ends", -1).alias("end"), F.size("ends").alias("n"))
    before = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    chapters = last.groupBy("path", "chapter").agg(F.max("end").alias("end"), F.sum("n").alias("n")).select(
        "path", "chapter", F.max("end").over(before("path", "chapter")).alias("far_end"),
        F.sum("n").over(before("path", "chapter")).alias("far_n"))
    inside = before("path", "chapter", "block")
    carried = last.withColumns({"near_end": F.max("end").over(inside), "near_n": F.sum("n").over(inside)}).join(
        chapters, ["path", "chapter"]).select(
        "path", "block", F.coalesce("near_end", "far_end", F.lit(-1)).alias("end_before"),
        (F.coalesce("near_n", F.lit(0)) + F.coalesce("far_n", F.lit(0))).alias("documents_before"))

    return (found.join(carried, ["path", "block"])
            .select("path", "documents_before", F.posexplode(F.arrays_zip(
                F.concat(F.array("end_before"), F.slice("ends", 1, F.size("ends") - 1)).alias("from"),
                F.col("ends").alias("to"))).alias("place", "span"))
            .select("path", (F.col("documents_before") + F.col("place")).alias("document"),
                    (F.col("span.from") + 1).alias("start"),
                    (F.col("span.to") - F.col("span.from") - 1).alias("n_tokens")))
