"""Writing whole documents as individual files from executors."""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_documents(docs: DataFrame, root: str) -> DataFrame:
    """Write each row's ``content`` to ``<root>/<path>``, replacing any earlier file.

    Runs on the executors (one Arrow batch at a time) through pyarrow's
    filesystem layer, so ``root`` may be a local, HDFS or object-store URI.
    Writing the same content again is harmless, so retried tasks are safe.
    Returns (path, bytes) per written file; nothing is written until it is
    evaluated.
    """
    base = root.rstrip("/")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs
        filesystem, prefix = pafs.FileSystem.from_uri(base)
        for batch in batches:
            sizes = []
            for path, content in zip(batch["path"], batch["content"]):
                target = f"{prefix}/{path}"
                filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                data = content.encode("utf-8")
                with filesystem.open_output_stream(target) as out:
                    out.write(data)
                sizes.append(len(data))
            yield pd.DataFrame({"path": batch["path"], "bytes": sizes})

    return docs.select("path", "content").mapInPandas(write, "path string, bytes long")


def written_count(result: DataFrame) -> int:
    """Run a ``write_documents`` plan and return how many files it wrote."""
    return result.agg(F.count(F.lit(1))).first()[0]
