"""A folder of Parquet tables, the storage the jobs read and write.

Each table is ``<root>/<name>.parquet``.  A lake can be *seeded* from another
folder with the same layout: a table not yet written in ``root`` is read from
``seed``, so a job can start from an existing snapshot without copying it.
Writes always go to ``root``.

Opening a lake applies the session settings the jobs rely on (UTC session time,
so feed-local days are derived only from the feed offset; repeated JSON keys
keep the last value; dynamic partition overwrite), whatever session the caller
built.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.session import apply_settings, shared_dir


def _plain(path: str) -> str:
    """A path without its scheme, so ``file:/x``, ``file:///x`` and ``/x`` compare equal."""
    return "/" + re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:", "", path).lstrip("/")


class Lake:
    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        apply_settings(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed.rstrip("/") if seed else None

    @classmethod
    def scratch(cls, spark: SparkSession, seed: str | None = None, label: str = "run") -> "Lake":
        """A new, empty lake folder under the shared checkpoint folder."""
        root = f"{shared_dir(spark)}/lake-{label}-{uuid.uuid4().hex[:12]}"
        return cls(spark, root, seed)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def owns(self, name: str) -> bool:
        """Whether the table has been written in this lake's own folder."""
        return self._exists(self.path(name))

    def complete(self, name: str) -> bool:
        """Whether the last write of the table in this lake's own folder came to its end."""
        return self._exists(f"{self.path(name)}/_SUCCESS")

    def has(self, name: str) -> bool:
        return self._exists(self.path(name)) or (
            self.seed is not None and self._exists(f"{self.seed}/{name}.parquet"))

    def read(self, name: str, schema=None) -> DataFrame:
        """A table; with ``schema`` a table that holds no files yet reads as empty."""
        own = self.path(name)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        if self._exists(own) or self.seed is None:
            return reader.parquet(own)
        return reader.parquet(f"{self.seed}/{name}.parquet")

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        """Replace a whole table.

        A frame computed from the table it replaces is checkpointed first (to the
        shared checkpoint folder), so the old files are no longer needed when
        they are overwritten.
        """
        if self._reads(df, name):
            shared_dir(self.spark)
            df = df.checkpoint(eager=True)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "static")
        writer.parquet(self.path(name))

    def replace_partitions(self, df: DataFrame, name: str, column: str, touched: DataFrame,
                           stored: DataFrame | None = None) -> None:
        """Replace the partitions that ``touched`` lists, or ``df`` has rows for, by the rows of ``df``.

        The rows of all other partitions stay.  A table that is stored otherwise
        (in plain files, in the seed folder, or as the frame ``stored``) is once
        written whole, partitioned by ``column``.  Partition values are days, so
        their set is small.
        """
        shared_dir(self.spark)
        df = df.checkpoint(eager=True)
        filled = df.select(column).distinct()
        touched = touched.select(column).unionByName(filled).distinct().checkpoint(eager=True)
        if self.owns(name) and self.partition_column(name) == column:
            df.write.mode("overwrite").partitionBy(column).option(
                "partitionOverwriteMode", "dynamic").parquet(self.path(name))
            emptied = touched.join(F.broadcast(filled), touched[column].eqNullSafe(filled[column]), "left_anti")
            for row in emptied.where(F.col(column).isNotNull()).collect():
                part = f"{self.path(name)}/{column}={row[0]}"
                if self._exists(part):
                    df.drop(column).limit(0).write.mode("overwrite").parquet(part)
            return
        if stored is None and self.has(name):
            stored = self.read(name, df.schema)
        if stored is not None:
            rest = stored.join(F.broadcast(touched.withColumnRenamed(column, "touched")),
                               F.col(column).eqNullSafe(F.col("touched")), "left_anti")
            df = rest.select(*df.columns).unionByName(df)
        self.write(df, name, partition_by=[column])

    def append(self, df: DataFrame, name: str) -> None:
        """Add rows to a table in the layout it has; one still read from the seed folder is copied first."""
        if not self.owns(name) and self.has(name):
            self.write(self.read(name), name)
        column = self.partition_column(name) if self.owns(name) else None
        writer = df.write.mode("append")
        (writer.partitionBy(column) if column else writer).parquet(self.path(name))

    def partition_column(self, name: str) -> str | None:
        """The column whose values name the table's folders, or None for plain files."""
        for entry in self._listed(self.path(name)):
            if entry.isDirectory() and "=" in entry.getPath().getName():
                return entry.getPath().getName().split("=")[0]
        return None

    def _listed(self, path: str):
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)

    def _reads(self, df: DataFrame, name: str) -> bool:
        """Whether the plan of ``df`` scans the table; looks at the scanned folders, not at their files."""
        leaves, target = df._jdf.queryExecution().analyzed().collectLeaves(), _plain(self.path(name))
        for i in range(leaves.size()):
            leaf = leaves.apply(i)
            if leaf.getClass().getSimpleName() == "LogicalRelation" and hasattr(leaf.relation(), "location"):
                roots = leaf.relation().location().rootPaths()
                if any(_plain(roots.apply(k).toString()).startswith(target) for k in range(roots.size())):
                    return True
        return False
