"""Following every feed and day through the stages of the lake."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlake.functions.json_values import local_date
from weatherlake.sources.landing import file_date

STAGES = ["downloaded", "landed", "loaded", "stored", "transformed"]


def lake_audit(download_ledger: DataFrame, scan: DataFrame, file_ledger: DataFrame, raw: DataFrame,
               status: DataFrame) -> DataFrame:
    """One row per (parameter, source_date) that any stage knows, and which stages do.

    ``missing_stage`` names the first stage without the pair although a later one
    has it: a contradiction between ledgers and tables, not just work to do.  All
    stages meet in one grouped pass, so a pair that one of them holds very often
    is reduced before the shuffle.
    """
    day = lambda column: column.alias("source_date")
    found = [
        download_ledger.select("parameter", "source_date"),
        scan.select("parameter", day(file_date(F.col("file_name")))).where("source_date is not null"),
        file_ledger.select("parameter", day(local_date(F.col("data_timestamp")))),
        raw.select("parameter", "source_date"),
        status.where("status = 'completed'").select(F.explode("parameters").alias("parameter"),
                                                    day(F.col("status_date"))),
    ]
    known = reduce(DataFrame.unionByName, (f.withColumn("stage", F.lit(k)) for k, f in enumerate(found)))
    pairs = known.groupBy("parameter", "source_date").agg(
        *[F.max(F.col("stage") == k).alias(stage) for k, stage in enumerate(STAGES)], F.max("stage").alias("last"))
    missing = F.coalesce(*[F.when(~F.col(stage) & (F.col("last") > k), stage) for k, stage in enumerate(STAGES)])
    return pairs.select("parameter", "source_date", *STAGES, missing.alias("missing_stage"))
