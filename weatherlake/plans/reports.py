"""Run reports: fact table counts, per-stage outcome counts and the metrics record."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.feeds import FACT_TABLES
from weatherlake.functions.json_values import day_start_utc


def table_counts(spark: SparkSession, tables: dict[str, DataFrame],
                 start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Rows per fact table whose timestamp lies in [start 00:00, end + 1 day 00:00) feed-local."""
    parts = []
    for name in FACT_TABLES:
        df = tables[name]
        cond = F.lit(True)
        if start is not None:
            cond = cond & (F.col("timestamp") >= day_start_utc(F.lit(start)))
        if end is not None:
            cond = cond & (F.col("timestamp") < day_start_utc(F.lit(end + dt.timedelta(days=1))))
        parts.append(df.where(cond).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def outcome_counts(spark: SparkSession, download: dict[str, int], load_outcomes: DataFrame,
                   statuses: DataFrame, range_days: int, processed: int) -> DataFrame:
    """(stage, outcome, count) for the download, load and transform stages, zeros included."""
    o = load_outcomes.groupBy("outcome").count()
    load = {r["outcome"]: r["count"] for r in o.collect()}
    st = {r["status"]: r["count"] for r in statuses.groupBy("status").count().collect()}
    rows = [
        ("download", "new", download["new"]),
        ("download", "skipped", download["skipped"]),
        ("download", "failed", download["failed"]),
        ("load", "processed", load.get("loaded", 0)),
        ("load", "skipped", load.get("unchanged", 0) + load.get("superseded", 0)),
        ("load", "failed", load.get("invalid", 0) + load.get("unsupported_feed", 0)),
        ("transform", "completed", st.get("completed", 0)),
        ("transform", "failed", st.get("failed", 0)),
        ("transform", "skipped", range_days - processed),
    ]
    return spark.createDataFrame(rows, "stage string, outcome string, count bigint")


# outcome_counts (stage, outcome) -> metric name of the run record
METRIC_NAMES = {
    ("download", "new"): "downloaded_files",
    ("download", "skipped"): "skipped_files",
    ("load", "processed"): "processed_files",
    ("load", "skipped"): "processing_skipped",
    ("load", "failed"): "processing_failed",
}


def run_metrics(outcomes: DataFrame, counts: DataFrame, run_id: str,
                run_ts: dt.datetime) -> DataFrame:
    """One (run_id, run_ts, metric, value) record per metric of a run."""
    names = F.create_map(*[F.lit(x) for (stage, outcome), metric in METRIC_NAMES.items()
                           for x in (f"{stage}/{outcome}", metric)])
    stage_metrics = outcomes.select(
        F.try_element_at(names, F.concat_ws("/", "stage", "outcome")).alias("metric"),
        F.col("count").alias("value")).where(F.col("metric").isNotNull())
    table_metrics = counts.select(
        F.concat(F.lit("transformed_"), F.col("table_name"), F.lit("_count")).alias("metric"),
        F.col("rows").alias("value"))
    return (stage_metrics.unionByName(table_metrics)
            .select(F.lit(run_id).alias("run_id"), F.lit(run_ts).cast("timestamp").alias("run_ts"),
                    "metric", F.col("value").cast("bigint").alias("value")))
