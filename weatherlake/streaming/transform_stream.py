"""Transform raw documents as they arrive.

Each micro-batch appends its documents to the raw log, then re-transforms the
source days it touches from their current documents:

1. flatten and check the touched days; failed days are marked in the status ledger;
2. replace those days in the *staged* fact rows (one table per fact table,
   partitioned by source_date), so every day's last checked rows are kept;
3. rebuild only the event_date partitions of the fact tables that the touched
   days' old or new rows fall in, from the staged rows of good days.

Step 3 gives the same table as a batch build from empty, while each batch
costs the touched days' flattening plus the affected partitions' merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlake.feeds import FACT_TABLES, STATUS_TABLE
from weatherlake.lake import Lake
from weatherlake.operators import constraints, documents, facts, ledgers
from weatherlake.plans import transform


def staged_name(table: str) -> str:
    return f"staged_{table}"


def transform_batch(lake: Lake, batch: DataFrame, batch_id: int) -> None:
    spark = lake.spark
    ts = spark.range(1).select(F.current_timestamp()).first()[0]
    lake.append(batch.select(*documents.RAW_COLUMNS), "raw_documents")
    days = batch.select(F.col("source_date").alias("status_date")).distinct().checkpoint(eager=True)
    raw = lake.read("raw_documents")
    marks = documents.day_marks(raw).checkpoint(eager=True)
    changed = transform.changed_days(lake, marks)
    touched = [r[0] for r in days.collect()]
    docs = documents.documents_of_days(raw, sorted({*touched, *changed})).persist()
    day_docs = docs.where(F.col("source_date").isin(touched))
    params = documents.parameters_per_date(day_docs)
    lake.write(ledgers.upsert_statuses(lake.read(STATUS_TABLE),
                                       ledgers.started_statuses(days, params, ts)), STATUS_TABLE)
    transform.update_dimensions(lake, docs, changed, marks)
    flat = {k: v.persist() for k, v in constraints.flattened_facts(day_docs).items()}
    bad = constraints.failed_days(constraints.enforce_constraints(flat)).checkpoint(eager=True)
    # final statuses first: the merge below reads them to leave out failed days
    lake.write(ledgers.upsert_statuses(lake.read(STATUS_TABLE),
                                       ledgers.day_statuses(days, params, bad, ts, ts)), STATUS_TABLE)
    failed = (lake.read(STATUS_TABLE).where(F.col("status") == "failed")
              .select(F.col("status_date").alias("source_date")))
    touched_b = F.broadcast(days.select(F.col("status_date").alias("source_date")))
    for name in FACT_TABLES:
        usable = constraints.usable_rows(flat[name], bad)
        stage = staged_name(name)
        old_days = (lake.read(stage, usable.schema).join(touched_b, "source_date", "left_semi")
                    .select("event_date") if lake.has(stage) else None)
        new_days = usable.select("event_date")
        affected = (new_days if old_days is None else new_days.unionByName(old_days)).distinct()
        affected = affected.checkpoint(eager=True)
        lake.replace_partitions(usable, stage, "source_date",
                                days.select(F.col("status_date").alias("source_date")))
        staged = (lake.read(stage, usable.schema)
                  .join(F.broadcast(affected), "event_date", "left_semi")
                  .join(F.broadcast(failed), "source_date", "left_anti"))
        lake.replace_partitions(facts.merge_newest(staged, name), name, "event_date", affected)
    for v in [*flat.values(), docs]:
        v.unpersist()


def prepare_stream_lake(lake: Lake) -> None:
    """Start the status ledger and raw log empty with their declared columns.

    Fact tables are created by the first batch that has rows for them.
    """
    spark = lake.spark
    lake.write(spark.createDataFrame([], transform.STATUS_SCHEMA), STATUS_TABLE)
    raw_schema = ("data_timestamp timestamp, data_type string, parameter string, "
                  "validated_data string, ingestion_timestamp timestamp, source_date date")
    lake.write(lake.spark.createDataFrame([], raw_schema), "raw_documents")


def run_transform_stream(lake: Lake, raw_stream: DataFrame, checkpoint: str) -> None:
    """Process the raw document stream until caught up, then stop."""
    query = (raw_stream.writeStream
             .foreachBatch(lambda df, batch_id: transform_batch(lake, df, batch_id))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def fact_table(lake: Lake, name: str) -> DataFrame:
    id_col, columns = facts.FACT_LAYOUT[name]
    return lake.read(name).select(id_col, *columns)


