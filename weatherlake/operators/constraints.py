"""Table rules checked per source day before anything is written.

A day whose flattened rows hold a NULL in a required column, or repeat a
table key, fails whole: nothing of it is written and its status is 'failed'.
Checking is a grouped count per (day, key), so it scales with the rows and
never gathers a day in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlake.operators import flatten

# Fact table -> (required columns, key columns).
TABLE_RULES = {
    "weather_measurements": (["timestamp", "station_id", "parameter", "value", "units"],
                             ["timestamp", "station_id", "parameter"]),
    "national_measurements": (["timestamp", "parameter", "value", "units"],
                              ["timestamp", "parameter"]),
    "two_hour_forecasts": (["timestamp", "area", "forecast_text"], ["timestamp", "area"]),
    "twentyfour_hour_regional_forecasts": (["timestamp", "region", "forecast_text"],
                                           ["timestamp", "region", "period_start"]),
    "twentyfour_hour_general_forecasts": (["timestamp", "forecast_text"],
                                          ["timestamp", "period_start"]),
    "four_day_forecasts": (["timestamp", "forecast_date", "forecast_text"],
                           ["timestamp", "forecast_date"]),
}

VIOLATION_COLUMNS = ["source_date", "table_name", "violation", "rows"]


def table_violations(rows: DataFrame, table_name: str) -> DataFrame:
    """(source_date, table_name, violation, rows) for one table's flattened rows.

    One grouped pass: rows are counted per (day, key), with the number holding
    a NULL in a required column; keys with a NULL part never count as repeats.
    The grouping is partial on the map side, so a hot key is pre-reduced.
    """
    required, key = TABLE_RULES[table_name]
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    full_key = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    per_key = (rows.groupBy("source_date", *key)
               .agg(F.count(F.lit(1)).alias("n"),
                    F.count(F.when(any_null, 1)).alias("nulls"))
               .withColumn("repeats", F.when(full_key & (F.col("n") > 1), F.col("n")).otherwise(0)))
    per_day = per_key.groupBy("source_date").agg(
        F.sum("nulls").alias("null_required"), F.sum("repeats").alias("duplicate_key"))
    found = per_day.select("source_date", F.explode(F.array(
        F.struct(F.lit("null_required").alias("violation"), F.col("null_required").alias("rows")),
        F.struct(F.lit("duplicate_key").alias("violation"), F.col("duplicate_key").alias("rows"))))
        .alias("v"))
    return (found.where(F.col("v.rows") > 0)
            .select("source_date", F.lit(table_name).alias("table_name"),
                    F.col("v.violation").alias("violation"), F.col("v.rows").cast("bigint").alias("rows")))


def enforce_constraints(facts: dict[str, DataFrame]) -> DataFrame:
    """All violations of the given flattened tables, one row per (day, table, violation)."""
    parts = [table_violations(df, name) for name, df in facts.items()]
    return reduce(DataFrame.unionByName, parts).select(*VIOLATION_COLUMNS)


def flattened_facts(docs: DataFrame) -> dict[str, DataFrame]:
    """Every fact table's flattened rows from the given current documents."""
    return {name: build(docs) for name, build in flatten.FACT_SOURCES.items()}


def failed_days(violations: DataFrame) -> DataFrame:
    """The distinct source days that break any rule."""
    return violations.select("source_date").distinct()


def usable_rows(rows: DataFrame, bad_days: DataFrame) -> DataFrame:
    """Rows of days without violations.

    ``bad_days`` holds at most one row per calendar day of the data, so it is
    broadcast: its size is bounded by the number of days, not by the volume.
    """
    return rows.join(F.broadcast(bad_days), "source_date", "left_anti")
