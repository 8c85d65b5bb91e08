"""Keyed merges into the fact tables.

Facts are merged by their natural key with the newer source day winning; ids
are stable 64-bit hashes of the key.  Tables are partitioned by event_date (the
feed-local day of the row's own timestamp), so a merge rewrites only the
partitions its rows touch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlake.functions.keys import stable_id
from weatherlake.operators import flatten
from weatherlake.operators.constraints import TABLE_RULES

# Fact table -> (id column, columns in table order after the id).
FACT_LAYOUT = {
    "weather_measurements": ("measurement_id", flatten.MEASUREMENT_COLUMNS),
    "national_measurements": ("measurement_id", flatten.NATIONAL_COLUMNS),
    "two_hour_forecasts": ("forecast_id", flatten.TWO_HOUR_COLUMNS),
    "twentyfour_hour_regional_forecasts": ("forecast_id", flatten.REGIONAL_COLUMNS),
    "twentyfour_hour_general_forecasts": ("forecast_id", flatten.GENERAL_COLUMNS),
    "four_day_forecasts": ("forecast_id", flatten.FOUR_DAY_COLUMNS),
}

# Columns that keep their first value: units are never updated once stored.
FIRST_VALUE_COLUMNS = {"weather_measurements": ["units"], "national_measurements": ["units"]}


def surrogate_keys(measurements: DataFrame) -> DataFrame:
    """One stable measurement_id per distinct (timestamp, station_id, parameter) with no NULL."""
    key = ["timestamp", "station_id", "parameter"]
    full = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    return (measurements.where(full).select(*key).distinct()
            .withColumn("measurement_id", stable_id(*key)))


def merge_newest(rows: DataFrame, table_name: str, order_by: str = "source_date") -> DataFrame:
    """One row per key from usable flattened rows, the greatest source_date winning.

    Columns in FIRST_VALUE_COLUMNS come from the least source_date instead.
    Rows with a NULL key column never merge; each is kept.  ``max_by``/``min_by``
    are partial aggregates, so repeated keys are reduced before the shuffle.
    """
    id_col, columns = FACT_LAYOUT[table_name]
    key = TABLE_RULES[table_name][1]
    first_cols = FIRST_VALUE_COLUMNS.get(table_name, [])
    other = [c for c in columns if c not in key and c not in first_cols]
    full = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    aggs = [F.max_by(F.struct(*other), order_by).alias("newest")]
    aggs += [F.min_by(c, order_by).alias(c) for c in first_cols]
    merged = (rows.where(full).groupBy(*key).agg(*aggs)
              .select(*key, "newest.*", *first_cols))
    loose = rows.where(~full)
    return (merged.unionByName(loose.select(*merged.columns))
            .withColumn(id_col, stable_id(*key))
            .select(id_col, *columns))


STORED_MEASUREMENT_COLUMNS = ["measurement_id", *flatten.MEASUREMENT_COLUMNS]


def keyed_upsert(stored: DataFrame, source: DataFrame) -> DataFrame:
    """Merge new measurement rows into the stored measurement table.

    ``source`` rows are first reduced to one per key (greatest source_date).
    A key only in the table stays; a key only in the source is inserted with a
    new id; a key in both takes the source value and source_date unless the
    source day is older.  units, event_date and measurement_id never change.

    Only rows of the partitions the source touches need to take part; callers
    pass ``stored`` pruned to those event_dates and write back with dynamic
    partition overwrite.
    """
    key = ["timestamp", "station_id", "parameter"]
    newest = (source.groupBy(*key)
              .agg(F.max_by(F.struct("value", "units", "source_date", "event_date"),
                            "source_date").alias("s"))
              .select(*key, "s.*"))
    t = stored.select(*key, F.lit(True).alias("in_table"),
                      *[F.col(c).alias(f"t_{c}") for c in
                        ["measurement_id", "value", "units", "source_date", "event_date"]])
    s = newest.select(*key, F.lit(True).alias("in_source"),
                      *[F.col(c).alias(f"s_{c}") for c in
                        ["value", "units", "source_date", "event_date"]])
    j = t.join(s, key, "full_outer")
    in_table = F.coalesce(F.col("in_table"), F.lit(False))
    in_source = F.coalesce(F.col("in_source"), F.lit(False))
    take = in_source & (~in_table | (F.col("s_source_date") >= F.col("t_source_date")))
    return j.select(
        F.when(in_table, F.col("t_measurement_id")).otherwise(stable_id(*key)).alias("measurement_id"),
        *key,
        F.when(take, F.col("s_value")).otherwise(F.col("t_value")).alias("value"),
        F.when(in_table, F.col("t_units")).otherwise(F.col("s_units")).alias("units"),
        F.when(take, F.col("s_source_date")).otherwise(F.col("t_source_date")).alias("source_date"),
        F.when(in_table, F.col("t_event_date")).otherwise(F.col("s_event_date")).alias("event_date"),
    )
