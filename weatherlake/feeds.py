"""Feed registry: which feeds exist, what their documents look like, and the
fixed names the flattening steps use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Feed-local time: JSON times carry this offset and a "day" is a local day here.
FEED_ZONE = "+08:00"

# The five feeds that report per-station readings.
STATION_FEEDS = ["temperature", "rainfall", "humidity", "wind-speed", "wind-direction"]

# The eleven feeds of the default run, in registry order.
DEFAULT_FEEDS = STATION_FEEDS + [
    "pm25", "psi", "uv-index",
    "two-hour-forecast", "twenty-four-hour-forecast", "four-day-forecast",
]

# Feeds that are landed but never loaded into the raw table.
LANDING_ONLY_FEEDS = ["wbgt", "lightning"]

# The five regions of the pollution and 24-hour forecast feeds.
REGIONS = ["west", "east", "central", "south", "north"]


# PSI metric names as stored in the measurement table; metrics not listed keep their name.
PSI_METRIC_NAMES = {
    "psi_twenty_four_hourly": "psi_24h",
    "pm25_twenty_four_hourly": "pm25_24h",
    "pm10_twenty_four_hourly": "pm10_24h",
    "o3_eight_hour_max": "o3_8h",
    "co_eight_hour_max": "co_8h",
    "co_sub_index": "co_subindex",
    "o3_sub_index": "o3_subindex",
    "pm10_sub_index": "pm10_subindex",
    "pm25_sub_index": "pm25_subindex",
    "so2_sub_index": "so2_subindex",
}

# The twelve PSI metrics a document must carry.
PSI_METRICS = [
    "co_sub_index", "so2_twenty_four_hourly", "so2_sub_index", "co_eight_hour_max",
    "no2_one_hour_max", "pm10_sub_index", "pm25_sub_index", "o3_eight_hour_max",
    "psi_twenty_four_hourly", "o3_sub_index", "pm25_twenty_four_hourly",
    "pm10_twenty_four_hourly",
]

# The six fact tables and the flattening output each is built from.
FACT_TABLES = [
    "weather_measurements",
    "national_measurements",
    "two_hour_forecasts",
    "twentyfour_hour_regional_forecasts",
    "twentyfour_hour_general_forecasts",
    "four_day_forecasts",
]
DIMENSION_TABLES = ["stations", "regions", "areas"]
STATUS_TABLE = "transform_status"


def registry_lookup(registry: DataFrame) -> DataFrame:
    """The registry as a join side.  It has one row per known feed (a fixed,
    hand-maintained list), so it is always broadcast."""
    return F.broadcast(registry.select("parameter", "list_key", "data_type",
                                       "schema_name", "default_feed"))
