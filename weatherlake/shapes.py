"""The document shape of every feed schema, in wire spelling with raw names.

Wire names are those the API sends and landing files keep; raw names are the
stored spelling in the raw document table (``deviceId`` -> ``device_id`` ...).
Open lists (station ``readings[].data``, two-hour ``items``, UV and landing-only
``records``) pass through whole; four-day records have free keys.
"""

from __future__ import annotations

from weatherlake.feeds import PSI_METRICS, REGIONS
from weatherlake.functions.docspec import (
    Arr, FreeKeys, Num, Open, Str, field, obj,
)

STR, NUM, OPEN = Str(), Num(), Open()

TOKEN = field("paginationToken", STR, raw="pagination_token", optional=True)
LOCATION = obj(field("latitude", NUM), field("longitude", NUM))

STATION = obj(
    field("id", STR),
    field("deviceId", STR, raw="device_id"),
    field("name", STR),
    field("location", LOCATION),
)
TIMED_READINGS = obj(field("timestamp", STR), field("data", Arr(OPEN)))
STATION_READINGS = obj(
    field("stations", Arr(STATION)),
    field("readings", Arr(TIMED_READINGS)),
    field("readingType", STR, raw="reading_type"),
    field("readingUnit", STR, raw="reading_unit"),
    TOKEN,
)

REGION_METADATA = obj(field("name", STR), field("labelLocation", LOCATION, raw="location"))
REGION_VALUES = obj(*[field(region, NUM) for region in REGIONS])


def _pollution(metrics: list[str]):
    item = obj(
        field("date", STR),
        field("updatedTimestamp", STR, raw="updated_timestamp"),
        field("timestamp", STR),
        field("readings", obj(*[field(m, REGION_VALUES) for m in metrics])),
    )
    return obj(
        field("regionMetadata", Arr(REGION_METADATA), raw="region_metadata"),
        field("items", Arr(item)),
        TOKEN,
    )


PM25 = _pollution(["pm25_one_hourly"])
PSI = _pollution(PSI_METRICS)
UV_INDEX = obj(field("records", Arr(OPEN)), TOKEN)

AREA_METADATA = obj(field("name", STR), field("label_location", LOCATION, raw="location"))
TWO_HOUR_FORECAST = obj(field("area_metadata", Arr(AREA_METADATA)), field("items", Arr(OPEN)), TOKEN)

RANGE = obj(field("low", NUM), field("high", NUM), field("unit", STR))
WIND = obj(field("speed", obj(field("low", NUM), field("high", NUM))), field("direction", STR))
FORECAST = obj(field("code", STR, optional=True), field("text", STR))
PERIOD = obj(field("start", STR), field("end", STR), field("text", STR))
GENERAL = obj(
    field("temperature", RANGE),
    field("relativeHumidity", RANGE, raw="relative_humidity"),
    field("forecast", FORECAST),
    field("validPeriod", PERIOD, raw="valid_period"),
    field("wind", WIND),
)
REGIONAL_PERIOD = obj(
    field("timePeriod", PERIOD, raw="time_period"),
    field("regions", obj(*[field(region, FORECAST) for region in REGIONS])),
)
TWENTY_FOUR_HOUR_RECORD = obj(
    field("timestamp", STR),
    field("date", STR),
    field("updatedTimestamp", STR, raw="updated_timestamp"),
    field("general", GENERAL),
    field("periods", Arr(REGIONAL_PERIOD)),
)
TWENTY_FOUR_HOUR_FORECAST = obj(field("records", Arr(TWENTY_FOUR_HOUR_RECORD)), TOKEN)

DAY_FORECAST = obj(
    field("timestamp", STR),
    field("temperature", RANGE),
    field("relativeHumidity", RANGE, raw="relative_humidity"),
    field("wind", WIND),
    field("forecast", FORECAST),
    field("day", STR),
)
FOUR_DAY_FORECAST = obj(field("records", Arr(FreeKeys(DAY_FORECAST))), TOKEN)

OPEN_RECORDS = obj(field("records", Arr(OPEN)), TOKEN)

# Registry schema_name -> document shape.
SHAPES = {
    "station_readings": STATION_READINGS,
    "pm25": PM25,
    "psi": PSI,
    "uv_index": UV_INDEX,
    "two_hour_forecast": TWO_HOUR_FORECAST,
    "twenty_four_hour_forecast": TWENTY_FOUR_HOUR_FORECAST,
    "four_day_forecast": FOUR_DAY_FORECAST,
    "open_records": OPEN_RECORDS,
}
