-- One row per four-day record x forecast day.
WITH current_documents AS (
    SELECT data_timestamp, data_type, parameter, validated_data, ingestion_timestamp, source_date
    FROM (SELECT *, row_number() OVER (
              PARTITION BY parameter, data_timestamp
              ORDER BY ingestion_timestamp DESC NULLS LAST, validated_data DESC) AS rn
          FROM raw_documents)
    WHERE rn = 1
),
records AS (
    SELECT source_date, unnest(json_extract(validated_data, '$.records[*]')) AS rec
    FROM current_documents WHERE parameter = 'four-day-forecast'
),
days AS (
    SELECT source_date, json_extract_string(rec, '$.timestamp') AS ts,
           unnest(json_extract(rec, '$.forecasts[*]')) AS o
    FROM records
),
typed AS (
    SELECT CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})') THEN make_timestamp(epoch_us(TRY_CAST(ts AS TIMESTAMPTZ))) END AS timestamp,
           CASE WHEN regexp_full_match(json_extract_string(o, '$.timestamp'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})') THEN make_timestamp(epoch_us(TRY_CAST(json_extract_string(o, '$.timestamp') AS TIMESTAMPTZ))) END AS forecast_date,
           json_extract_string(o, '$.day') AS day_of_week,
           TRY_CAST(json_extract_string(o, '$.temperature.low') AS DOUBLE) AS temperature_low,
           TRY_CAST(json_extract_string(o, '$.temperature.high') AS DOUBLE) AS temperature_high,
           TRY_CAST(json_extract_string(o, '$.relative_humidity.low') AS DOUBLE) AS humidity_low,
           TRY_CAST(json_extract_string(o, '$.relative_humidity.high') AS DOUBLE) AS humidity_high,
           json_extract_string(o, '$.wind.direction') AS wind_direction,
           TRY_CAST(json_extract_string(o, '$.wind.speed.low') AS DOUBLE) AS wind_speed_low,
           TRY_CAST(json_extract_string(o, '$.wind.speed.high') AS DOUBLE) AS wind_speed_high,
           json_extract_string(o, '$.forecast.text') AS forecast_text,
           json_extract_string(o, '$.forecast.code') AS forecast_code,
           source_date
    FROM days
)
SELECT *, CAST(timestamp + INTERVAL 8 HOUR AS DATE) AS event_date FROM typed
