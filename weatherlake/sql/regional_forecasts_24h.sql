-- One row per 24-hour record x period x region.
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
    FROM current_documents WHERE parameter = 'twenty-four-hour-forecast'
),
periods AS (
    SELECT source_date, json_extract_string(rec, '$.timestamp') AS ts,
           unnest(json_extract(rec, '$.periods[*]')) AS p
    FROM records
),
regions AS (
    SELECT source_date, ts, p, unnest(['west', 'east', 'north', 'south', 'central']) AS region
    FROM periods
),
typed AS (
    SELECT CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})') THEN make_timestamp(epoch_us(TRY_CAST(ts AS TIMESTAMPTZ))) END AS timestamp,
           CASE WHEN regexp_full_match(json_extract_string(p, '$.time_period.start'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})') THEN make_timestamp(epoch_us(TRY_CAST(json_extract_string(p, '$.time_period.start') AS TIMESTAMPTZ))) END AS period_start,
           CASE WHEN regexp_full_match(json_extract_string(p, '$.time_period.end'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})') THEN make_timestamp(epoch_us(TRY_CAST(json_extract_string(p, '$.time_period.end') AS TIMESTAMPTZ))) END AS period_end,
           region,
           json_extract_string(p, '$.regions.' || region || '.text') AS forecast_text,
           json_extract_string(p, '$.regions.' || region || '.code') AS forecast_code,
           source_date
    FROM regions
)
SELECT *, CAST(timestamp + INTERVAL 8 HOUR AS DATE) AS event_date FROM typed
