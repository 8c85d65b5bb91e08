-- One row per two-hour forecast item x area forecast.
WITH current_documents AS (
    SELECT data_timestamp, data_type, parameter, validated_data, ingestion_timestamp, source_date
    FROM (SELECT *, row_number() OVER (
              PARTITION BY parameter, data_timestamp
              ORDER BY ingestion_timestamp DESC NULLS LAST, validated_data DESC) AS rn
          FROM raw_documents)
    WHERE rn = 1
),
items AS (
    SELECT source_date, unnest(json_extract(validated_data, '$.items[*]')) AS i
    FROM current_documents WHERE parameter = 'two-hour-forecast'
),
areas AS (
    SELECT source_date, json_extract_string(i, '$.timestamp') AS ts,
           json_extract_string(i, '$.valid_period.start') AS vs,
           json_extract_string(i, '$.valid_period.end') AS ve,
           unnest(json_extract(i, '$.forecasts[*]')) AS f
    FROM items
),
typed AS (
    SELECT CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})') THEN make_timestamp(epoch_us(TRY_CAST(ts AS TIMESTAMPTZ))) END AS timestamp, CASE WHEN regexp_full_match(vs, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})') THEN make_timestamp(epoch_us(TRY_CAST(vs AS TIMESTAMPTZ))) END AS valid_from, CASE WHEN regexp_full_match(ve, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})') THEN make_timestamp(epoch_us(TRY_CAST(ve AS TIMESTAMPTZ))) END AS valid_to,
           json_extract_string(f, '$.area') AS area, json_extract_string(f, '$.forecast') AS forecast_text,
           CAST(NULL AS VARCHAR) AS forecast_code, source_date
    FROM areas
)
SELECT *, CAST(timestamp + INTERVAL 8 HOUR AS DATE) AS event_date FROM typed
