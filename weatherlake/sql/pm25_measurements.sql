-- One row per PM2.5 item x region.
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
    FROM current_documents WHERE parameter = 'pm25'
),
regions AS (
    SELECT source_date, json_extract_string(i, '$.timestamp') AS ts,
           json_extract(i, '$.readings.pm25_one_hourly') AS by_region,
           unnest(json_keys(json_extract(i, '$.readings.pm25_one_hourly'))) AS region
    FROM items
),
typed AS (
    SELECT CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})') THEN make_timestamp(epoch_us(TRY_CAST(ts AS TIMESTAMPTZ))) END AS timestamp, region AS station_id, 'pm25' AS parameter,
           TRY_CAST(json_extract_string(by_region, '$."' || region || '"') AS DOUBLE) AS value,
           'mcg/m3' AS units, source_date
    FROM regions
)
SELECT *, CAST(timestamp + INTERVAL 8 HOUR AS DATE) AS event_date FROM typed
