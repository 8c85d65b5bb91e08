-- One row per PSI item x metric x region, metric names shortened.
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
    FROM current_documents WHERE parameter = 'psi'
),
metrics AS (
    SELECT source_date, json_extract_string(i, '$.timestamp') AS ts,
           unnest(json_keys(json_extract(i, '$.readings'))) AS metric,
           json_extract(i, '$.readings') AS readings
    FROM items
),
regions AS (
    SELECT source_date, ts, metric,
           unnest(json_keys(json_extract(readings, '$."' || metric || '"'))) AS region,
           json_extract(readings, '$."' || metric || '"') AS by_region
    FROM metrics
)
SELECT CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})')
            THEN make_timestamp(epoch_us(TRY_CAST(ts AS TIMESTAMPTZ))) END AS timestamp,
       region AS station_id,
       CASE metric
           WHEN 'psi_twenty_four_hourly' THEN 'psi_24h'
           WHEN 'pm25_twenty_four_hourly' THEN 'pm25_24h'
           WHEN 'pm10_twenty_four_hourly' THEN 'pm10_24h'
           WHEN 'o3_eight_hour_max' THEN 'o3_8h'
           WHEN 'co_eight_hour_max' THEN 'co_8h'
           WHEN 'co_sub_index' THEN 'co_subindex'
           WHEN 'o3_sub_index' THEN 'o3_subindex'
           WHEN 'pm10_sub_index' THEN 'pm10_subindex'
           WHEN 'pm25_sub_index' THEN 'pm25_subindex'
           WHEN 'so2_sub_index' THEN 'so2_subindex'
           ELSE metric END AS parameter,
       TRY_CAST(json_extract_string(by_region, '$."' || region || '"') AS DOUBLE) AS value,
       'index' AS units, source_date,
       CAST(make_timestamp(epoch_us(TRY_CAST(ts AS TIMESTAMPTZ))) + INTERVAL 8 HOUR AS DATE) AS event_date
FROM regions
