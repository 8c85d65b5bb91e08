-- One row per readings[] x data[] entry of the five station feeds.
WITH current_documents AS (
    SELECT data_timestamp, data_type, parameter, validated_data, ingestion_timestamp, source_date
    FROM (SELECT *, row_number() OVER (
              PARTITION BY parameter, data_timestamp
              ORDER BY ingestion_timestamp DESC NULLS LAST, validated_data DESC) AS rn
          FROM raw_documents)
    WHERE rn = 1
),
readings AS (
    SELECT parameter, source_date, json_extract_string(validated_data, '$.reading_unit') AS units,
           unnest(json_extract(validated_data, '$.readings[*]')) AS r
    FROM current_documents
    WHERE parameter IN ('temperature', 'rainfall', 'humidity', 'wind-speed', 'wind-direction')
),
entries AS (
    SELECT parameter, source_date, units, json_extract_string(r, '$.timestamp') AS ts,
           unnest(json_extract(r, '$.data[*]')) AS e
    FROM readings
),
typed AS (
    SELECT CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN make_timestamp(epoch_us(TRY_CAST(ts AS TIMESTAMPTZ))) END AS timestamp,
           json_extract_string(e, '$.stationId') AS station_id, parameter,
           TRY_CAST(json_extract_string(e, '$.value') AS DOUBLE) AS value, units, source_date
    FROM entries
)
SELECT timestamp, station_id, parameter, value, units, source_date,
       CAST(timestamp + INTERVAL 8 HOUR AS DATE) AS event_date
FROM typed
