-- Station dimension: the newest occurrence of each station id wins.
WITH current_documents AS (
    SELECT data_timestamp, data_type, parameter, validated_data, ingestion_timestamp, source_date
    FROM (SELECT *, row_number() OVER (
              PARTITION BY parameter, data_timestamp
              ORDER BY ingestion_timestamp DESC NULLS LAST, validated_data DESC) AS rn
          FROM raw_documents)
    WHERE rn = 1
),
occurrences AS (
    SELECT parameter, source_date, s.pos, s.item
    FROM current_documents,
         LATERAL (SELECT generate_subscripts(json_extract(validated_data, '$.stations[*]'), 1) AS pos,
                         unnest(json_extract(validated_data, '$.stations[*]')) AS item) s
    WHERE parameter IN ('temperature', 'rainfall', 'humidity', 'wind-speed', 'wind-direction')
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY json_extract_string(item, '$.id')
                                 ORDER BY source_date DESC, parameter ASC, pos DESC) AS rn
    FROM occurrences
)
SELECT json_extract_string(item, '$.id') AS station_id,
       json_extract_string(item, '$.name') AS name,
       TRY_CAST(json_extract_string(item, '$.location.latitude') AS DOUBLE) AS latitude,
       TRY_CAST(json_extract_string(item, '$.location.longitude') AS DOUBLE) AS longitude,
       CAST(NULL AS VARCHAR) AS region,
       json_extract_string(item, '$.device_id') AS device_id,
       source_date
FROM ranked WHERE rn = 1
