-- The areas dimension: the newest occurrence of each name wins.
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
         LATERAL (SELECT generate_subscripts(json_extract(validated_data, '$.area_metadata[*]'), 1) AS pos,
                         unnest(json_extract(validated_data, '$.area_metadata[*]')) AS item) s
    WHERE parameter IN ('two-hour-forecast')
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY json_extract_string(item, '$.name')
                                 ORDER BY source_date DESC, parameter ASC, pos DESC) AS rn
    FROM occurrences
)
SELECT json_extract_string(item, '$.name') AS name,
       TRY_CAST(json_extract_string(item, '$.location.latitude') AS DOUBLE) AS latitude,
       TRY_CAST(json_extract_string(item, '$.location.longitude') AS DOUBLE) AS longitude,
       source_date
FROM ranked WHERE rn = 1
