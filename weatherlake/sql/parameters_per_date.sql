-- The sorted distinct feeds of each source day's current documents.
WITH current_documents AS (
    SELECT data_timestamp, data_type, parameter, validated_data, ingestion_timestamp, source_date
    FROM (SELECT *, row_number() OVER (
              PARTITION BY parameter, data_timestamp
              ORDER BY ingestion_timestamp DESC NULLS LAST, validated_data DESC) AS rn
          FROM raw_documents)
    WHERE rn = 1
)
SELECT source_date, list_sort(list_distinct(list(parameter))) AS parameters
FROM current_documents GROUP BY source_date
