-- The current version of each (parameter, data_timestamp) raw document.
WITH current_documents AS (
    SELECT data_timestamp, data_type, parameter, validated_data, ingestion_timestamp, source_date
    FROM (SELECT *, row_number() OVER (
              PARTITION BY parameter, data_timestamp
              ORDER BY ingestion_timestamp DESC NULLS LAST, validated_data DESC) AS rn
          FROM raw_documents)
    WHERE rn = 1
)
SELECT * FROM current_documents
