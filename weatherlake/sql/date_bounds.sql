-- First and last source day of the current documents.
WITH current_documents AS (
    SELECT data_timestamp, data_type, parameter, validated_data, ingestion_timestamp, source_date
    FROM (SELECT *, row_number() OVER (
              PARTITION BY parameter, data_timestamp
              ORDER BY ingestion_timestamp DESC NULLS LAST, validated_data DESC) AS rn
          FROM raw_documents)
    WHERE rn = 1
)
SELECT min(source_date) AS start_date, max(source_date) AS end_date
FROM current_documents HAVING count(*) > 0
