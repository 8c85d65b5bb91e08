-- Completed days with a current document ingested after completion.
WITH current_documents AS (
    SELECT data_timestamp, data_type, parameter, validated_data, ingestion_timestamp, source_date
    FROM (SELECT *, row_number() OVER (
              PARTITION BY parameter, data_timestamp
              ORDER BY ingestion_timestamp DESC NULLS LAST, validated_data DESC) AS rn
          FROM raw_documents)
    WHERE rn = 1
)
SELECT s.status_date, s.completed_at, max(c.ingestion_timestamp) AS latest_ingestion
FROM transform_status s JOIN current_documents c ON c.source_date = s.status_date
WHERE s.status = 'completed' AND c.ingestion_timestamp IS NOT NULL
  AND (s.completed_at IS NULL OR c.ingestion_timestamp > s.completed_at)
GROUP BY s.status_date, s.completed_at
