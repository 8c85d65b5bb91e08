-- First index entry of each UV record, identical rows once.
WITH current_documents AS (
    SELECT data_timestamp, data_type, parameter, validated_data, ingestion_timestamp, source_date
    FROM (SELECT *, row_number() OVER (
              PARTITION BY parameter, data_timestamp
              ORDER BY ingestion_timestamp DESC NULLS LAST, validated_data DESC) AS rn
          FROM raw_documents)
    WHERE rn = 1
),
records AS (
    SELECT source_date, unnest(json_extract(validated_data, '$.records[*]')) AS rec
    FROM current_documents WHERE parameter = 'uv-index'
),
firsts AS (
    SELECT source_date, json_extract_string(rec, '$.index[0].hour') AS ts,
           json_extract_string(rec, '$.index[0].value') AS v
    FROM records
)
SELECT DISTINCT
       CASE WHEN regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})')
            THEN make_timestamp(epoch_us(TRY_CAST(ts AS TIMESTAMPTZ))) END AS timestamp,
       'uv_index' AS parameter, TRY_CAST(v AS DOUBLE) AS value, 'index' AS units, source_date,
       CAST(make_timestamp(epoch_us(TRY_CAST(ts AS TIMESTAMPTZ))) + INTERVAL 8 HOUR AS DATE) AS event_date
FROM firsts
