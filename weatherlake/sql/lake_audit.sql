-- Which stages know each feed and day, and the first that lacks a pair which a later one has.
WITH known AS (
    SELECT parameter, source_date, 1 AS stage FROM download_ledger
    UNION ALL
    SELECT split_part(path, '/', -2), try_strptime(split_part(split_part(path, '/', -1), '_', 1), '%Y%m%d')::DATE, 2
    FROM landing_files
    WHERE path LIKE '%.json' AND regexp_matches(split_part(path, '/', -1), '^[0-9]{8}(_|\.json$)')
      AND try_strptime(split_part(split_part(path, '/', -1), '_', 1), '%Y%m%d') IS NOT NULL
    UNION ALL
    SELECT parameter, (data_timestamp + INTERVAL 8 HOUR)::DATE, 3 FROM file_ledger
    UNION ALL
    SELECT parameter, source_date, 4 FROM raw_documents
    UNION ALL
    SELECT unnest(parameters), status_date, 5 FROM transform_status WHERE status = 'completed'
), pairs AS (
    SELECT parameter, source_date, list(DISTINCT stage) AS stages FROM known GROUP BY ALL
)
SELECT parameter, source_date,
       list_contains(stages, 1) AS downloaded, list_contains(stages, 2) AS landed, list_contains(stages, 3) AS loaded,
       list_contains(stages, 4) AS stored, list_contains(stages, 5) AS transformed,
       ['downloaded', 'landed', 'loaded', 'stored', 'transformed'][
           list_min(list_filter([1, 2, 3, 4, 5], lambda s: NOT list_contains(stages, s) AND s < list_max(stages)))
       ] AS missing_stage
FROM pairs
