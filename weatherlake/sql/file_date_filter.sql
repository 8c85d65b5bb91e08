-- The day parsed from each landed JSON file name, against the range 2024-12-01..2024-12-07.
WITH files AS (
    SELECT path, split_part(regexp_replace(string_split(path, '/')[-1], '\.json$', ''), '_', 1) AS head
    FROM landing_files WHERE path LIKE '%.json'
), dated AS (
    SELECT path, CASE WHEN regexp_full_match(head, '[0-9]{8}') THEN TRY_STRPTIME(head, '%Y%m%d')::DATE END AS file_date
    FROM files
)
SELECT path, file_date,
       CASE WHEN file_date IS NULL THEN 'unparsable'
            WHEN file_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-07' THEN 'in_range'
            ELSE 'out_of_range' END AS status
FROM dated
