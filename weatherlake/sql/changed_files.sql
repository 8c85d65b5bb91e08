-- Each landed JSON file labelled new, changed or unchanged against the file ledger.
SELECT p.path, sha256(p.content) AS file_hash,
       CASE WHEN EXISTS (SELECT 1 FROM file_ledger l WHERE l.file_path = p.path AND l.file_hash = sha256(p.content)) THEN 'unchanged'
            WHEN EXISTS (SELECT 1 FROM file_ledger l WHERE l.file_path = p.path) THEN 'changed'
            ELSE 'new' END AS status
FROM landing_files p
WHERE p.path LIKE '%.json'
