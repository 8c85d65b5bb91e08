-- SHA-256 of each landed JSON file's bytes.
SELECT path, sha256(content) AS file_hash FROM landing_files WHERE path LIKE '%.json'
