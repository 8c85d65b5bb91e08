-- Each landed JSON file's schema and data type from the registry.
SELECT p.path, string_split(p.path, '/')[-2] AS parameter, r.schema_name, r.data_type,
       (r.schema_name IS NOT NULL AND r.data_type IS NOT NULL) AS supported
FROM landing_files p LEFT JOIN feed_registry r ON r.parameter = string_split(p.path, '/')[-2]
WHERE p.path LIKE '%.json'
