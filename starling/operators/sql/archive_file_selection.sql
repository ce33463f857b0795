SELECT path, regexp_extract(path, '[^/]*$') AS file_name, length
FROM landed_files
WHERE path LIKE 'raw/%' AND position('/' IN substr(path, 5)) = 0 AND path LIKE '%.json.gz' AND length(path) > 4
