SELECT date, hour, file_name, url
FROM /*HOURLY_MANIFEST*/ m
WHERE NOT EXISTS (SELECT 1 FROM landed_files l WHERE l.path = 'raw/' || m.file_name AND l.length > 0)
