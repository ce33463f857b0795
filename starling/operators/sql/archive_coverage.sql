SELECT '2024-01' AS month, COUNT(*) AS expected,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM landed_files l WHERE l.path = 'raw/' || m.file_name AND l.length > 0)) AS available,
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM landed_files l WHERE l.path = 'raw/' || m.file_name AND l.length > 0)) AS missing
FROM /*HOURLY_MANIFEST*/ m
