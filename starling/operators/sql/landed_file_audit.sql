SELECT path,
       path IN (SELECT path FROM /*ARCHIVE_FILE_SELECTION*/) AS read_by_run,
       EXISTS (SELECT 1 FROM /*HOURLY_MANIFEST*/ m WHERE l.path = 'raw/' || m.file_name) AS in_month,
       length = 0 AS empty
FROM landed_files l
