SELECT m.date, m.hour, m.file_name, l.modified_at AS landed_at,
       CAST(floor(epoch(l.modified_at - (m.date + m.hour * INTERVAL 1 HOUR + INTERVAL 1 HOUR)) / 60) AS BIGINT) AS delay_minutes
FROM /*HOURLY_MANIFEST*/ m
LEFT JOIN landed_files l ON l.path = 'raw/' || m.file_name
