WITH e AS (
    SELECT file_name,
        CAST(epoch(strptime(regexp_extract(file_name, '^([0-9]{4}-[0-9]{2}-[0-9]{2})-', 1), '%Y-%m-%d')) / 3600 AS BIGINT)
          + CAST(regexp_extract(file_name, '-([0-9]{1,2})[.]json[.]gz$', 1) AS BIGINT)
          - CAST(epoch(hour_start) / 3600 AS BIGINT) AS lateness
    FROM /*EVENT_UTC_HOUR*/
)
SELECT file_name, COUNT(*) AS events, COUNT(*) FILTER (WHERE lateness >= 1) AS late_events,
       MAX(lateness) AS max_lateness_hours
FROM e
GROUP BY file_name
