WITH ids AS (
    SELECT json_extract_string(TRY_CAST(line AS JSON), '$.id') AS event_id, file_name,
           epoch(strptime(regexp_extract(file_name, '^([0-9]{4}-[0-9]{2}-[0-9]{2})-', 1), '%Y-%m-%d')) / 3600
             + CAST(regexp_extract(file_name, '-([0-9]{1,2})[.]json[.]gz$', 1) AS BIGINT) AS file_hour
    FROM event_lines
    WHERE json_valid(line) AND json_type(TRY_CAST(line AS JSON)) = 'OBJECT'
      AND json_type(TRY_CAST(line AS JSON), '$.id') = 'VARCHAR'
)
SELECT event_id, COUNT(*) AS copies, COUNT(DISTINCT file_name) AS files,
       arg_min(file_name, (file_hour, file_name)) AS first_file,
       arg_max(file_name, (file_hour, file_name)) AS last_file
FROM ids
GROUP BY event_id
HAVING COUNT(*) >= 2
