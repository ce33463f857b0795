-- Every archive line with the first reason it yields no event (null when kept) and its event date.
SELECT file_name, line_no,
    CASE
        WHEN regexp_full_match(line, '\s*') THEN 'blank'
        WHEN j IS NULL THEN 'malformed'
        WHEN json_extract_string(j, '$.type') IS NULL THEN 'missing_type'
        WHEN d IS NULL THEN 'bad_date'
    END AS reason,
    d AS date
FROM (
    SELECT file_name, line_no, line, j,
        CASE
            WHEN regexp_full_match(json_extract_string(j, '$.created_at'),
                '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
            THEN TRY_CAST(substr(json_extract_string(j, '$.created_at'), 1, 10) AS DATE)
        END AS d
    FROM (
        SELECT file_name, line_no, line,
               CASE WHEN json_valid(line) AND json_type(TRY_CAST(line AS JSON)) = 'OBJECT' THEN TRY_CAST(line AS JSON) END AS j
        FROM event_lines
    )
)
