-- Valid events decoded from archive lines, with the line's file name, number and raw created_at.
SELECT file_name, line_no, event_id, created_at, event_type, user_id, user_login, repo_id, repo_name, date, action, number
FROM (
    SELECT
        file_name,
        line_no,
        CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') END AS event_id,
        json_extract_string(j, '$.type') AS event_type,
        CASE WHEN json_type(j, '$.actor.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.actor.id') AS BIGINT) END AS user_id,
        json_extract_string(j, '$.actor.login') AS user_login,
        CASE WHEN json_type(j, '$.repo.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.repo.id') AS BIGINT) END AS repo_id,
        json_extract_string(j, '$.repo.name') AS repo_name,
        json_extract_string(j, '$.created_at') AS created_at,
        CASE
            WHEN regexp_full_match(json_extract_string(j, '$.created_at'),
                '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
            THEN TRY_CAST(substr(json_extract_string(j, '$.created_at'), 1, 10) AS DATE)
        END AS date,
        json_extract_string(j, '$.payload.action') AS action,
        CASE WHEN json_type(j, '$.payload.number') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.payload.number') AS BIGINT) END AS number
    FROM (
        SELECT file_name, line_no,
               CASE WHEN json_valid(line) AND json_type(TRY_CAST(line AS JSON)) = 'OBJECT' THEN TRY_CAST(line AS JSON) END AS j
        FROM event_lines
    )
)
WHERE event_type IS NOT NULL AND date IS NOT NULL
