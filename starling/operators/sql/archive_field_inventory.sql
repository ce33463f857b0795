WITH RECURSIVE objects AS (
    SELECT row_number() OVER () AS id, line::JSON AS j
    FROM event_lines
    WHERE CASE WHEN json_valid(line) THEN json_type(line::JSON) = 'OBJECT' END
),
inside AS (
    SELECT id, '' AS path, j AS value, 'OBJECT' AS kind FROM objects
    UNION ALL
    SELECT i.id,
        CASE WHEN i.kind = 'ARRAY' THEN i.path || '[]' WHEN i.path = '' THEN e.key ELSE i.path || '.' || e.key END,
        e.value, e.type
    FROM inside i, json_each(i.value) e
    WHERE i.kind IN ('OBJECT', 'ARRAY')
)
SELECT CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN j->>'$.type' END AS event_type, path,
    CASE kind WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null' WHEN 'DOUBLE' THEN 'decimal' ELSE 'integer' END AS value_type,
    COUNT(DISTINCT id) AS lines
FROM inside JOIN objects USING (id)
WHERE path <> ''
GROUP BY ALL
