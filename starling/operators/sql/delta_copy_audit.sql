WITH commits AS (
    SELECT split_part(log_path, '/_delta_log/', 1) AS table_path, right(log_path, 25) AS version, line_no,
        CASE WHEN json_valid(line) THEN line::JSON END AS j
    FROM delta_log_lines
    WHERE regexp_full_match(log_path, '.+/_delta_log/[0-9]{20}[.]json')
),
actions AS (
    SELECT table_path, version, line_no, 'add' AS kind, j->>'$.add.path' AS file_path, (j->>'$.add.size')::BIGINT AS size FROM commits
    UNION ALL
    SELECT table_path, version, line_no, 'remove', j->>'$.remove.path', NULL FROM commits
),
latest AS (
    SELECT * FROM actions WHERE file_path IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_path, file_path ORDER BY version DESC, line_no DESC) = 1
)
SELECT table_path, file_path, length,
    CASE WHEN kind = 'remove' THEN 'removed' WHEN length IS NULL THEN 'missing' WHEN length = size THEN 'live' ELSE 'damaged' END AS status
FROM latest LEFT JOIN published_files ON path = table_path || '/' || file_path
WHERE kind = 'add' OR path IS NOT NULL
UNION ALL
SELECT t.table_path, substr(path, length(t.table_path) + 2), p.length, 'stray'
FROM published_files p JOIN (SELECT DISTINCT table_path FROM commits) t ON starts_with(path, t.table_path || '/')
WHERE path LIKE '%.parquet' AND NOT contains(substr(path, length(t.table_path) + 2), '/')
    AND path NOT IN (SELECT table_path || '/' || file_path FROM latest)
