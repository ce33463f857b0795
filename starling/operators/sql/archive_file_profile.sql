SELECT file_name,
    COUNT(*) AS lines,
    COUNT(*) FILTER (WHERE reason = 'blank') AS blank_lines,
    COUNT(*) FILTER (WHERE reason = 'malformed') AS malformed_lines,
    COUNT(*) FILTER (WHERE reason IN ('missing_type', 'bad_date')) AS rejected_lines,
    COUNT(*) FILTER (WHERE reason IS NULL) AS events,
    MIN(date) FILTER (WHERE reason IS NULL) AS min_date,
    MAX(date) FILTER (WHERE reason IS NULL) AS max_date
FROM /*LINE_OUTCOMES*/
GROUP BY file_name
