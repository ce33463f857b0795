WITH ordered AS (
    SELECT user_id, instant, repo_id, LAG(instant) OVER (PARTITION BY user_id ORDER BY instant) AS before
    FROM /*EVENT_UTC_HOUR*/ WHERE user_id IS NOT NULL
),
numbered AS (
    SELECT *, COUNT(*) FILTER (WHERE before IS NULL OR instant > before + INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY instant) AS session
    FROM ordered
)
SELECT user_id, MIN(instant) AS session_start, MAX(instant) AS session_end, COUNT(*) AS events, COUNT(DISTINCT repo_id) AS repos
FROM numbered
GROUP BY user_id, session
