WITH events AS (SELECT * FROM /*EVENT_UTC_HOUR*/ WHERE repo_id IS NOT NULL AND user_id IS NOT NULL),
stars AS (SELECT repo_id, user_id, MIN(instant) AS starred FROM events WHERE event_type = 'WatchEvent' GROUP BY ALL),
users AS (
    SELECT *,
        (SELECT MIN(instant) FROM events e
         WHERE e.repo_id = s.repo_id AND e.user_id = s.user_id AND event_type = 'ForkEvent' AND instant > starred) AS forked
    FROM stars s
)
SELECT repo_id, COUNT(*) AS stargazers, COUNT(forked) AS forkers,
    COUNT(*) FILTER (WHERE EXISTS (
        SELECT 1 FROM events e
        WHERE e.repo_id = u.repo_id AND e.user_id = u.user_id AND event_type = 'PullRequestEvent' AND action = 'opened' AND instant > forked
    )) AS contributors
FROM users u
GROUP BY repo_id
