-- All pairs of repositories with a common stargazer, cut to the leaders and their companions.
WITH pairs AS (SELECT DISTINCT repo_id, user_id FROM /*PARSED_EVENTS*/ WHERE event_type = 'WatchEvent' AND repo_id IS NOT NULL AND user_id IS NOT NULL),
leaders AS (SELECT repo_id, COUNT(*) AS stargazers FROM pairs GROUP BY repo_id ORDER BY stargazers DESC, repo_id LIMIT 20),
shared AS (
    SELECT l.repo_id, l.stargazers, b.repo_id AS other_repo_id, COUNT(*) AS shared_stargazers
    FROM leaders l JOIN pairs a ON a.repo_id = l.repo_id JOIN pairs b ON b.user_id = a.user_id AND b.repo_id <> a.repo_id
    GROUP BY l.repo_id, l.stargazers, b.repo_id
)
SELECT repo_id, CAST(row_number() OVER (PARTITION BY repo_id ORDER BY shared_stargazers DESC, other_repo_id) AS INTEGER) AS rank,
    other_repo_id, shared_stargazers, stargazers
FROM shared
QUALIFY rank <= 10
