-- The daily table over events whose missing repository name is the one of the latest earlier event.
WITH timed AS (
    SELECT e.*, t.instant
    FROM /*PARSED_EVENTS*/ e LEFT JOIN (SELECT DISTINCT created_at, instant FROM /*EVENT_UTC_HOUR*/) t ON t.created_at = e.created_at
),
names AS (SELECT repo_id, instant, MIN(repo_name) AS name FROM timed WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL AND instant IS NOT NULL GROUP BY ALL),
named AS (
    SELECT t.date, t.repo_id, COALESCE(t.repo_name, n.name) AS repo_name, t.user_id, t.event_type, t.action
    FROM timed t ASOF LEFT JOIN names n ON n.repo_id = t.repo_id AND n.instant <= t.instant
)
SELECT date, repo_id, repo_name,
    COUNT(DISTINCT user_id) FILTER (WHERE event_type = 'WatchEvent') AS num_stars,
    COUNT(DISTINCT user_id) FILTER (WHERE event_type = 'ForkEvent') AS num_forks,
    COUNT(*) FILTER (WHERE event_type = 'IssuesEvent' AND action = 'opened') AS num_issues_created,
    COUNT(*) FILTER (WHERE event_type = 'PullRequestEvent' AND action = 'opened') AS num_prs_created
FROM named
GROUP BY date, repo_id, repo_name
