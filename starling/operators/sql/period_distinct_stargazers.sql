SELECT repo_id, repo_name, COUNT(DISTINCT user_id) AS stargazers, COUNT(*) AS star_events
FROM /*PARSED_EVENTS*/
WHERE event_type = 'WatchEvent' AND repo_id IS NOT NULL AND repo_name IS NOT NULL
  AND date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
GROUP BY repo_id, repo_name
