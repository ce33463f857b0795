SELECT hour_start, COUNT(*) AS events, COUNT(DISTINCT user_id) AS distinct_users, COUNT(DISTINCT repo_id) AS distinct_repos
FROM /*EVENT_UTC_HOUR*/
GROUP BY hour_start
