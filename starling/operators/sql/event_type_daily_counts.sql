SELECT date, event_type, COUNT(*) AS events, COUNT(DISTINCT user_id) AS distinct_users, COUNT(DISTINCT repo_id) AS distinct_repos
FROM /*PARSED_EVENTS*/
GROUP BY date, event_type
