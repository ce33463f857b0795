SELECT date, COUNT(DISTINCT user_id) AS active_users, COUNT(*) AS events, COUNT(DISTINCT repo_id) AS active_repos
FROM /*PARSED_EVENTS*/
GROUP BY date
