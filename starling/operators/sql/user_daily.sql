SELECT date, user_id, user_login,
    COUNT(DISTINCT repo_id) FILTER (WHERE event_type = 'WatchEvent') AS num_starred_projects,
    COUNT(*) FILTER (WHERE event_type = 'IssuesEvent' AND action = 'opened') AS num_issues_created,
    COUNT(*) FILTER (WHERE event_type = 'PullRequestEvent' AND action = 'opened') AS num_prs_created
FROM /*PARSED_EVENTS*/
GROUP BY date, user_id, user_login
