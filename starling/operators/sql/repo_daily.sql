SELECT date, repo_id, repo_name,
    COUNT(DISTINCT user_id) FILTER (WHERE event_type = 'WatchEvent') AS num_stars,
    COUNT(DISTINCT user_id) FILTER (WHERE event_type = 'ForkEvent') AS num_forks,
    COUNT(*) FILTER (WHERE event_type = 'IssuesEvent' AND action = 'opened') AS num_issues_created,
    COUNT(*) FILTER (WHERE event_type = 'PullRequestEvent' AND action = 'opened') AS num_prs_created
FROM /*PARSED_EVENTS*/
GROUP BY date, repo_id, repo_name
