SELECT event_type, user_id, user_login, repo_id, repo_name, date, action,
    CASE
        WHEN event_type = 'WatchEvent' THEN 'star'
        WHEN event_type = 'ForkEvent' THEN 'fork'
        WHEN event_type = 'IssuesEvent' AND action = 'opened' THEN 'issue_opened'
        WHEN event_type = 'PullRequestEvent' AND action = 'opened' THEN 'pr_opened'
    END AS event_class
FROM /*PARSED_EVENTS*/
