SELECT user_id, user_login, num_starred_projects, num_issues_created, num_prs_created,
       num_starred_projects + num_issues_created + num_prs_created AS total_activity
FROM (
    SELECT user_id, user_login,
           CAST(SUM(num_starred_projects) AS BIGINT) AS num_starred_projects,
           CAST(SUM(num_issues_created) AS BIGINT) AS num_issues_created,
           CAST(SUM(num_prs_created) AS BIGINT) AS num_prs_created
    FROM user_daily_store
    WHERE user_id IS NOT NULL AND user_login IS NOT NULL
      AND date BETWEEN (SELECT MIN(date) FROM repo_daily_store) AND (SELECT MAX(date) FROM repo_daily_store)
    GROUP BY user_id, user_login
)
