SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, user_id, user_login,
       CAST(SUM(num_starred_projects) AS BIGINT) AS num_starred_projects,
       CAST(SUM(num_issues_created) AS BIGINT) AS num_issues_created,
       CAST(SUM(num_prs_created) AS BIGINT) AS num_prs_created,
       COUNT(DISTINCT date) AS days
FROM user_daily_store
GROUP BY ALL
