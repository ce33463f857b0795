SELECT date, CAST(SUM(num_stars) AS BIGINT) AS num_stars, CAST(SUM(num_forks) AS BIGINT) AS num_forks,
       CAST(SUM(num_issues_created) AS BIGINT) AS num_issues_created, CAST(SUM(num_prs_created) AS BIGINT) AS num_prs_created
FROM repo_daily_store
GROUP BY date
ORDER BY date
