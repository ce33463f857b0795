SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, repo_id, repo_name,
       CAST(SUM(num_stars) AS BIGINT) AS num_stars, CAST(SUM(num_forks) AS BIGINT) AS num_forks,
       CAST(SUM(num_issues_created) AS BIGINT) AS num_issues_created, CAST(SUM(num_prs_created) AS BIGINT) AS num_prs_created,
       COUNT(DISTINCT date) AS days
FROM repo_daily_store
GROUP BY ALL
