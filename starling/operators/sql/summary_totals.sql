SELECT CAST(COALESCE(SUM(num_stars), 0) AS BIGINT) AS total_stars,
       CAST(COALESCE(SUM(num_forks), 0) AS BIGINT) AS total_forks,
       CAST(COALESCE(SUM(num_issues_created), 0) AS BIGINT) AS total_issues,
       CAST(COALESCE(SUM(num_prs_created), 0) AS BIGINT) AS total_prs
FROM repo_daily_store
