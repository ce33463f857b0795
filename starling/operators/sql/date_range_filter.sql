SELECT date, repo_id, repo_name, num_stars, num_forks, num_issues_created, num_prs_created
FROM repo_daily_store
WHERE date BETWEEN DATE '2023-12-18' AND DATE '2024-01-03'
