SELECT date, repo_id, repo_name, num_stars, num_forks, num_issues_created, num_prs_created
FROM repo_daily_store
WHERE date NOT IN (SELECT DISTINCT date FROM /*REPO_DAILY*/)
UNION ALL
SELECT date, repo_id, repo_name, num_stars, num_forks, num_issues_created, num_prs_created FROM /*REPO_DAILY*/
