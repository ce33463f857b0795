SELECT CAST(ROW_NUMBER() OVER (ORDER BY num_issues_created DESC, repo_id, repo_name) AS INTEGER) AS rank, repo_id, repo_name, num_issues_created
FROM /*REPO_PERIOD_TOTALS*/
ORDER BY num_issues_created DESC, repo_id, repo_name
LIMIT 20
