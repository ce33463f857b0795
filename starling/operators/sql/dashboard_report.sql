SELECT 'summary_totals' AS section, CAST(NULL AS INTEGER) AS rank, CAST(NULL AS DATE) AS date, CAST(NULL AS BIGINT) AS entity_id,
       CAST(NULL AS VARCHAR) AS entity_name, total_stars AS stars, total_forks AS forks, total_issues AS issues, total_prs AS prs,
       CAST(NULL AS BIGINT) AS starred_projects, CAST(NULL AS BIGINT) AS total_activity
FROM /*SUMMARY_TOTALS*/
UNION ALL
SELECT 'top_repos_by_stars', rank, NULL, repo_id, repo_name, num_stars, NULL, NULL, NULL, NULL, NULL FROM /*TOP_REPOS_BY_STARS*/
UNION ALL
SELECT 'top_repos_by_forks', rank, NULL, repo_id, repo_name, NULL, num_forks, NULL, NULL, NULL, NULL FROM /*TOP_REPOS_BY_FORKS*/
UNION ALL
SELECT 'top_repos_by_issues', rank, NULL, repo_id, repo_name, NULL, NULL, num_issues_created, NULL, NULL, NULL FROM /*TOP_REPOS_BY_ISSUES*/
UNION ALL
SELECT 'top_repos_by_prs', rank, NULL, repo_id, repo_name, NULL, NULL, NULL, num_prs_created, NULL, NULL FROM /*TOP_REPOS_BY_PRS*/
UNION ALL
SELECT 'top_users_by_activity', rank, NULL, user_id, user_login, NULL, NULL, num_issues_created, num_prs_created,
       num_starred_projects, total_activity FROM /*TOP_USERS_BY_ACTIVITY*/
UNION ALL
SELECT 'daily_trend', NULL, date, NULL, NULL, num_stars, num_forks, num_issues_created, num_prs_created, NULL, NULL FROM /*DAILY_TREND*/
