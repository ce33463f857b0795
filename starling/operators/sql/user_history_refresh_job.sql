SELECT date, user_id, user_login, num_starred_projects, num_issues_created, num_prs_created
FROM user_daily_store
WHERE date NOT IN (SELECT DISTINCT date FROM /*USER_DAILY*/)
UNION ALL
SELECT date, user_id, user_login, num_starred_projects, num_issues_created, num_prs_created FROM /*USER_DAILY*/
