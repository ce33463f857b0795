SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_activity DESC, user_id, user_login) AS INTEGER) AS rank,
       user_id, user_login, num_starred_projects, num_issues_created, num_prs_created, total_activity
FROM /*USER_PERIOD_TOTALS*/
ORDER BY total_activity DESC, user_id, user_login
LIMIT 20
