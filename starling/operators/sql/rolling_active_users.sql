SELECT d.date,
    (SELECT COUNT(DISTINCT user_id) FROM user_daily_store u WHERE u.date = d.date) AS active_users,
    (SELECT COUNT(DISTINCT user_id) FROM user_daily_store u WHERE u.date BETWEEN d.date - 27 AND d.date) AS active_users_28d
FROM (
    SELECT CAST(unnest(generate_series(MIN(date), MAX(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM user_daily_store WHERE user_id IS NOT NULL
) d
