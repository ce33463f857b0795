SELECT MIN(date) AS min_date, MAX(date) AS max_date FROM repo_daily_store
