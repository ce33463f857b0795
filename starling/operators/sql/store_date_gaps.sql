WITH days AS (SELECT DISTINCT date FROM repo_daily_store),
span AS (
    SELECT CAST(d AS DATE) AS date
    FROM range((SELECT MIN(date) FROM days), (SELECT MAX(date) FROM days) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
)
SELECT s.date,
       (SELECT MAX(date) FROM days WHERE days.date < s.date) AS previous_date,
       (SELECT MIN(date) FROM days WHERE days.date > s.date) AS next_date
FROM span s
WHERE s.date NOT IN (SELECT date FROM days)
