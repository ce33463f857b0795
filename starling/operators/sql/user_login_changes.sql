SELECT user_id, user_login, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS events
FROM /*PARSED_EVENTS*/
WHERE user_id IS NOT NULL AND user_login IS NOT NULL
  AND user_id IN (
      SELECT user_id FROM /*PARSED_EVENTS*/
      WHERE user_id IS NOT NULL AND user_login IS NOT NULL
      GROUP BY user_id HAVING COUNT(DISTINCT user_login) >= 2)
GROUP BY user_id, user_login
