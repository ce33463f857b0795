SELECT repo_id, repo_name, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS events
FROM /*PARSED_EVENTS*/
WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL
  AND repo_id IN (
      SELECT repo_id FROM /*PARSED_EVENTS*/
      WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL
      GROUP BY repo_id HAVING COUNT(DISTINCT repo_name) >= 2)
GROUP BY repo_id, repo_name
