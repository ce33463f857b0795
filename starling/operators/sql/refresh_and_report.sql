SELECT CAST(ROW_NUMBER() OVER (ORDER BY num_stars DESC, repo_id, repo_name) AS INTEGER) AS rank, repo_id, repo_name, num_stars
FROM (
    SELECT repo_id, repo_name, CAST(SUM(num_stars) AS BIGINT) AS num_stars
    FROM /*HISTORY_REFRESH_JOB*/
    WHERE date BETWEEN DATE '2023-12-01' AND DATE '2024-01-31' AND repo_id IS NOT NULL AND repo_name IS NOT NULL
    GROUP BY repo_id, repo_name
)
ORDER BY num_stars DESC, repo_id, repo_name
LIMIT 20
