WITH complete AS (
    SELECT d.date
    FROM (SELECT DISTINCT date FROM /*REPO_DAILY*/) d, range(0, 24) t(h)
    WHERE EXISTS (SELECT 1 FROM landed_files l WHERE l.length > 0 AND l.path = 'raw/' || strftime(d.date, '%Y-%m-%d') || '-' || h || '.json.gz')
    GROUP BY d.date HAVING COUNT(*) = 24
)
SELECT date, repo_id, repo_name, num_stars, num_forks, num_issues_created, num_prs_created
FROM repo_daily_store WHERE date NOT IN (SELECT date FROM complete)
UNION ALL
SELECT date, repo_id, repo_name, num_stars, num_forks, num_issues_created, num_prs_created
FROM /*REPO_DAILY*/ WHERE date IN (SELECT date FROM complete)
