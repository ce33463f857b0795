WITH s AS (
    SELECT date, CAST(SUM(num_stars) AS BIGINT) AS stars, CAST(SUM(num_forks) AS BIGINT) AS forks,
           CAST(SUM(num_issues_created) AS BIGINT) AS issues, CAST(SUM(num_prs_created) AS BIGINT) AS prs, COUNT(*) AS n
    FROM repo_daily_store GROUP BY date),
r AS (
    SELECT date, CAST(SUM(num_stars) AS BIGINT) AS stars, CAST(SUM(num_forks) AS BIGINT) AS forks,
           CAST(SUM(num_issues_created) AS BIGINT) AS issues, CAST(SUM(num_prs_created) AS BIGINT) AS prs, COUNT(*) AS n
    FROM /*REPO_DAILY*/ GROUP BY date)
SELECT s.date, s.stars AS stored_stars, r.stars AS rebuilt_stars, s.forks AS stored_forks, r.forks AS rebuilt_forks,
       s.issues AS stored_issues, r.issues AS rebuilt_issues, s.prs AS stored_prs, r.prs AS rebuilt_prs,
       s.n AS rows_stored, r.n AS rows_rebuilt
FROM s JOIN r ON s.date = r.date
