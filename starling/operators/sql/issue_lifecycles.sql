WITH moves AS (
    SELECT DISTINCT repo_id, CASE event_type WHEN 'IssuesEvent' THEN 'issue' ELSE 'pull_request' END AS kind, number, action, instant
    FROM /*EVENT_UTC_HOUR*/
    WHERE event_type IN ('IssuesEvent', 'PullRequestEvent') AND action IN ('opened', 'closed', 'reopened')
        AND repo_id IS NOT NULL AND number IS NOT NULL
),
timed AS (
    SELECT *,
        MIN(instant) FILTER (WHERE action = 'opened') OVER (PARTITION BY repo_id, kind, number) AS opened_at,
        ROW_NUMBER() OVER (PARTITION BY repo_id, kind, number ORDER BY instant DESC, action = 'closed' DESC) AS back
    FROM moves
),
items AS (
    SELECT repo_id, kind, number, MAX(opened_at) AS opened_at,
        MIN(instant) FILTER (WHERE action = 'closed' AND instant >= opened_at) AS first_closed_at,
        COUNT(*) FILTER (WHERE action = 'closed') AS times_closed,
        BOOL_AND(action <> 'closed') FILTER (WHERE back = 1) AS is_open
    FROM timed
    GROUP BY repo_id, kind, number
)
SELECT repo_id, kind, number, opened_at, first_closed_at,
    CAST(floor((epoch_us(first_closed_at) - epoch_us(opened_at)) / 60000000) AS BIGINT) AS minutes_to_close,
    times_closed, is_open
FROM items
