-- Every hourly archive of January 2024: zero-padded day, unpadded hour.
SELECT CAST(d AS DATE) AS date, CAST(h AS INTEGER) AS hour,
       strftime(d, '%Y-%m-%d') || '-' || CAST(h AS VARCHAR) || '.json.gz' AS file_name,
       'https://data.gharchive.org/' || strftime(d, '%Y-%m-%d') || '-' || CAST(h AS VARCHAR) || '.json.gz' AS url
FROM range(DATE '2024-01-01', DATE '2024-02-01', INTERVAL 1 DAY) t(d), range(0, 24) u(h)
