-- Valid events whose created_at is a full date-time, with the UTC hour containing the instant.
SELECT *, date_trunc('hour', instant) AS hour_start
FROM (
    SELECT *,
        CASE
            WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN timezone('UTC', TRY_CAST(created_at AS TIMESTAMPTZ))
            WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?')
                THEN TRY_CAST(created_at AS TIMESTAMP)
        END AS instant
    FROM /*PARSED_EVENTS*/
)
WHERE instant IS NOT NULL
