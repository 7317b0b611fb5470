-- Lookups per sliding day.
WITH probed AS (
    SELECT time_bucket(INTERVAL 6 HOURS, requested_at AT TIME ZONE 'UTC')
               - to_hours(unnest([0, 6, 12, 18])) AS utc_start,
           partida IN (SELECT partida_registral FROM partidas) AS has_metadata,
           partida IN (SELECT partida FROM pdfs) AS has_document
    FROM requests
    WHERE partida IS NOT NULL
)
SELECT utc_start AT TIME ZONE 'UTC' AS window_start, count(*) AS requests,
       count(*) FILTER (NOT has_metadata) AS no_metadata,
       count(*) FILTER (has_metadata AND NOT has_document) AS no_document,
       count(*) FILTER (has_metadata AND has_document) AS complete
FROM probed
GROUP BY window_start
