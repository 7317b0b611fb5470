-- Saves per hour, by outcome.
WITH outcomes AS (
    SELECT *, if(partida IS NULL, 'no_id', verdict) AS outcome
    FROM judged
    WHERE save_seq IS NOT NULL
)
SELECT date_trunc('hour', saved_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       count(*) AS saves, count(*) FILTER (outcome = 'no_id') AS no_id,
       count(*) FILTER (outcome NOT IN ('no_id', 'misfit', 'ok')) AS unreadable,
       count(*) FILTER (outcome = 'misfit') AS misfit, count(*) FILTER (outcome = 'ok') AS accepted,
       count(*) FILTER (epoch_us(logged_at) - epoch_us(saved_at) > 3600000000) AS late
FROM outcomes
GROUP BY window_start
