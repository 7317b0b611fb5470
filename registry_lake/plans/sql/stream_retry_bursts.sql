-- Bursts of at least three saves.
WITH spaced AS (
    SELECT *, epoch_us(saved_at)
              - epoch_us(lag(saved_at) OVER (PARTITION BY partida ORDER BY saved_at)) AS gap
    FROM (SELECT DISTINCT save_seq, partida, saved_at FROM record_saves WHERE partida IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY partida ORDER BY saved_at)
              AS burst
    FROM spaced
)
SELECT partida, min(saved_at) AS started_at, max(saved_at) AS ended_at, count(*) AS saves,
       max(save_seq) AS last_seq
FROM numbered
GROUP BY partida, burst
HAVING saves >= 3
