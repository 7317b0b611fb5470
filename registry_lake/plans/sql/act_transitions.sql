-- Which act follows which.
WITH acts AS (
    SELECT DISTINCT partida_registral, entry_date, codActo
    FROM entries
    WHERE entry_date IS NOT NULL AND codActo IS NOT NULL
), steps AS (
    SELECT lag(codActo) OVER in_order AS from_act, codActo AS to_act,
           entry_date - lag(entry_date) OVER in_order AS days
    FROM acts
    WINDOW in_order AS (PARTITION BY partida_registral ORDER BY entry_date, codActo)
)
SELECT from_act, to_act, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_act) AS share,
       median(days::DOUBLE) AS median_days
FROM steps
WHERE from_act IS NOT NULL
GROUP BY from_act, to_act
