-- The ten records of each office with the most ownership titles.
WITH counted AS (
    SELECT oficina_registral, partida_registral, count(DISTINCT (aaTitu, numTitu)) AS transfers
    FROM entries
    WHERE letraRubro = 'C' AND aaTitu <> '' AND numTitu <> ''
    GROUP BY ALL
)
SELECT oficina_registral,
       row_number() OVER (
           PARTITION BY oficina_registral ORDER BY transfers DESC, partida_registral
       )::INT AS rank_no,
       partida_registral, transfers
FROM counted
QUALIFY rank_no <= 10
