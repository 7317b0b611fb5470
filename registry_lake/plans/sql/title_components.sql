-- The least id that each record reaches through shared titles.
WITH RECURSIVE held AS (
    SELECT DISTINCT partida_registral AS id,
           min(id) OVER (PARTITION BY regPubId, oficRegId, aaTitu, numTitu) AS hub
    FROM entries
    WHERE regPubId <> '' AND oficRegId <> '' AND aaTitu <> '' AND numTitu <> ''
), ties AS (
    SELECT id AS one, hub AS other FROM held UNION SELECT hub, id FROM held
), spread (label, id) AS (
    SELECT DISTINCT partida_registral, partida_registral
    FROM partidas
    WHERE partida_registral NOT IN (SELECT one FROM ties WHERE other < one)
    UNION
    SELECT label, other FROM spread JOIN ties ON one = id WHERE other > label
)
SELECT id AS partida_registral, min(label) AS component_id,
       count(*) OVER (PARTITION BY min(label)) AS component_size
FROM spread
GROUP BY id
