-- Each record's nearest root.
WITH nearest AS (
    SELECT * FROM ancestry
    WHERE ancestor NOT IN (SELECT child FROM links)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY depth, ancestor) = 1
)
SELECT DISTINCT partida_registral, ancestor AS root_id, depth,
       ancestor IN (SELECT partida_registral FROM partidas) AS root_stored
FROM partidas
LEFT JOIN nearest ON id = partida_registral
