-- Whether each requested id is stored.
SELECT DISTINCT partida, partida IN (SELECT partida_registral FROM partidas) AS has_metadata
FROM lookup_requests
WHERE partida IS NOT NULL
