-- Rows and records per area.
SELECT area_registral, count(*) AS row_count, count(DISTINCT partida_registral) AS records
FROM partidas
GROUP BY area_registral
