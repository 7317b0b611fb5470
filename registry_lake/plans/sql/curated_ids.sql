-- The ids of the table.
SELECT DISTINCT partida_registral AS partida FROM partidas
