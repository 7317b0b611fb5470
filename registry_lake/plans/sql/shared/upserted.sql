-- The table after each id's last valid save has replaced its rows.
SELECT * FROM partidas WHERE partida_registral NOT IN (SELECT partida FROM valid_saves)
UNION ALL BY NAME
SELECT partida AS partida_registral, *
FROM valid_saves
QUALIFY save_seq = max(save_seq) OVER (PARTITION BY partida)
