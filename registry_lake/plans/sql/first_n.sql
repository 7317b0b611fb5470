-- The first 50 legacy ids in listing order.
SELECT row_number() OVER (ORDER BY partida || '/')::INT AS pos, partida
FROM legacy_folders
QUALIFY pos <= 50
