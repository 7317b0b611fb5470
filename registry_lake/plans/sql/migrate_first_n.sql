-- Migrating the 2nd to 51st legacy id.
WITH chosen AS (
    SELECT row_number() OVER (ORDER BY partida || '/')::INT AS pos, partida,
           partida IN (SELECT partida FROM valid_legacy) AS migrated
    FROM legacy_folders
    QUALIFY pos BETWEEN 2 AND 51
), taken AS (
    SELECT partida FROM chosen WHERE migrated
)
SELECT *, (SELECT count(*) FROM taken)
        + (SELECT count(*) FROM partidas WHERE partida_registral NOT IN (FROM taken)) AS table_rows
FROM chosen
