-- The non-null entries of all stored rows, with their position and date.
SELECT partida_registral, oficina_registral, pos, entry.*,
       CASE
           WHEN regexp_matches(entry.fechaInscripcion, '^(\d\d/\d\d/)?0000') THEN NULL
           WHEN regexp_matches(entry.fechaInscripcion, '^\d\d/\d\d/\d{4}')
               THEN try_strptime(entry.fechaInscripcion[:10], '%d/%m/%Y')::DATE
           WHEN regexp_matches(entry.fechaInscripcion, '^\d{4}-\d\d-\d\d')
               THEN try_strptime(entry.fechaInscripcion[:10], '%Y-%m-%d')::DATE
       END AS entry_date
FROM (
    SELECT partida_registral, oficina_registral, unnest(asientos) AS entry,
           (generate_subscripts(asientos, 1) - 1)::INT AS pos
    FROM partidas
)
WHERE entry IS NOT NULL
