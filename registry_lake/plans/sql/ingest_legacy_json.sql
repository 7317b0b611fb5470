-- Each legacy record, or why it is quarantined.
SELECT partida, nullif(verdict, 'ok') AS reason, busqueda_id, oficina_registral, total_pages,
       scraped_at, len(asientos)::INT AS n_asientos, len(fichas)::INT AS n_fichas,
       len(folios)::INT AS n_folios
FROM judged
LEFT JOIN valid_legacy USING (partida)
WHERE judged.save_seq IS NULL
