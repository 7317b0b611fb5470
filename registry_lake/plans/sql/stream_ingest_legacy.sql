-- Where each legacy file ends up.
SELECT partida, if(verdict = 'ok', 'table', 'quarantine') AS destination, oficina_registral,
       total_pages, len(asientos)::INT AS n_asientos
FROM judged
LEFT JOIN valid_legacy USING (partida)
WHERE judged.save_seq IS NULL AND present
