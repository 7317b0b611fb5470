-- The current row of every requested id.
SELECT partida_registral AS partida, busqueda_id, oficina_registral, total_pages, scraped_at,
       len(asientos)::INT AS n_asientos, root_type IS NOT NULL AS decoded,
       CASE WHEN decoded THEN
           CASE WHEN json_type(raw_response, '$.estado') = 'VARCHAR'
               THEN raw_response ->> '$.estado' END
       END AS estado,
       CASE WHEN NOT decoded THEN raw_response END AS raw_text
FROM current_rows
LEFT JOIN strict_texts ON text_id = sha256(raw_response)
WHERE partida_registral IN (SELECT partida FROM lookup_requests)
