-- Six columns of every row, as text.
SELECT partida_registral, oficina_registral, total_pages::VARCHAR AS total_pages,
       is_sarp::VARCHAR AS is_sarp, raw_response, to_json(folios)::VARCHAR AS folios
FROM partidas
