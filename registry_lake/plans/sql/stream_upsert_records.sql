-- The table once all saves have come in.
SELECT partida_registral, busqueda_id, oficina_registral, total_pages, scraped_at,
       len(asientos)::INT AS n_asientos
FROM upserted
