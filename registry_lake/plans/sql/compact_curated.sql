-- One row per id.
SELECT partida_registral, busqueda_id, oficina_registral, total_pages, scraped_at,
       len(asientos)::INT AS n_asientos, rows_dropped
FROM current_rows
