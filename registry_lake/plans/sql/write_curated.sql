-- Writing the table keeps every row.
SELECT partida_registral, busqueda_id, oficina_registral, total_pages, scraped_at,
       len(asientos)::INT AS n_asientos, len(fichas)::INT AS n_fichas, len(folios)::INT AS n_folios
FROM partidas
