-- The table after each id's last valid save has replaced its rows.
SELECT partida_registral, busqueda_id, oficina_registral, total_pages, scraped_at, is_sarp,
       len(asientos)::INT AS n_asientos, len(fichas)::INT AS n_fichas, len(folios)::INT AS n_folios
FROM upserted
