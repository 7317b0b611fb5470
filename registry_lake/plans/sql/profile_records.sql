-- Each row's scalars, sizes and null columns.
SELECT partida_registral, busqueda_id, oficina_registral, area_registral, total_pages, scraped_at,
       is_sarp, sarp_source, length(raw_response)::INT AS raw_chars,
       len(asientos)::INT AS n_asientos, len(fichas)::INT AS n_fichas, len(folios)::INT AS n_folios,
       len([t FOR t IN json_type(to_json(partidas), '$.*') IF t = 'NULL'])::INT AS null_columns
FROM partidas
