-- Each valid save as a record.
SELECT save_seq, partida AS partida_registral, busqueda_id, oficina_registral, area_registral,
       total_pages, len(asientos)::INT AS n_asientos, len(fichas)::INT AS n_fichas,
       len(folios)::INT AS n_folios,
       coalesce(replace(lower(json_type(text, '$.raw_response')), 'varchar', 'string'), 'absent')
           AS raw_form,
       raw_response, scraped_at, is_sarp, sarp_source,
       (SELECT count(*)::INT FROM top_keys
        WHERE save_seq = valid_saves.save_seq AND section = 'record' AND NOT in_schema)
           AS dropped_keys
FROM valid_saves
