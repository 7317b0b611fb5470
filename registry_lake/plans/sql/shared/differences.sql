-- For each valid raw record, the columns in which some stored row of its id differs from it.
SELECT partida, save_seq, count(partida_registral) > 0 AS is_stored,
       concat_ws(',',
           max('oficina_registral')
               FILTER (new.oficina_registral IS DISTINCT FROM old.oficina_registral),
           max('area_registral') FILTER (new.area_registral IS DISTINCT FROM old.area_registral),
           max('total_pages') FILTER (new.total_pages IS DISTINCT FROM old.total_pages),
           max('asientos') FILTER (new.asientos IS DISTINCT FROM old.asientos),
           max('fichas') FILTER (new.fichas IS DISTINCT FROM old.fichas),
           max('folios') FILTER (new.folios IS DISTINCT FROM old.folios)
       ) AS in_content,
       concat_ws(',',
           nullif(in_content, ''),
           max('scraped_at') FILTER (new.scraped_at IS DISTINCT FROM old.scraped_at),
           max('is_sarp') FILTER (new.is_sarp IS DISTINCT FROM old.is_sarp),
           max('sarp_source') FILTER (new.sarp_source IS DISTINCT FROM old.sarp_source)
       ) AS in_all
FROM normalized AS new
LEFT JOIN partidas AS old ON partida_registral = partida
GROUP BY partida, save_seq
