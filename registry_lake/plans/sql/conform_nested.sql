-- Each element of the valid saves' sections.
WITH elements AS (
    SELECT save_seq, section, (generate_subscripts(items, 1) - 1)::INT AS pos, unnest(items) AS item
    FROM (
        SELECT save_seq, 'asientos' AS section, [to_json(x) FOR x IN asientos] AS items
        FROM valid_saves
        UNION ALL
        SELECT save_seq, 'fichas', [to_json(x) FOR x IN fichas] FROM valid_saves
        UNION ALL
        SELECT save_seq, 'folios', [to_json(x) FOR x IN folios] FROM valid_saves
    )
)
SELECT save_seq, section, pos, item IS NULL AS null_element,
       len([t FOR t IN json_type(item, '$.*') IF t <> 'NULL'])::INT AS filled_fields,
       coalesce(item ->> 'idImgAsiento', item ->> 'idImgFicha', item ->> 'idImgFolio')::INT
           AS image_id,
       (item ->> 'numPag')::INT AS num_pag,
       json_array_length(item ->> 'listPag')::INT AS n_pages,
       len([t FOR t IN json_type(item ->> 'listPag', '$[*]') IF t = 'NULL'])::INT AS null_pages,
       coalesce(item ->> '$.listPag[#-1].nroPagRef', item ->> 'nroPagRef') AS last_page_ref
FROM elements
