-- Every page that an entry, card or leaf lists.
WITH lists AS (
    SELECT partida_registral, 'asientos' AS section, pos, idImgAsiento AS image_id, listPag
    FROM entries
    UNION ALL
    SELECT partida_registral, 'fichas', generate_subscripts(fichas, 1) - 1,
           unnest(fichas).idImgFicha, unnest(fichas).listPag
    FROM partidas
), in_lists AS (
    SELECT * EXCLUDE (listPag), generate_subscripts(listPag, 1) - 1 AS page_pos,
           unnest(listPag) AS page
    FROM lists
), leaves AS (
    SELECT partida_registral, generate_subscripts(folios, 1) - 1 AS pos, unnest(folios) AS leaf
    FROM partidas
)
SELECT partida_registral, section, pos::INT AS pos, page_pos::INT AS page_pos, image_id, pagina,
       CASE WHEN regexp_full_match(nroPagRef, '[0-9]{1,9}') THEN nroPagRef::INT END AS page_no
FROM (
    SELECT * EXCLUDE (page), page.pagina, page.nroPagRef FROM in_lists WHERE page IS NOT NULL
    UNION ALL
    SELECT partida_registral, 'folios', pos, leaf.idImgFolio, NULL, NULL, leaf.nroPagRef
    FROM leaves
    WHERE leaf IS NOT NULL
)
