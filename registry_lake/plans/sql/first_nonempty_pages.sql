-- Each row's first non-empty page list, per section.
WITH sections AS (
    SELECT partida_registral, 'asientos' AS section, [x.listPag FOR x IN asientos] AS lists
    FROM partidas
    UNION ALL
    SELECT partida_registral, 'fichas', [x.listPag FOR x IN fichas] FROM partidas
), firsts AS (
    SELECT *, list_position([len(x) > 0 FOR x IN lists], true) AS place, lists[place] AS pages
    FROM sections
)
SELECT partida_registral, section, place - 1 AS pos, len(pages)::INT AS n_pages,
       pages[1].pagina AS first_pagina, pages[1].nroPagRef AS first_page_ref,
       coalesce(array_to_string([page.nroPagRef FOR page IN pages], ','), '') AS page_refs
FROM firsts
WHERE place > 0
