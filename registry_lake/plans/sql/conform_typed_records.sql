-- What becomes of each row of the typed export.
WITH fitting AS (
    SELECT *,
           CASE
               WHEN partida_registral IS NULL THEN 'no_id'
               WHEN len([n FOR n IN list_concat([total_pages], [a.numPag FOR a IN asientos])
                         IF n NOT BETWEEN -2147483648 AND 2147483647]) > 0 THEN 'overflow'
           END AS problem
    FROM typed_scrapes
), stored AS (
    SELECT export_seq, busqueda_id::VARCHAR AS busqueda_id, total_pages::INT AS total_pages,
           len(asientos)::INT AS n_asientos, 0 AS n_folios, asientos[1].codActo AS first_cod_acto,
           asientos[1].listPag[1].pagina AS first_pagina,
           to_json(raw_response)::VARCHAR AS raw_response
    FROM fitting
    WHERE problem IS NULL
    QUALIFY export_seq = max(export_seq) OVER (PARTITION BY partida_registral)
)
SELECT export_seq, partida_registral,
       coalesce(problem, if(stored.export_seq IS NULL, 'superseded', 'stored')) AS outcome,
       stored.* EXCLUDE (export_seq)
FROM fitting
LEFT JOIN stored USING (export_seq)
