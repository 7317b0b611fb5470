-- What each record's ancestors lack.
WITH probed AS (
    SELECT id, depth > 0 AS counts,
           ancestor IN (SELECT partida_registral FROM partidas) AS has_metadata,
           ancestor IN (SELECT partida FROM pdfs) AS has_document,
           'linked/linked_ocr_' || ancestor || '.json' IN (SELECT object_key FROM fresh_outputs)
               AS is_fresh
    FROM ancestry
)
SELECT id AS partida_registral, count(*) FILTER (counts) AS ancestors,
       count(*) FILTER (counts AND NOT has_metadata) AS no_metadata,
       count(*) FILTER (counts AND NOT has_document) AS no_document,
       count(*) FILTER (counts AND NOT is_fresh) AS no_fresh_output,
       no_metadata + no_document + no_fresh_output = 0 AS is_ready
FROM probed
GROUP BY id
