-- PDFs and linked outputs per office.
WITH probed AS (
    SELECT DISTINCT oficina_registral, partida_registral,
           'linked/linked_ocr_' || partida_registral || '.json' AS output_key,
           partida_registral IN (SELECT partida FROM pdfs) AS has_document,
           output_key IN (SELECT object_key FROM bucket_objects) AS has_output,
           output_key IN (SELECT object_key FROM fresh_outputs) AS is_fresh
    FROM partidas
)
SELECT oficina_registral, count(*) AS records, count(*) FILTER (has_document) AS with_document,
       count(*) FILTER (has_output) AS with_output, count(*) FILTER (is_fresh) AS with_fresh_output,
       count(*) FILTER (has_document AND is_fresh) AS ready, ready / records AS ready_share
FROM probed
GROUP BY oficina_registral
