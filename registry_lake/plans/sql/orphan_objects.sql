-- The PDFs and OCR outputs that no record reaches.
WITH named AS (
    SELECT object_key, size_bytes, nullif(
        regexp_extract(object_key, '^documents/partida_([^/]+)\.pdf$', 1)
            || regexp_extract(object_key, '^linked/linked_ocr_([^/]+)\.json$', 1)
            || regexp_extract(object_key, '^primary/primary_ocr_([^/]+)\.json$', 1), ''
    ) AS partida
    FROM bucket_objects
    WHERE regexp_matches(object_key, '^(documents|linked|primary)/')
), checked AS (
    SELECT object_key, partida,
           CASE
               WHEN partida IS NULL THEN 'misnamed'
               WHEN partida NOT IN (SELECT partida_registral FROM partidas) THEN 'no_record'
               WHEN partida NOT IN (SELECT partida FROM pdfs) THEN 'no_document'
           END AS problem,
           size_bytes
    FROM named
)
SELECT * FROM checked WHERE problem IS NOT NULL
