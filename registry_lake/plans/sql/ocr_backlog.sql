-- The OCR outputs to make or redo.
WITH wanted AS (
    SELECT partida, last_modified AS pdf_modified, object_key AS document_key,
           size_bytes AS document_bytes, unnest(['linked', 'primary']) AS output_prefix
    FROM pdfs
    WHERE partida IN (SELECT partida_registral FROM partidas)
)
SELECT partida AS partida_registral, output_prefix,
       CASE
           WHEN last_modified IS NULL THEN 'missing'
           WHEN last_modified < TIMESTAMPTZ '2025-01-01 00:00:00Z' - to_seconds(31536000)
               THEN 'expired'
           WHEN last_modified < pdf_modified THEN 'outdated'
       END AS reason,
       document_key, format('{0}/{0}_ocr_{1}.json', output_prefix, partida) AS output_key,
       document_bytes
FROM wanted
LEFT JOIN bucket_objects ON object_key = format('{0}/{0}_ocr_{1}.json', output_prefix, partida)
WHERE reason IS NOT NULL
