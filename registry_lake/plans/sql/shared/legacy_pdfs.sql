-- Each legacy id's legacy PDF and current PDF.
SELECT partida, 'documents/partida_' || partida || '.pdf' AS document_key,
       legacy.content AS source, current.content AS copy
FROM legacy_folders
LEFT JOIN bucket_objects legacy ON legacy.object_key = partida || '/partida_' || partida || '.pdf'
LEFT JOIN bucket_objects current ON current.object_key = 'documents/partida_' || partida || '.pdf'
