-- Whether each requested id has a PDF.
SELECT DISTINCT partida,
       'documents/partida_' || partida || '.pdf' IN (SELECT object_key FROM bucket_objects)
           AS has_document
FROM lookup_requests
WHERE partida IS NOT NULL
