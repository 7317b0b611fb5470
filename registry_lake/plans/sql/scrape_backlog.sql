-- The requested ids that stay incomplete.
WITH probed AS (
    SELECT *,
           partida IN (SELECT partida_registral FROM partidas UNION SELECT partida FROM valid_saves)
               AS has_metadata,
           partida IN (
               SELECT partida FROM pdfs
               UNION
               SELECT partida FROM document_uploads
               WHERE partida IS NOT NULL AND pdf_bytes IS NOT NULL
           ) AS has_document
    FROM requests
    WHERE partida <> ''
)
SELECT partida,
       CASE WHEN has_metadata THEN 'document' WHEN has_document THEN 'metadata' ELSE 'both' END
           AS needs,
       count(*) AS requests, min(requested_at) AS first_requested,
       max(requested_at) AS last_requested
FROM probed
WHERE NOT (has_metadata AND has_document)
GROUP BY ALL
