-- Whether each requested id is stored with a PDF.
SELECT *, has_metadata AND has_document AS is_complete
FROM (
    SELECT partida, count(*) AS requests,
           partida IN (SELECT partida_registral FROM partidas) AS has_metadata,
           partida IN (SELECT partida FROM pdfs) AS has_document
    FROM requests
    WHERE partida IS NOT NULL
    GROUP BY partida
)
