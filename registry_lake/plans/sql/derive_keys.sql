-- The keys of each stored id.
SELECT DISTINCT partida_registral,
       format('{0}/metadata.json', partida_registral) AS metadata_key,
       format('{0}/partida_{0}.pdf', partida_registral) AS legacy_pdf_key,
       format('documents/partida_{0}.pdf', partida_registral) AS document_key,
       format('linked/linked_ocr_{0}.json', partida_registral) AS linked_key,
       format('primary/primary_ocr_{0}.json', partida_registral) AS output_key,
       's3://example-lake/' || document_key AS document_uri
FROM partidas
