-- The copy of each legacy PDF.
SELECT partida, if(source IS NULL, 'missing', 'copied') AS pdf_status, sha256(source) AS pdf_sha256
FROM legacy_pdfs
