-- Each legacy PDF against its copy.
SELECT partida,
       CASE
           WHEN source = copy THEN 'identical'
           WHEN source <> copy THEN 'different'
           WHEN source IS NOT NULL THEN 'not_copied'
           WHEN copy IS NOT NULL THEN 'copy_only'
           ELSE 'neither'
       END AS outcome,
       octet_length(source) AS source_bytes, octet_length(copy) AS copy_bytes
FROM legacy_pdfs
