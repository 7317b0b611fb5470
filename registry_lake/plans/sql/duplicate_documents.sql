-- PDFs with the same bytes as another.
SELECT partida, sha256(content) AS sha256, count(*) OVER same_bytes AS copies,
       min(partida) OVER same_bytes AS first_partida, octet_length(content) AS n_bytes
FROM pdfs
WHERE regexp_full_match(partida, '[^/]+') AND octet_length(content) > 0
WINDOW same_bytes AS (PARTITION BY content)
QUALIFY copies > 1
