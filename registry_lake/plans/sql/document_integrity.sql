-- The verdict on each PDF. As text, a blob shows its printable bytes and escapes the others.
WITH facts AS (
    SELECT partida, content,
           nullif(regexp_extract(content::VARCHAR, '/Count (\d+)', 1), '') AS digits,
           CASE WHEN length(digits) <= 9 THEN digits::INT END AS pdf_pages,
           (SELECT max(total_pages) FROM partidas WHERE partida_registral = partida) AS record_pages
    FROM pdfs
    WHERE regexp_full_match(partida, '[^/]+')
)
SELECT partida,
       CASE
           WHEN octet_length(content) = 0 THEN 'empty'
           WHEN NOT starts_with(content::VARCHAR, '%PDF-') THEN 'not_pdf'
           WHEN NOT contains(unhex(right(hex(content), 32))::VARCHAR, '%%EOF') THEN 'truncated'
           WHEN pdf_pages <> record_pages THEN 'page_mismatch'
           ELSE 'ok'
       END AS verdict,
       pdf_pages, record_pages
FROM facts
