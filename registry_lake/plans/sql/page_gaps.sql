-- The runs of expected pages that nothing lists.
WITH totals AS (
    SELECT partida_registral, max(total_pages)::BIGINT AS total FROM partidas GROUP BY ALL
), posts AS (
    SELECT partida_registral, page_no
    FROM listed_pages
    JOIN totals USING (partida_registral)
    WHERE page_no <= total
    UNION
    SELECT partida_registral, unnest([0, total + 1]) FROM totals WHERE total > 0
), spans AS (
    SELECT *, lead(page_no) OVER (PARTITION BY partida_registral ORDER BY page_no) AS next_no
    FROM posts
)
SELECT partida_registral, (page_no + 1)::INT AS first_page, (next_no - 1)::INT AS last_page,
       (next_no - page_no - 1)::INT AS missing_pages
FROM spans
WHERE next_no > page_no + 1
